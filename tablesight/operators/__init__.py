"""DataFrame-in, DataFrame-out operators: profiling, preparation, selection, models, scoring."""

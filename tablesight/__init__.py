"""tablesight: table profiling, preparation, feature selection and modelling on Spark.

Every operator takes and returns Spark DataFrames; statistics are computed by
distributed aggregations, never by pulling base tables to the driver.
"""

__version__ = "0.1.0"

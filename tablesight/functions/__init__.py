"""Column-level helpers shared by the operators: type tests and canonical values."""

"""Column expressions that use only built-in Spark SQL functions and work in both batch and streaming queries."""

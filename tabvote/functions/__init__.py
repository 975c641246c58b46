"""Native Spark SQL column expressions for batch and streaming DataFrames."""

"""Feature steps for Spark ML pipelines: derived columns, imputation, encoding and scaling."""

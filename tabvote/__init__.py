"""Tabular data profiling, feature engineering, classifier tuning and voting ensembles on Spark."""

__version__ = "0.1.0"

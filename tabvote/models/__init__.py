"""Classifiers, ensembles, cross-validation and grid search."""

"""Boosted-tree classifiers: training sets, fitting, scoring and hyperparameter search."""

"""Classifiers, topic models and token embeddings built on MLlib and Spark SQL.

Includes cross-fitting and hyperparameter search.
"""

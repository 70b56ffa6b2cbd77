"""Probabilistic classifiers trained with Spark ML."""

"""Batched logistic regression on Spark, fitting many models in shared passes over the data."""

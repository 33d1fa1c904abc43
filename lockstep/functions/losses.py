"""Per-row expressions used to compute loss metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities to this minimum so that log loss stays finite for a fully confident wrong prediction.
MIN_PROBABILITY = 1e-15


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def log_loss(probability: Column, label: Column) -> Column:
    """Return the negative log of the probability predicted for the true class."""
    true_class_prob = F.when(label == 1, probability).otherwise(1 - probability)
    return -F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))


def squared_error(probability: Column, label: Column) -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    error = probability - label
    return error * error

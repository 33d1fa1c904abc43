"""A fitted logistic model, applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions import losses
from lockstep.functions.values import as_vector, quoted, balanced_sum_sql
from lockstep.models.tasks import predict_probabilities

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and a weight for each column, on the column's original scale."""

    intercept: float
    weights: Mapping[str, float]

    def terms(self) -> list[tuple[str, float]]:
        """Return the (column, weight) pairs, followed by the intercept."""
        return [*self.weights.items(), (INTERCEPT, self.intercept)]

    def log_odds(self) -> Column:
        products = (
            f"{float(weight)!r}D * double({quoted(name)})"
            for name, weight in self.weights.items()
        )
        return F.expr(balanced_sum_sql([f"{float(self.intercept)!r}D", *products]))

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return losses.sigmoid(self.log_odds())

    def log_loss(self, label: str) -> Column:
        return losses.log_loss(self.probability(), F.col(label))


def predict_with_all(
    df: DataFrame, models: Sequence[LogisticModel], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with ``passthrough_columns``, ``model_no`` (0-based) and ``probability``.

    All models are applied with one matrix product per Arrow batch. As Spark expressions, dozens of models
    would generate more code than the JVM will compile.
    """
    columns = list(dict.fromkeys(name for model in models for name in model.weights))
    intercepts = np.array([model.intercept for model in models])
    weights = np.array(
        [[model.weights.get(name, 0.0) for name in columns] for model in models]
    )

    @F.arrow_udf("array<double>")
    def apply_models(vectors: pa.Array) -> pa.Array:
        return predict_probabilities(intercepts, weights, vectors)

    return df.select(
        *passthrough_columns,
        F.posexplode(apply_models(as_vector(columns))).alias("model_no", "probability"),
    )

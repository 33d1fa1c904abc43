"""Nonlinear benchmark for thresholds and interactions: a random forest on the full logistic model's residuals."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.losses import sigmoid
from lockstep.models.fitter import Fitter, FitRequest, TrainTestSplit
from lockstep.models.logistic import LogisticModel
from lockstep.models.newton import Penalty
from lockstep.models.packed import PackedRows
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.session import setting, use_small_splits
from lockstep.study import TEST, TRAIN, Study

# Log-odds within this bound give probabilities strictly between 0 and 1 in double precision.
MAX_LOG_ODDS = 30.0
# Lower bound on a row's curvature (Hessian), which caps the working residual of a badly mispredicted row.
MIN_CURVATURE = 0.01
# The linear model is regularised as if this many additional rows per feature showed no effect.
PRIOR_ROWS = 40
# Significant digits kept in the coefficients. Later digits depend on row order and would break ties between tree splits.
STABLE_DIGITS = 9


def predict_with_residual_forest(
    source_df: DataFrame,
    study: Study,
    n_trees: int = 16,
    max_depth: int = 6,
    min_rows_per_leaf: int = 100,
    subsampling_rate: float = 0.7,
    rows_per_task: int = 500_000,
    min_tasks: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return the usable test rows with a predicted ``probability``, or no rows if the train cohort is missing a class.

    A lightly regularised logistic model on all candidates captures the linear effects. A random forest then
    performs one Newton boosting step: it is fitted to the working residuals, weighted by curvature, and its
    prediction is added to the log-odds. All trees are trained in the same few passes, whereas standard gradient
    boosting would need several passes per tree just to relearn the linear effects.

    Each tree samples ``subsampling_rate`` of the train rows. The rows are partitioned into one task per
    ``rows_per_task``, with a minimum of ``min_tasks``. Sampling is done per task, so a ``seed`` is only
    reproducible if both settings stay the same.
    """
    train_df = get_usable_cohort_rows(source_df, study.only(TRAIN)).select(
        study.label, *study.candidates
    )
    test_df = get_usable_cohort_rows(source_df, study.only(TEST))
    with PackedRows(train_df, study.candidates, study.label) as packed:
        cells = packed.cells()
        if not packed.has_both_labels(cells):
            return test_df.withColumn("probability", F.lit(None).cast("double")).filter(
                F.lit(False)
            )
        n_rows = packed.count(cells)
        (linear_fit,) = Fitter(packed).fit(
            [
                FitRequest(
                    TrainTestSplit(cells),
                    study.candidates,
                    Penalty(PRIOR_ROWS / 4 / n_rows),
                )
            ]
        )
    model = _round_coefficients(linear_fit.model)

    assembler = VectorAssembler(inputCols=list(study.candidates), outputCol="features")
    regressor = RandomForestRegressor(
        labelCol="residual",
        weightCol="curvature",
        predictionCol="correction",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_rows_per_leaf,
        featureSubsetStrategy="onethird",
        subsamplingRate=subsampling_rate,
        seed=seed,
    )
    n_partitions = max(min_tasks, math.ceil(n_rows / rows_per_task))
    residuals_df = assembler.transform(
        _compute_working_residuals(train_df, study, model, n_partitions)
    )
    # Aggregating duplicates holds all of a task's distinct rows in memory, both before and after the shuffle.
    with use_small_splits(source_df.sparkSession), setting(
        source_df.sparkSession, "spark.sql.shuffle.partitions", n_partitions
    ):
        residuals_df = residuals_df.select(
            "features", "residual", "curvature"
        ).persist()
        try:
            forest = regressor.fit(residuals_df)
        finally:
            residuals_df.unpersist()

    log_odds = model.log_odds() + F.col("correction")
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
    )
    return forest.transform(assembler.transform(test_df)).select(
        *test_df.columns, sigmoid(clipped_log_odds).alias("probability")
    )


def _round_coefficients(model: LogisticModel) -> LogisticModel:
    *weights, intercept = (
        float(f"{weight:.{STABLE_DIGITS}g}") for _, weight in model.terms()
    )
    return LogisticModel(intercept, dict(zip(model.weights, weights)))


def _compute_working_residuals(
    train_df: DataFrame, study: Study, model: LogisticModel, n_partitions: int
) -> DataFrame:
    """Return each distinct feature vector with its working residual (in log-odds) and curvature weight.

    Rows are partitioned and sorted by a content hash, so the forest samples them in the same order
    regardless of how the source is partitioned or ordered.
    """
    p = F.col("probability")
    curvature = F.greatest(p * (1 - p), F.lit(MIN_CURVATURE))
    return (
        train_df.groupBy(*study.candidates)
        .agg(F.count("*").alias("row_weight"), F.avg(study.label).alias(study.label))
        .withColumn("row_hash", F.xxhash64(*study.candidates))
        .repartition(n_partitions, "row_hash")
        .sortWithinPartitions("row_hash")
        .withColumn("probability", model.probability())
        .withColumns(
            {
                "residual": (F.col(study.label) - p) / curvature,
                "curvature": F.col("row_weight") * curvature,
            }
        )
    )

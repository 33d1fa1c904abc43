"""Fit, apply and evaluate a logistic regression on a fixed list of features."""

from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.values import month_number
from lockstep.models.fitter import Fitter, FitRequest, TrainTestSplit
from lockstep.models.logistic import LogisticModel
from lockstep.models.newton import NO_PENALTY, Penalty
from lockstep.models.packed import PackedRows
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.sources.folders import CheckpointManager
from lockstep.sources.small import create_small_df
from lockstep.study import TRAIN, Study


def fit_logistic_regression(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
    penalty: Penalty = NO_PENALTY,
) -> LogisticModel | None:
    """Fit a logistic regression with an intercept on usable rows. Return None if either class is missing."""
    with PackedRows(df, feature_cols, label_col, weight=weight_col) as packed:
        if not packed.has_both_labels(packed.cells()):
            return None
        (fit,) = Fitter(packed).fit(
            [FitRequest(TrainTestSplit(packed.cells()), feature_cols, penalty)]
        )
    return fit.model


def fit_model(
    source_df: DataFrame,
    study: Study,
    feature_cols: Sequence[str],
    penalty: Penalty = NO_PENALTY,
) -> LogisticModel | None:
    """Fit a model on the study's train cohort. Return None if either class is missing."""
    return fit_logistic_regression(
        get_usable_cohort_rows(source_df, study.only(TRAIN)),
        feature_cols,
        study.label,
        penalty=penalty,
    )


def fit_and_predict(
    source_df: DataFrame,
    study: Study,
    feature_cols: Sequence[str],
    cohorts: Sequence[str],
) -> DataFrame:
    """Fit on the train cohort and return the usable rows of ``cohorts`` with a predicted ``probability``.

    The result is empty if no model can be fitted.
    """
    model = fit_model(source_df, study, feature_cols)
    cohorts_df = get_usable_cohort_rows(source_df, study.only(*cohorts))
    if model is None:
        return cohorts_df.withColumn("probability", F.lit(None).cast("double")).filter(
            F.lit(False)
        )
    return cohorts_df.withColumn("probability", model.probability())


def compute_cohort_errors(
    source_df: DataFrame, study: Study, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit on the train cohort and return each non-empty cohort's log-loss, Brier score and mean monthly rate error.

    The source is read once, and only the model's columns are kept for fitting and scoring.
    """
    cohorts_df = get_usable_cohort_rows(source_df, study).withColumn(
        "month_no", month_number(study.date)
    )
    rows = []
    with PackedRows(
        cohorts_df, feature_cols, study.label, by=["cohort", "month_no"]
    ) as packed:
        cells_by_cohort = {
            name: packed.cells(lambda cell, cohort=name: cell.cohort == cohort)
            for name in study.periods
        }
        if packed.has_both_labels(cells_by_cohort[TRAIN]):
            (fit,) = Fitter(packed).fit(
                [FitRequest(TrainTestSplit(cells_by_cohort[TRAIN]), feature_cols)]
            )
            error_keys = list(
                product(packed.cells(), ("log_loss", "brier", "rate_error"))
            )
            errors = dict(
                zip(
                    error_keys,
                    packed.mean_errors(
                        [([cell], fit.model, metric) for cell, metric in error_keys]
                    ),
                )
            )
            for name, cells in filter(all, cells_by_cohort.items()):
                row_counts = [packed.count([cell]) for cell in cells]
                mean_losses = (
                    fmean([errors[cell, metric] for cell in cells], row_counts)
                    for metric in ("log_loss", "brier")
                )
                rows.append(
                    (
                        name,
                        sum(row_counts),
                        *mean_losses,
                        fmean(abs(errors[cell, "rate_error"]) for cell in cells),
                    )
                )
    schema = (
        "cohort string, n_rows bigint, log_loss double, brier double, rate_error double"
    )
    return create_small_df(source_df.sparkSession, rows, schema)


def fit_mllib_model(
    source_df: DataFrame,
    study: Study,
    feature_cols: Sequence[str],
    penalty: Penalty = NO_PENALTY,
) -> PipelineModel:
    """Fit the same model as :func:`fit_model` as an MLlib pipeline, so it can be saved and served with MLlib."""
    regression = LogisticRegression(
        labelCol=study.label,
        family="binomial",
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        tol=1e-10,
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages).fit(
        get_usable_cohort_rows(source_df, study.only(TRAIN)).select(
            *feature_cols, study.label
        )
    )


def compute_loan_weighted_scores(
    source_df: DataFrame, study: Study, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit with all loans weighted equally and return each cohort's log-loss, averaged per loan and per row."""
    train_df = get_usable_cohort_rows(source_df, study.only(TRAIN)).select(
        study.entity, study.label, *feature_cols
    )
    with CheckpointManager() as checkpoints:
        model = fit_logistic_regression(
            with_loan_weights(train_df, study.entity, checkpoints),
            feature_cols,
            study.label,
            "row_weight",
        )
    if model is None:
        schema = "cohort string, n_rows bigint, n_loans bigint, loan_loss double, row_loss double"
        return create_small_df(source_df.sparkSession, [], schema)
    loan_losses_df = (
        get_usable_cohort_rows(source_df, study)
        .groupBy("cohort", study.entity)
        .agg(
            F.count("*").alias("rows"), F.sum(model.log_loss(study.label)).alias("loss")
        )
    )
    return loan_losses_df.groupBy("cohort").agg(
        F.sum("rows").alias("n_rows"),
        F.count("*").alias("n_loans"),
        F.avg(F.col("loss") / F.col("rows")).alias("loan_loss"),
        (F.sum("loss") / F.sum("rows")).alias("row_loss"),
    )


def with_loan_weights(
    df: DataFrame, entity_col: str, checkpoints: CheckpointManager
) -> DataFrame:
    """Add ``row_weight``, the reciprocal of the loan's row count.

    The join key is salted with the input partition ID to avoid skew. A loan with very many rows stays as
    distributed as it was on read, and its window holds one count per partition rather than all of its rows.
    """
    salted_df = checkpoints.write(df.withColumn("salt", F.spark_partition_id()))
    loan_row_count = F.sum("count").over(Window.partitionBy(entity_col))
    weights_df = (
        salted_df.groupBy(entity_col, "salt")
        .count()
        .select(entity_col, "salt", (1 / loan_row_count).alias("row_weight"))
    )
    return salted_df.join(weights_df, [entity_col, "salt"]).drop("salt")

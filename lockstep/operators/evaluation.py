"""Evaluate predictions against outcomes. Rows must have a label of 0 or 1 and a probability in [0, 1]."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.losses import log_loss, squared_error
from lockstep.functions.values import (
    is_valid_amount,
    is_valid_label,
    is_probability,
    month_start,
)
from lockstep.operators.ranks import auc, with_ranks
from lockstep.study import Study


def get_scored_outcomes(source: DataFrame, study: Study, score_col: str) -> DataFrame:
    """Return the rows with a valid label and score, copying ``score_col`` to ``probability``."""
    return source.filter(
        is_valid_label(study.label) & is_probability(score_col)
    ).withColumn("probability", F.col(score_col))


def compute_error_metrics(
    predictions: DataFrame, study: Study, by: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows``, ``log_loss``, ``brier`` and ``rate_error`` per group.

    The rate error is the absolute difference between predicted and actual rates, averaged over calendar months.
    """
    probability = F.col("probability")
    label = F.col(study.label)
    monthly_df = predictions.groupBy(*by, month_start(study.date)).agg(
        F.count("*").alias("rows"),
        F.sum(log_loss(probability, label)).alias("loss"),
        F.sum(squared_error(probability, label)).alias("squares"),
        F.abs(F.avg(probability - label)).alias("gap"),
    )
    return monthly_df.groupBy(*by).agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("loss") / F.sum("rows")).alias("log_loss"),
        (F.sum("squares") / F.sum("rows")).alias("brier"),
        F.avg("gap").alias("rate_error"),
    )


def compute_error_metrics_with_auc(
    predictions: DataFrame, study: Study, by: str
) -> DataFrame:
    """Return :func:`compute_error_metrics` plus ``auc`` for each group. Null keys form their own group."""
    metrics_df = compute_error_metrics(predictions, study, [by])
    auc_df = auc(predictions, [by], "probability", study.label).select(
        F.col(by).alias("ranked_group"), "auc"
    )
    return metrics_df.join(auc_df, F.col(by).eqNullSafe(F.col("ranked_group"))).drop(
        "ranked_group"
    )


def hedge_gap(
    predictions: DataFrame, study: Study, amount: str, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluator that scores each model by its hedging error as a fraction of the total locked amount.

    Errors are netted within a month and group, as they are within one hedge, but not across them.
    """
    valid_amount = F.when(is_valid_amount(amount), F.col(amount))
    hedges_df = predictions.groupBy("model_no", month_start(study.date), *by).agg(
        F.abs(F.sum(valid_amount * (F.col("probability") - F.col(study.label)))).alias(
            "gap"
        ),
        F.sum(valid_amount).alias("locked"),
    )
    return hedges_df.groupBy("model_no").agg(
        F.coalesce(F.sum("gap") / F.sum("locked"), F.lit(0.0)).alias("score")
    )


def compute_amount_weighted_rates(
    predictions: DataFrame, study: Study, by: str, amount: str, days: int = 30
) -> DataFrame:
    """Compute amount-weighted predicted and actual rates per group, daily and over the trailing ``days``.

    The window runs over daily aggregates, so each partition has at most one row per day.
    """
    daily_df = (
        predictions.filter(is_valid_amount(amount))
        .groupBy(by, study.date)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(amount).alias("locked_amount"),
            F.sum(F.col(amount) * F.col("probability")).alias("expected"),
            F.sum(F.col(amount) * F.col(study.label)).alias("actual"),
        )
    )
    window = (
        Window.partitionBy(by)
        .orderBy(F.unix_date(study.date))
        .rangeBetween(1 - days, 0)
    )
    measures = ("expected", "actual")
    locked_amount = F.col("locked_amount")
    return daily_df.select(
        by,
        study.date,
        "n_rows",
        "locked_amount",
        *((F.col(name) / locked_amount).alias(f"{name}_rate") for name in measures),
        *(
            (F.sum(name).over(window) / F.sum(locked_amount).over(window)).alias(
                f"{name}_rate_{days}d"
            )
            for name in measures
        ),
    )


def compute_calibration(predictions: DataFrame, study: Study) -> DataFrame:
    """Compare predicted and actual rates by exact score decile, with the cumulative share of label-0 rows.

    Tied scores fall in the same decile, so some deciles may be missing.
    """
    counts_df = predictions.groupBy("probability").agg(
        F.count("*").alias("rows"), F.sum(study.label).alias("closed")
    )
    decile = F.expr("int(1 + (10 * n_below) div n_total)").alias("decile")
    deciles_df = (
        with_ranks(counts_df, [], "probability", "rows")
        .groupBy(decile)
        .agg(
            F.sum("rows").alias("n_rows"),
            F.min("probability").alias("min_score"),
            F.max("probability").alias("max_score"),
            (F.sum(F.col("probability") * F.col("rows")) / F.sum("rows")).alias(
                "mean_score"
            ),
            (F.sum("closed") / F.sum("rows")).alias("close_rate"),
            (F.sum("rows") - F.sum("closed")).alias("lost"),
        )
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    capture_rate = F.try_divide(
        F.sum("lost").over(Window.orderBy("decile")),
        F.sum("lost").over(Window.partitionBy()),
    )
    return deciles_df.withColumn("fallout_caught", capture_rate).drop("lost")


def evaluate_first_and_last_day(predictions: DataFrame, study: Study) -> DataFrame:
    """Evaluate each loan once on its first day and once on its last, grouped by the month of its first day.

    Those days are found by aggregation, so loans with many rows are reduced map-side before the shuffle.
    """
    daily_df = predictions.groupBy(study.entity, study.date).agg(
        F.avg("probability").alias("p"), F.avg(study.label).alias("y")
    )
    snapshots = [
        F.struct(
            F.lit(snapshot).alias("moment"),
            *(agg_func(name, study.date).alias(name) for name in ("p", "y")),
        )
        for snapshot, agg_func in (("first", F.min_by), ("last", F.max_by))
    ]
    loans_df = daily_df.groupBy(study.entity).agg(
        F.min(study.date).alias("first_day"), F.array(*snapshots).alias("moments")
    )
    return (
        loans_df.select(
            month_start("first_day").alias("month_start"), F.inline("moments")
        )
        .groupBy("month_start", "moment")
        .agg(
            F.count("*").alias("n_loans"),
            F.avg("p").alias("mean_score"),
            F.avg("y").alias("close_rate"),
            F.avg(squared_error(F.col("p"), F.col("y"))).alias("brier"),
        )
    )

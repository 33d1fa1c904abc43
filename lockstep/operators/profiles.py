"""Profile candidate features: univariate statistics, correlations and drift over time."""

import itertools
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.batches import count_bins
from lockstep.functions.values import (
    as_vector,
    finite_or_null,
    is_finite,
    is_valid_label,
    quoted,
    string_array_literal,
)
from lockstep.models.basis import find_independent_columns
from lockstep.models.moments import Moments
from lockstep.models.packed import PackedRows
from lockstep.operators.cohorts import MAGNITUDE_COLUMN, assign_cohorts, with_magnitude
from lockstep.operators.ranks import auc, with_ranks
from lockstep.sources.small import create_small_df
from lockstep.study import TRAIN, Study

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-6
# Lower bound on a bin's fraction of rows, which keeps the PSI finite when a bin is empty.
MIN_BIN_FRACTION = 1e-4
SKETCHES_PER_MERGE = 64


def count_missing_values(source_df: DataFrame, study: Study) -> DataFrame:
    """Count nulls, NaNs and infinities per cohort and candidate, plus rows where only that candidate is null or NaN."""
    invalid_rows_df = assign_cohorts(
        with_magnitude(source_df, study).filter(
            finite_or_null(F.col(MAGNITUDE_COLUMN)).isNull()
        ),
        study,
    )
    n_missing = F.size(F.filter("values", lambda x: x.isNull() | F.isnan(x)))
    value = F.col("value")
    invalid_values_df = (
        invalid_rows_df.select("cohort", as_vector(study.candidates).alias("values"))
        .withColumn("gaps", n_missing)
        .select("cohort", "gaps", F.posexplode("values").alias("position", "value"))
        .filter(finite_or_null(value).isNull())
    )
    placeholder_rows = [
        (cohort, 0, position, 0.0)
        for cohort in study.periods
        for position in range(len(study.candidates))
    ]
    placeholder_df = create_small_df(
        source_df.sparkSession,
        placeholder_rows,
        "cohort string, gaps int, position int, value double",
    )
    counts_df = (
        invalid_values_df.unionByName(placeholder_df)
        .groupBy("cohort", "position")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if(F.abs(value) == float("inf")).alias("n_infinite"),
            F.count_if((F.col("gaps") == 1) & (value.isNull() | F.isnan(value))).alias(
                "n_sole_gap"
            ),
        )
    )
    return _with_feature_names(counts_df, study)


def compute_summary_stats(df: DataFrame, study: Study, by: str) -> DataFrame:
    """Return the count, mean, population standard deviation and range of each candidate's finite values per group."""
    is_constant = F.min("value") == F.max("value")
    stats_df = (
        _unpivot(df, study, by)
        .filter(is_finite("value"))
        .groupBy(by, "position")
        .agg(
            F.count("*").alias("n_values"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_pop("value")).alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            is_constant.alias("is_constant"),
        )
    )
    return _with_feature_names(stats_df, study)


def compute_approx_percentiles(
    source_df: DataFrame,
    study: Study,
    percentiles: Sequence[int],
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles of each candidate's finite values per cohort using KLL sketches.

    The default sketch size keeps the rank error within about 0.04% of the number of values.
    """
    finite_exprs = [
        f"IF(abs({name}) < double('Infinity'), double({name}), NULL)"
        for name in map(quoted, study.candidates)
    ]
    sketches_sql = ", ".join(
        f"struct({position} AS position, count({value}) AS n, kll_sketch_agg_double({value}, {sketch_size}) AS sketch)"
        for position, value in enumerate(finite_exprs)
    )
    # Merge sketches in two stages so that no single task receives them from every input partition.
    merge_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("bundle")
    sketches_df = (
        assign_cohorts(source_df, study)
        .groupBy("cohort", merge_group)
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
        .select("cohort", F.inline("sketches"))
        .filter("n > 0")
        .groupBy("cohort", "position")
        .agg(
            F.sum("n").alias("n_values"),
            F.expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"),
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), estimates)
    ).alias("percentile", "estimate")
    percentiles_df = sketches_df.select("*", exploded_estimates).select(
        "cohort", "position", "percentile", "n_values", "estimate"
    )
    return _with_feature_names(percentiles_df, study)


def compute_univariate_auc(df: DataFrame, study: Study) -> DataFrame:
    """Return each candidate's univariate AUC against the label, using the rows where the candidate is finite."""
    values_df = _unpivot(
        df.filter(is_valid_label(study.label)), study, study.label
    ).filter(is_finite("value"))
    positions_df = df.sparkSession.range(
        len(study.candidates), numPartitions=1
    ).selectExpr("int(id) AS position")
    scores_df = positions_df.join(
        auc(values_df, ["position"], "value", study.label), "position", "left"
    ).select(
        "position",
        F.coalesce("n_positive", F.lit(0)).alias("n_closed"),
        F.coalesce("n_negative", F.lit(0)).alias("n_lost"),
        "auc",
    )
    return _with_feature_names(scores_df, study)


def compute_psi(source_df: DataFrame, study: Study, n_bins: int = 10) -> DataFrame:
    """Return the population stability index (PSI) per candidate and calendar quarter, relative to the train period.

    The upper bin edges are the exact train quantiles. Null, NaN and infinite values share one additional bin.
    """
    in_train = study.periods[TRAIN].contains(study.date)
    edges = _compute_quantile_edges(source_df.filter(in_train), study, n_bins)
    position_by_bin = [
        position
        for position, feature_edges in enumerate(edges)
        for _ in range(len(feature_edges) + 2)
    ]
    values_df = source_df.select(
        F.trunc(study.date, "quarter").alias("quarter_start"),
        in_train.alias("in_train"),
        as_vector(study.candidates).alias("values"),
    )
    bin_counts_df = (
        values_df.mapInArrow(
            partial(count_bins, edges),
            "quarter_start date, in_train boolean, counts array<bigint>",
        )
        .select(
            "quarter_start", "in_train", F.posexplode("counts").alias("bin", "rows")
        )
        .groupBy("quarter_start", "bin")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("in_train"), F.col("rows"))).alias("train_rows"),
        )
        .withColumn(
            "position", F.expr(f"array({', '.join(map(str, position_by_bin))})[bin]")
        )
        .repartition("position")
    )

    def window_sum(count_col: str, *partition_cols: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy("position", *partition_cols))

    fractions_df = bin_counts_df.select(
        "*",
        (F.col("rows") / window_sum("rows", "quarter_start")).alias("now"),
        (window_sum("train_rows", "bin") / window_sum("train_rows")).alias("then"),
    )
    actual, expected = (
        F.greatest(name, F.lit(MIN_BIN_FRACTION)) for name in ("now", "then")
    )
    psi_df = (
        fractions_df.filter(F.col("then").isNotNull())
        .groupBy("position", "quarter_start")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum((actual - expected) * F.log(actual / expected)).alias("psi"),
        )
    )
    return _with_feature_names(psi_df, study)


def compute_correlations(usable_df: DataFrame, study: Study) -> DataFrame:
    """Compute the Pearson correlation of each pair of candidates in one pass; null where either is constant."""
    moments = _moments(usable_df, study)
    correlations = {}
    if moments:
        varying_indices = np.flatnonzero(moments.varies[:-1])
        correlations = dict(
            zip(
                itertools.product(varying_indices, repeat=2),
                moments.correlation(varying_indices).ravel().tolist(),
            )
        )
    rows = [
        (feature_a, feature_b, moments.rows if moments else 0, correlations.get((i, j)))
        for (i, feature_a), (j, feature_b) in itertools.combinations(
            enumerate(study.candidates), 2
        )
    ]
    return create_small_df(
        usable_df.sparkSession,
        rows,
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def check_collinearity(usable_df: DataFrame, study: Study) -> DataFrame:
    """Classify each candidate as ``constant``, ``collinear`` or ``ok``, with its variance inflation factor if ok."""
    rows = []
    if moments := _moments(usable_df, study):
        varying_indices = np.flatnonzero(moments.varies[:-1])
        correlation = moments.correlation(varying_indices)
        unexplained_ratios = {
            feature_index: _compute_unexplained_variance_ratio(correlation, i)
            for i, feature_index in enumerate(varying_indices)
        }
        for position, name in enumerate(study.candidates):
            if position not in unexplained_ratios:
                rows.append((name, "constant", None))
            elif unexplained_ratios[position] < COLLINEARITY_TOLERANCE:
                rows.append((name, "collinear", None))
            else:
                rows.append((name, "ok", max(1.0, 1 / unexplained_ratios[position])))
    return create_small_df(
        usable_df.sparkSession, rows, "feature string, verdict string, vif double"
    )


def _compute_unexplained_variance_ratio(
    correlation: np.ndarray, target_index: int
) -> float:
    """Return one minus the R squared from regressing one column on all the others."""
    other_indices = np.delete(np.arange(len(correlation)), target_index)
    other_indices = other_indices[
        find_independent_columns(correlation[np.ix_(other_indices, other_indices)])
    ]
    target_corr = correlation[other_indices, target_index]
    return float(
        1
        - target_corr
        @ np.linalg.solve(
            correlation[np.ix_(other_indices, other_indices)], target_corr
        )
    )


def _moments(usable_df: DataFrame, study: Study) -> Moments | None:
    with PackedRows(usable_df, study.candidates, study.label, keep=False) as packed:
        return packed.moments(packed.cells()) if packed.cells() else None


def _compute_quantile_edges(
    df: DataFrame, study: Study, n_bins: int
) -> list[list[float]]:
    """Return each candidate's bin edges: its distinct finite values at the ranks ceil(k * n / n_bins)."""
    counts_df = (
        _unpivot(df, study)
        .filter(is_finite("value"))
        .groupBy("position", "value")
        .count()
    )
    edges_sql = ", ".join(
        f"min(IF((n_below + count) * {n_bins} >= {k} * n_total, value, NULL))"
        for k in range(1, n_bins)
    )
    edges_df = (
        with_ranks(counts_df, ["position"], "value", "count")
        .groupBy("position")
        .agg(F.expr(f"array({edges_sql})"))
    )
    edges_by_position = dict(edges_df.collect())
    return [
        sorted(set(edges_by_position.get(position, ())))
        for position in range(len(study.candidates))
    ]


def _unpivot(df: DataFrame, study: Study, *id_cols: str) -> DataFrame:
    """Unpivot the candidates into ``position`` and ``value`` rows. Callers aggregate before any shuffle."""
    return df.select(
        *id_cols, F.posexplode(as_vector(study.candidates)).alias("position", "value")
    )


def _with_feature_names(df: DataFrame, study: Study) -> DataFrame:
    """Replace ``position`` with a ``feature`` column holding the candidate's name."""
    feature_name = string_array_literal(study.candidates)[F.col("position")]
    return df.withColumn("position", feature_name).withColumnRenamed(
        "position", "feature"
    )

"""Exact rank statistics that avoid processing a whole group in a single task.

Each statistic starts from counts per distinct value, so ties are aggregated before any sort. The counts are
then range-partitioned into partitions of roughly equal size. Running totals are computed within each
partition, and only one row of totals per group and partition is exchanged between partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.batches import totals_before
from lockstep.sources.folders import checkpoint_to_shared_dir
from lockstep.sources.small import broadcast_if_small


def auc(df: DataFrame, by: Sequence[str], value_col: str, label_col: str) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and ``auc`` for each group.

    The AUC is the fraction of positive-negative pairs in which the positive row has the larger value,
    with ties counting as half. It is null unless the group contains both classes.
    """
    counts_df = df.groupBy(*by, value_col).agg(
        F.count_if(F.col(label_col) == 1).alias("positive"),
        F.count_if(F.col(label_col) == 0).alias("negative"),
    )
    range_totals_df = (
        _with_running_total(counts_df, by, value_col, "negative")
        .groupBy(*by, "range_no")
        .agg(
            F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative"),
            F.sum(F.col("positive") * (F.col("before") + F.col("negative") / 2)).alias(
                "wins"
            ),
        )
    )
    preceding_negatives = _range_offset("negative", by).cast("double")
    return (
        range_totals_df.withColumn(
            "wins", F.col("wins") + F.col("positive") * preceding_negatives
        )
        .groupBy(*by)
        .agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            F.try_divide(
                F.sum("wins"), F.sum("positive").cast("double") * F.sum("negative")
            ).alias("auc"),
        )
    )


def with_ranks(
    counts_df: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``n_below`` (the number of rows with smaller values) and ``n_total`` to counts per group and distinct value."""
    # Range boundaries come from a sample, so checkpoint to make sure both uses below see the same partitions.
    partitioned_df = checkpoint_to_shared_dir(
        _with_running_total(counts_df, by, value_col, count_col)
    )
    join_key = F.struct(*by, "range_no").alias("range_key")
    offsets_df = (
        partitioned_df.groupBy(*by, "range_no")
        .agg(F.sum(count_col).alias("rows"))
        .select(
            join_key,
            _range_offset("rows", by).alias("offset"),
            F.sum("rows").over(Window.partitionBy(*by)).alias("n_total"),
        )
    )
    joined_df = partitioned_df.select("*", join_key).join(
        broadcast_if_small(offsets_df), "range_key"
    )
    return joined_df.select(
        *counts_df.columns,
        (F.col("before") + F.col("offset")).alias("n_below"),
        "n_total"
    )


def _with_running_total(
    counts_df: DataFrame, by: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Range-partition and sort, then add ``range_no`` and ``before``, the group's count of smaller values in the range.

    A window function would add a second shuffle. Sorting by the value alone lets Spark use radix sort.
    """
    partitioned_df = counts_df.repartitionByRange(*by, value_col).sortWithinPartitions(
        value_col
    )
    # The running total depends on row order, so the optimiser must not move the UDF or drop the sort.
    running_total_udf = F.arrow_udf(totals_before, "bigint").asNondeterministic()
    return partitioned_df.withColumn("range_no", F.spark_partition_id()).withColumn(
        "before", running_total_udf("range_no", *by, count_col)
    )


def _range_offset(count_col: str, by: Sequence[str]) -> Column:
    """Return the group's total count in all preceding ranges. Expects one row per group and range."""
    return F.sum(count_col).over(Window.partitionBy(*by).orderBy("range_no")) - F.col(
        count_col
    )

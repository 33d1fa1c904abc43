"""Data quality checks to run on the source table before launching a search."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.values import (
    as_vector,
    is_finite,
    is_valid_label,
    month_start,
    evaluate_once,
    quoted,
)
from lockstep.operators.cohorts import (
    MAGNITUDE_COLUMN,
    in_any_period,
    assign_cohorts,
    filter_usable_rows,
    with_magnitude,
)
from lockstep.operators.segments import Segments, memberships, split_by_segment
from lockstep.sources.small import create_small_df
from lockstep.study import TEST, TRAIN, Study

# 2**14 registers keep a distinct count's standard error under 1%.
_SKETCH_BITS = 14


def check_segments(source: DataFrame, study: Study, segments: Segments) -> DataFrame:
    """Return data quality counts and a ``verdict`` for every segment and cohort, including empty ones."""
    cohort_df = assign_cohorts(with_magnitude(source, study), study)
    complete = F.col(MAGNITUDE_COLUMN).isNotNull()
    finite = is_finite(MAGNITUDE_COLUMN)
    labelled = is_valid_label(study.label)
    conditions = {
        "n_rows": F.col("is_row"),
        "n_complete": complete,
        "n_infinite": complete & ~finite,
        "n_bad_label": complete & ~labelled,
        "n_usable": finite & labelled,
        "n_closed": finite & (F.col(study.label) == 1),
    }
    group_keys = [(segment, cohort) for segment in segments for cohort in study.periods]
    placeholder_df = create_small_df(
        source.sparkSession, group_keys, "segment_name string, cohort string"
    )
    counts_df = (
        split_by_segment(cohort_df, segments)
        .select(
            "segment_name",
            "cohort",
            MAGNITUDE_COLUMN,
            study.label,
            F.lit(True).alias("is_row"),
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("segment_name", "cohort")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    is_single_class = (F.col("n_closed") == 0) | (
        F.col("n_closed") == F.col("n_usable")
    )
    return counts_df.withColumn(
        "verdict",
        F.when(F.col("n_usable") == 0, "empty")
        .when(is_single_class, "one_class")
        .otherwise("ok"),
    )


def count_segment_overlaps(
    source: DataFrame, study: Study, segments: Segments
) -> DataFrame:
    """Count rows and loans for each observed combination of segments. An empty string means no segment."""
    combination = F.concat_ws("|", memberships(dict(sorted(segments.items())))).alias(
        "segments"
    )
    return source.groupBy(combination).agg(
        F.count("*").alias("n_rows"), F.count_distinct(study.entity).alias("n_loans")
    )


def count_loans_by_month(
    source: DataFrame, study: Study, segments: Segments
) -> DataFrame:
    """Count rows and approximate distinct loans, both monthly and cumulative, per segment and month.

    Only fixed-size HyperLogLog sketches are shuffled; the cumulative count comes from their running union.
    """
    monthly_df = (
        split_by_segment(source, segments)
        .groupBy("segment_name", month_start(study.date).alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(study.entity, _SKETCH_BITS).alias("loans"),
        )
    )
    cumulative_sketch = F.hll_union_agg("loans").over(
        Window.partitionBy("segment_name").orderBy("month_start")
    )
    return monthly_df.select(
        "segment_name",
        "month_start",
        "n_rows",
        F.hll_sketch_estimate("loans").alias("approx_loans"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_loans_to_date"),
    )


def measure_train_test_overlap(source: DataFrame, study: Study, by: str) -> DataFrame:
    """Measure leakage per group: the test rows and test loans that also appear in the train cohort.

    Rows are pre-aggregated by loan and group, so each loan's window partition has only one row per group.
    """
    in_train, in_test = (
        study.periods[cohort].contains(study.date) for cohort in (TRAIN, TEST)
    )
    per_loan_df = (
        filter_usable_rows(source.filter(in_any_period(study)), study)
        .groupBy(study.entity, by)
        .agg(
            F.bool_or(in_train).alias("trained"),
            F.count_if(in_test).alias("n_test"),
            F.count_if(in_test & in_train).alias("n_in_train"),
        )
        .withColumn(
            "trained", F.bool_or("trained").over(Window.partitionBy(study.entity))
        )
    )
    n_test_only = F.col("n_test") - F.col("n_in_train")
    return (
        per_loan_df.filter("n_test > 0")
        .groupBy(by)
        .agg(
            F.sum("n_test").alias("n_test"),
            F.sum("n_in_train").alias("n_in_train"),
            F.sum(F.when(F.col("trained"), n_test_only).otherwise(0)).alias(
                "n_known_loan"
            ),
            F.sum(F.when(F.col("trained"), 0).otherwise(n_test_only)).alias("n_fresh"),
            F.count("*").alias("n_loans"),
            F.count_if("trained").alias("n_shared_loans"),
        )
    )


def find_duplicate_keys(source: DataFrame, study: Study, loaded_at: str) -> DataFrame:
    """Return duplicate (loan, date) keys with their distinct version and load counts and a label conflict flag.

    A version is a combination of label and candidate values, and is shuffled as a 128-bit fingerprint instead of
    as dozens of columns. Versions and loads are deduplicated before they are counted, which reduces skew from
    hot keys.
    """
    key_cols = [study.entity, study.date]
    value_cols = (study.label, *study.candidates)
    # Spark's hash skips nulls, so hash their positions as well.
    null_mask = F.expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in value_cols)})"
    )
    fingerprint = [F.xxhash64(F.lit(salt), "version") for salt in ("high", "low")]
    label = F.col(study.label)
    versions_df = source.withColumn(
        "version", evaluate_once(F.struct(as_vector(value_cols), null_mask))
    )
    per_key_df = versions_df.groupBy(*key_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(*fingerprint).alias("n_versions"),
        F.count_distinct(loaded_at).alias("n_loads"),
        (F.bool_or(label.eqNullSafe(0)) & F.bool_or(label.eqNullSafe(1))).alias(
            "label_conflict"
        ),
    )
    return per_key_df.filter("n_rows > 1")

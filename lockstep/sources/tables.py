"""Schemas and readers for the loan book's Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.book import CANDIDATE_FEATURES

SCHEMAS = {
    "loan_observations": (
        "loannumber bigint, observation_dt date, hedgegroup string, submodel string, status string,"
        " hedgestatus string, noappraisalrequired int, lock_age int, loanamount double,"
        " loanlevel_score double, label double,"
        f" {', '.join(f'{name} double' for name in CANDIDATE_FEATURES)},"
        " remarks string, loaded_at timestamp_ntz"
    ),
    "new_features": (
        "record_id bigint, loannumber bigint, observation_dt string, rate_ratio string, rate_spread string,"
        " received_at timestamp_ntz"
    ),
    "feature_csv_lines": "line_id bigint, file_name string, raw_line string",
    "feature_json_lines": "line_id bigint, file_name string, raw_line string",
    "segment_rules": (
        "rule_id bigint, segment_name string, clause_no int, column_name string, text_value string,"
        " number_value double"
    ),
    "variable_lists": "list_id bigint, list_name string, variables array<string>",
    "stored_models": (
        "model_id bigint, hedgegroup string, valid_from date, intercept double,"
        " weights array<struct<variable: string, weight: double>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main table, in which each row is a daily snapshot of a loan."""
    return read_table(spark, data_dir, "loan_observations")


def loaded_before(cutoff: str) -> Column:
    """Return a point-in-time filter for observations loaded before an ISO date or timestamp."""
    return F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

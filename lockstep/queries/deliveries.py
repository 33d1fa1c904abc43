"""Queries that ingest, parse, upsert and join new features from supplier feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep import book
from lockstep.functions import parsing
from lockstep.operators.features import (
    summarise_dates,
    compute_join_coverage,
    join_features,
)
from lockstep.queries import sql_fragments as sql
from lockstep.sources.deliveries import CsvFeed, FeatureFeed, FileFeed, JsonFeed, ingest
from lockstep.sources.folders import WorkFolder
from lockstep.sources.stored import UpsertTable
from lockstep.sources.tables import read_observations, read_table

# Market rates arrive already split into columns, competitor quotes as CSV and loyalty perks as JSON Lines.
RATES_FEED = FeatureFeed(("rate_ratio", "rate_spread"))
QUOTES_FEED = CsvFeed(("quote_gap", "contact_count"), notes=("memo",))
PERKS_FEED = JsonFeed(("perk_amount", "member_years"))

_ARCHIVE_TABLES = {QUOTES_FEED: "feature_csv_lines", PERKS_FEED: "feature_json_lines"}


def restore_feed_files(
    spark: SparkSession, data_dir: str, feed: FileFeed, work_folder: WorkFolder
) -> str:
    """Restore a feed's archived lines to files under ``work_folder`` and return their directory."""
    path = f"{work_folder.path}/files"
    feed.restore_files(read_table(spark, data_dir, _ARCHIVE_TABLES[feed]), path)
    return path


def ingest_csv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the competitor quote CSV files and return each line's stored typed fields and validation status."""
    return _ingest_feed(spark, data_dir, QUOTES_FEED)


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_CELLS = f"""(
    SELECT regexp_full_match(raw_line, '{",".join([_CSV_FIELD_PATTERN] * 5)}') AS is_record,
           CASE WHEN is_record THEN [
               nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
               FOR cell IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS cells
    FROM feature_csv_lines WHERE trim(raw_line, ' ') != '' AND raw_line != '{QUOTES_FEED.header}')"""
_VERDICT_SQL = """CASE WHEN NOT is_record THEN 'malformed'
    WHEN loannumber IS NULL OR observation_dt IS NULL THEN 'bad_key' ELSE 'ok' END AS verdict"""

TYPED_CSV_LINES_SQL = f"""
SELECT {sql.as_identifier("cells[1]")} AS loannumber, {sql.as_date("cells[2]")} AS observation_dt,
       {sql.as_number("cells[3]")} AS quote_gap, {sql.as_number("cells[4]")} AS contact_count, cells[5] AS memo,
       {_VERDICT_SQL}
FROM {_CSV_CELLS}"""


def ingest_json_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the loyalty perk JSON Lines files and return each line's stored typed fields and validation status."""
    return _ingest_feed(spark, data_dir, PERKS_FEED)


NUMBERED_JSON_LINES_SQL = f"""
SELECT line_id, {sql.as_identifier("(record ->> 'loannumber')")} AS loannumber,
       {sql.as_date("(record ->> 'observation_dt')")} AS observation_dt,
       {sql.as_number("(record ->> 'perk_amount')")} AS perk_amount,
       {sql.as_number("(record ->> 'member_years')")} AS member_years, {_VERDICT_SQL}
FROM (SELECT line_id, json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{{]') AS is_record,
             CASE WHEN is_record THEN raw_line END AS record
      FROM feature_json_lines WHERE trim(raw_line, ' ') != '')"""
TYPED_JSON_LINES_SQL = f"SELECT * EXCLUDE (line_id) FROM ({NUMBERED_JSON_LINES_SQL})"


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the competitor quote CSV records with all fields as strings."""
    return QUOTES_FEED.read_cells(
        spark,
        restore_feed_files(spark, data_dir, QUOTES_FEED, WorkFolder(spark, "delivery")),
    )


CSV_CELLS_SQL = f"""
SELECT {", ".join(f"cells[{position}] AS {name}" for position, name in enumerate(QUOTES_FEED.fields, start=1))}
FROM {_CSV_CELLS} WHERE is_record"""


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loyalty perk JSON Lines files and return the typed records that have both join keys."""
    return PERKS_FEED.read_records(
        spark,
        restore_feed_files(spark, data_dir, PERKS_FEED, WorkFolder(spark, "delivery")),
    )


JSON_RECORDS_SQL = (
    f"SELECT * EXCLUDE (verdict) FROM ({TYPED_JSON_LINES_SQL}) WHERE verdict = 'ok'"
)


def type_new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and numeric columns of every rate record. Invalid values become null."""
    return _read_typed_rates(spark, data_dir).select("record_id", *RATES_FEED.fields)


TYPED_RATES_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.TYPED_FEATURES}"


def cast_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw numeric string in the rate records with its count and parsed value."""
    raw_values_df = read_table(spark, data_dir, "new_features").select(
        F.explode(F.array(*RATES_FEED.features)).alias("text")
    )
    value_counts_df = raw_values_df.groupBy("text").agg(F.count("*").alias("n_cells"))
    return value_counts_df.withColumn("value", parsing.parse_number(F.col("text")))


NUMBER_SPELLINGS_SQL = f"""
SELECT text, count(*) AS n_cells, {sql.as_number("text")} AS value
FROM (SELECT unnest([rate_ratio, rate_spread]) AS text FROM new_features) GROUP BY text"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string in the rate records with its count and parsed date."""
    raw_values_df = read_table(spark, data_dir, "new_features").select(
        F.col("observation_dt").alias("text")
    )
    value_counts_df = raw_values_df.groupBy("text").agg(F.count("*").alias("n_cells"))
    return value_counts_df.withColumn("value", parsing.parse_date(F.col("text")))


DATE_SPELLINGS_SQL = f"""
SELECT observation_dt AS text, count(*) AS n_cells, {sql.as_date("observation_dt")} AS value
FROM new_features GROUP BY observation_dt"""


def collect_feature_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct rate record dates into an array, with counts per date and of unparsed dates."""
    return summarise_dates(
        read_table(spark, data_dir, "new_features"), "observation_dt"
    )


FEATURE_DATES_SQL = f"""
SELECT coalesce(list(observation_dt ORDER BY observation_dt) FILTER (observation_dt IS NOT NULL), []) AS dates,
       coalesce(list(n ORDER BY observation_dt) FILTER (observation_dt IS NOT NULL), []) AS counts,
       CAST(coalesce(sum(n) FILTER (observation_dt IS NULL), 0) AS BIGINT) AS n_unparsed
FROM (SELECT observation_dt, count(*) AS n FROM {sql.TYPED_FEATURES} GROUP BY observation_dt)"""


def collect_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct observation dates and their row counts into arrays, for comparison with a feed."""
    return summarise_dates(read_observations(spark, data_dir), "observation_dt").drop(
        "n_unparsed"
    )


OBSERVATION_DATES_SQL = """
SELECT coalesce(list(observation_dt ORDER BY observation_dt), []) AS dates,
       coalesce(list(n ORDER BY observation_dt), []) AS counts
FROM (SELECT observation_dt, count(*) AS n FROM loan_observations GROUP BY observation_dt)"""


def join_new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the observations to the rate records on loan number and observation date."""
    columns = ["record_id", *RATES_FEED.features]
    joined_df = join_features(
        read_observations(spark, data_dir),
        _read_typed_rates(spark, data_dir),
        book.FULL_PORTFOLIO_STUDY,
        columns,
    )
    return joined_df.select(*RATES_FEED.keys, "hedgegroup", "label", *columns)


OBSERVATIONS_WITH_RATES_SQL = f"""
SELECT loannumber, observation_dt, hedgegroup, label, record_id, rate_ratio, rate_spread
FROM loan_observations JOIN {sql.TYPED_FEATURES} USING (loannumber, observation_dt)"""


def new_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations per month that a join with the rate records would drop or duplicate."""
    join_keys_df = FeatureFeed(features=()).typed(
        read_table(spark, data_dir, "new_features")
    )
    return compute_join_coverage(
        read_observations(spark, data_dir), join_keys_df, book.FULL_PORTFOLIO_STUDY
    )


JOIN_COVERAGE_SQL = f"""
WITH records AS MATERIALIZED (SELECT * FROM {sql.TYPED_FEATURES} WHERE observation_dt IS NOT NULL),
partners AS (
    SELECT observation_dt, true AS observed,
           (SELECT count(*) FROM records r
            WHERE r.loannumber = o.loannumber AND r.observation_dt = o.observation_dt) AS n
    FROM loan_observations o
    UNION ALL
    SELECT observation_dt, false,
           (SELECT count(*) FROM loan_observations o
            WHERE r.loannumber = o.loannumber AND r.observation_dt = o.observation_dt)
    FROM records r)
SELECT {sql.MONTH_START} AS month_start, count(*) FILTER (observed) AS n_observations,
       count(*) FILTER (observed AND n = 0) AS n_lost, count(*) FILTER (observed AND n > 1) AS n_multiplied,
       CAST(coalesce(sum(n) FILTER (observed), 0) AS BIGINT) AS n_pairs,
       count(*) FILTER (NOT observed AND n = 0) AS n_orphans
FROM partners GROUP BY month_start"""


def upsert_new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rate records in quarterly batches, keeping the latest record per loan and date."""
    rates_df = _read_typed_rates(spark, data_dir).filter(RATES_FEED.has_keys())
    path = WorkFolder(spark, "current_rates").path
    table = UpsertTable(
        spark,
        path,
        rates_df.schema.toDDL(),
        RATES_FEED.keys,
        ["received_at", "record_id"],
        RATES_FEED.date,
    )
    table.merge_in_turn(
        rates_df, delivery=F.trunc(F.col("received_at").cast("date"), "quarter")
    )
    return table.read().select(*RATES_FEED.keys, "record_id", *RATES_FEED.features)


CURRENT_RATES_SQL = f"""
SELECT loannumber, observation_dt, record_id, rate_ratio, rate_spread FROM {sql.TYPED_FEATURES}
WHERE loannumber IS NOT NULL AND observation_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loannumber, observation_dt ORDER BY received_at DESC, record_id DESC) = 1"""


def _read_typed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RATES_FEED.typed(read_table(spark, data_dir, "new_features"))


def _ingest_feed(spark: SparkSession, data_dir: str, feed: FileFeed) -> DataFrame:
    output_folder = WorkFolder(spark, "ingested")
    archive_df = read_table(spark, data_dir, _ARCHIVE_TABLES[feed])
    with WorkFolder(spark, "delivery") as work_folder:
        input_path = restore_feed_files(spark, data_dir, feed, work_folder)
        return ingest(
            spark,
            feed,
            input_path,
            f"{output_folder.path}/records",
            f"{output_folder.path}/quarantine",
            archive_df,
        )

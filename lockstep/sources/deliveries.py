"""Parsing and ingestion of supplier feature feeds in CSV and JSON Lines format, keyed by loan and date."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lockstep.functions.parsing import parse_date, parse_identifier, parse_number
from lockstep.functions.values import evaluate_once, quoted

_CORRUPT_RECORD_COLUMN = "_unreadable_line"
# Randomly generated for each run so that it cannot collide with a supplier's field name.
_SENTINEL = f"_mark_{uuid.uuid4().hex}"

# Quotes are escaped by doubling them; a backslash is a literal character.
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class FeatureFeed:
    """The schema of a feed: two join keys, followed by numeric ``features`` and free-text ``notes``."""

    features: tuple[str, ...]
    notes: tuple[str, ...] = ()
    entity: str = "loannumber"
    date: str = "observation_dt"

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.date]

    @property
    def fields(self) -> list[str]:
        return [*self.keys, *self.features, *self.notes]

    @property
    def key_schema(self) -> str:
        return f"{quoted(self.entity)} bigint, {quoted(self.date)} date"

    @property
    def feature_schema(self) -> str:
        return ", ".join(f"{quoted(name)} double" for name in self.features)

    def typed(self, raw_df: DataFrame, strict_dates: bool = False) -> DataFrame:
        """Cast the keys and features. Invalid values become null, except dates when ``strict_dates`` is set."""
        typed_columns = {name: parse_number(F.col(name)) for name in self.features}
        typed_columns[self.date] = parse_date(F.col(self.date), strict_dates)
        if isinstance(raw_df.schema[self.entity].dataType, StringType):
            typed_columns[self.entity] = parse_identifier(F.col(self.entity))
        parsed_df = raw_df.withColumns(typed_columns).withColumn(
            "_typed", evaluate_once(F.struct(*typed_columns))
        )
        return parsed_df.withColumns(
            {name: F.col("_typed")[name] for name in typed_columns}
        ).drop("_typed")

    def has_keys(self) -> Column:
        return F.col(self.entity).isNotNull() & F.col(self.date).isNotNull()


class FileFeed(FeatureFeed, ABC):
    """A feed delivered as files with one record per line."""

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each ``raw_line`` into typed fields and a ``verdict``, skipping blank lines and headers.

        The verdict is ``ok``, ``bad_key`` or ``malformed``. All fields of a malformed line are null.
        """
        line = F.col("raw_line")
        parsed_df = lines_df.filter(self._has_content(line)).withColumn(
            "_split", evaluate_once(self._split(line))
        )
        record = self._record(F.col("_split"))
        raw_df = parsed_df.select(
            *lines_df.columns,
            *(record[name].alias(name) for name in self.fields),
            record.isNull().alias("_malformed"),
        )
        status = (
            F.when(F.col("_malformed"), "malformed")
            .when(self.has_keys(), "ok")
            .otherwise("bad_key")
        )
        return self.typed(raw_df).withColumn("verdict", status).drop("_malformed")

    def read_records(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files under ``path`` and return the typed records that have valid join keys."""
        return (
            self.parse(read_lines(spark, path))
            .filter("verdict = 'ok'")
            .select(*self.fields)
        )

    def restore_files(self, lines_df: DataFrame, path: str) -> None:
        """Write archived lines back to feed files, one file per task, without a shuffle."""
        lines_df.select("raw_line").write.option("maxRecordsPerFile", 0).text(path)

    def _has_content(self, line: Column) -> Column:
        return F.trim(line) != ""

    @abstractmethod
    def _split(self, line: Column) -> Column:
        """Parse a line into a format-specific struct."""

    @abstractmethod
    def _record(self, parsed: Column) -> Column:
        """Extract the record's string fields from the parsed struct, or null if the line is malformed."""


@dataclass(frozen=True)
class CsvFeed(FileFeed):
    """A CSV feed with a header line. A valid record has exactly as many fields as the header.

    Set ``layout`` to the files' column names if they are ordered differently from ``fields`` or include extra columns.
    """

    layout: tuple[str, ...] = ()

    @classmethod
    def from_header(
        cls,
        spark: SparkSession,
        path: str,
        features: tuple[str, ...],
        **key_columns: str,
    ) -> CsvFeed:
        """Create a feed whose layout is inferred from the header of the files under ``path``."""
        feed = cls(
            features,
            layout=tuple(spark.read.csv(path, header=True, **_CSV_OPTIONS).columns),
            **key_columns,
        )
        if missing_columns := [name for name in feed.fields if name not in feed.layout]:
            raise ValueError(
                f"the files under {path} have no column {', '.join(missing_columns)}"
            )
        return feed

    @property
    def header(self) -> str:
        return ",".join(self.layout or self.fields)

    @property
    def _schema(self) -> StructType:
        return _build_string_schema(
            [*(self.layout or self.fields), _CORRUPT_RECORD_COLUMN]
        )

    def read_cells(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the well-formed records under ``path`` as strings. A header mismatch fails the job."""
        # Disable column pruning, or the parser would not count the fields that a query does not select.
        reader = spark.read.options(
            header=True, enforceSchema=False, columnPruning=False, **_CSV_OPTIONS
        )
        raw_df = reader.schema(self._schema).csv(path)
        return raw_df.filter(F.col(_CORRUPT_RECORD_COLUMN).isNull()).select(
            *self.fields
        )

    def read_records(self, spark: SparkSession, path: str) -> DataFrame:
        return self.typed(self.read_cells(spark, path)).filter(self.has_keys())

    def restore_files(self, lines_df: DataFrame, path: str) -> None:
        # Every file needs a header. The low 33 bits of the ID are the row index within the partition.
        is_first_row = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
        line = F.concat_ws("\n", F.when(is_first_row, self.header), "raw_line")
        records_df = lines_df.filter(self._has_content(F.col("raw_line"))).withColumn(
            "raw_line", evaluate_once(F.col("raw_line"))
        )
        super().restore_files(records_df.select(line.alias("raw_line")), path)

    def _has_content(self, line: Column) -> Column:
        return super()._has_content(F.rtrim(line, F.lit("\r"))) & (line != self.header)

    def _split(self, line: Column) -> Column:
        return F.from_csv(line, self._schema.toDDL(), _CSV_OPTIONS)

    def _record(self, parsed: Column) -> Column:
        return F.when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed)


class JsonFeed(FileFeed):
    """A JSON Lines feed. A valid line contains exactly one JSON object."""

    def _split(self, line: Column) -> Column:
        # Rewrite -0 as -0.0: the parser drops the integer's sign, which would make it a valid identifier.
        normalised_line = F.regexp_replace(
            line, r'(?<=\w)"\s*+:\s*+-0(?![0-9.eE])', "$0.0"
        )
        # The parser also ignores content after the first value. To detect it, wrap the line in an array with a sentinel.
        wrapped_line = F.concat(
            F.lit(f'{{"{_SENTINEL}":['),
            normalised_line,
            F.lit(f',{{"{_SENTINEL}":"end"}}]}}'),
        )
        array_type = ArrayType(_build_string_schema([*self.fields, _SENTINEL]))
        return F.from_json(
            wrapped_line,
            StructType()
            .add(_SENTINEL, array_type)
            .add(_CORRUPT_RECORD_COLUMN, StringType()),
            _JSON_OPTIONS,
        )

    def _record(self, parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & F.get(elements, 1)[_SENTINEL].isNotNull(),
            F.get(elements, 0),
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per ``raw_line``, with its source ``file_name``.

    Trailing carriage returns are stripped as part of the line ending, unless the line is otherwise blank.
    """
    text_df = spark.read.text(path, lineSep="\n")
    line = F.rtrim("value", F.lit("\r"))
    return text_df.select(
        "_metadata.file_name",
        F.when(F.trim(line) != "", line).otherwise(text_df.value).alias("raw_line"),
    )


def ingest(
    spark: SparkSession,
    feed: FileFeed,
    path: str,
    table_path: str,
    quarantine_path: str,
    archived_lines_df: DataFrame | None = None,
) -> DataFrame:
    """Write a feed's valid records to a typed table and quarantine the rejected lines with their raw text.

    Neither output path may already exist. A CSV header mismatch fails the job before anything is written. If the files
    were restored from ``archived_lines_df``, rejected lines are taken from it to preserve the supplier's file names.
    Returns the fields and verdict of every row written.
    """
    records_df = feed.read_records(spark, path)
    records_df.write.parquet(table_path)
    lines_df = (
        read_lines(spark, path) if archived_lines_df is None else archived_lines_df
    )
    rejected_df = feed.parse(lines_df).filter("verdict != 'ok'")
    rejected_df.write.parquet(quarantine_path)
    valid_df = (
        spark.read.schema(records_df.schema)
        .parquet(table_path)
        .withColumn("verdict", F.lit("ok"))
    )
    return valid_df.unionByName(
        spark.read.schema(rejected_df.schema)
        .parquet(quarantine_path)
        .select(*valid_df.columns)
    )


def _build_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])

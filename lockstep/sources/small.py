"""Helpers for collecting, broadcasting and creating small DataFrames, with row limits to protect the driver."""

from collections.abc import Iterable, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONFIG_ROWS = 100_000
MAX_BROADCAST_ROWS = 500_000


def collect_config_rows(
    df: DataFrame, description: str, limit: int = MAX_CONFIG_ROWS
) -> list[Row]:
    """Collect a manually maintained config table, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow DataFrame if it has at most ``limit`` rows; otherwise return it as is for a shuffle join."""
    arrow_table = df.limit(limit + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
        if len(arrow_table) <= limit
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows such as scores or weights. Using Arrow avoids a Python task on each read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def infer_decimal_type(values: Sequence[Decimal]) -> str:
    """Return the narrowest SQL decimal type that can represent every value."""
    scale = max(0, *(-value.as_tuple().exponent for value in values))
    integer_digits = max(1, *(value.adjusted() + 1 for value in values))
    return f"decimal({integer_digits + scale},{scale})"

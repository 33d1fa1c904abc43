from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.sources.small import create_small_df

# Column names that the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "anchors block contamination copies digest document end entity home item kept label length node pii removed risky"
    " row size spans start term toxicity version"
).split()


@pytest.fixture
def table(spark: SparkSession) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from (ID, text) pairs, with extra columns set to ``"extra"``."""

    def create_documents_df(rows: Sequence[tuple]) -> DataFrame:
        documents_df = create_small_df(
            spark, rows, "doc_id bigint, text string"
        ).coalesce(2)
        return documents_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
        )

    return create_documents_df

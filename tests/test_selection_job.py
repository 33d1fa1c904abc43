"""Test the feature selection job: results, failure handling, cleanup, resuming and the CLI."""

import datetime as dt
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lockstep import book, cli
from lockstep.models.scorer import CohortScorer
from lockstep.plans.job_file import JobFile
from lockstep.queries import deliveries, storage
from lockstep.sources.staging import staged_tables
from lockstep.sources.tables import read_observations
from tests.support.results import assert_rows_equal, run_sql

CANDIDATE_VARIABLES = (
    "creditscore",
    "dti",
    "interestrate",
    "ltv",
    "ispurchaseloan",
    "isrelo",
    "tenure",
)
EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "returning_govt.toml"


@pytest.fixture
def observations(spark, odd_dir):
    return read_observations(spark, odd_dir)


@pytest.fixture
def scored_subsets(monkeypatch):
    """Record every subset passed to `CohortScorer.fit`, across all scorer instances."""
    recorded_subsets = []
    original_fit = CohortScorer.fit

    def fit_spy(self, requests, *args):
        recorded_subsets.extend(subset for _, subset in requests)
        return original_fit(self, requests, *args)

    monkeypatch.setattr(CohortScorer, "fit", fit_spy)
    return recorded_subsets


def mean_absolute_error(predictions_df):
    return predictions_df.groupBy("model_no").agg(
        F.avg(F.abs(F.col("probability") - F.col("won"))).alias("score")
    )


def test_date_validation_writes_error_record_only_on_failure(spark, odd_dir, empty_dir):
    ((_, _, n_missing),) = run_sql(deliveries.FEATURE_DATES_SQL, odd_dir).fetchall()
    message = (
        f"ValueError: {n_missing} records have no month-day-year date in observation_dt"
    )
    assert_rows_equal(
        storage.sink_error_record(spark, odd_dir),
        [(message, spark.sparkContext.applicationId)],
    )
    assert storage.sink_error_record(spark, empty_dir).count() == 0


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert deliveries.collect_dates.__doc__ in capsys.readouterr().out
    cli.main(["query", "collect_dates", odd_dir, "--output", str(tmp_path / "dates")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dates")),
        deliveries.collect_dates(spark, odd_dir).collect(),
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "read_observations", odd_dir])


def test_example_config_is_valid_with_and_without_optional_settings(tmp_path):
    assert (
        JobFile.load(EXAMPLE_CONFIG_PATH).job.study.columns
        == book.RETURNING_GOVT_STUDY.columns
    )
    exclude_alternatives = (
        r"(?!staging = |staged_|streamed_|progress_folder = |path = \"/data/loan)"
    )
    (tmp_path / "all.toml").write_text(
        re.sub(
            rf"(?m)^# {exclude_alternatives}(?=\w+ = |\[)",
            "",
            EXAMPLE_CONFIG_PATH.read_text(),
        )
    )
    job = JobFile.load(tmp_path / "all.toml").job
    assert job.study.candidates[:3] == ("quote_gap", "contact_count", "creditscore")
    assert job.new_climb().start == ("creditscore", "dti")


def test_job_config_sets_catalog_implementation(spark, tmp_path, monkeypatch):
    captured_settings = {}
    monkeypatch.setattr(
        cli,
        "start_session",
        lambda name, settings: captured_settings.update(settings) or spark,
    )
    (tmp_path / "job.toml").write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace("/data/selections", str(tmp_path))
    )
    with pytest.raises(ValueError, match="needs the hive catalog"):
        cli.main(["select", str(tmp_path / "job.toml")])
    assert captured_settings == {"spark.sql.catalogImplementation": "hive"}


def test_unknown_config_key_is_reported_before_spark_starts(tmp_path, capsys):
    (tmp_path / "job.toml").write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace("metric =", "metrik =")
    )
    with pytest.raises(SystemExit):
        cli.main(["select", str(tmp_path / "job.toml")])
    assert "metrik" in capsys.readouterr().err

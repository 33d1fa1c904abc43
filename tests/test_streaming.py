"""Tests that streaming results do not depend on row order, micro-batch boundaries or restarts."""

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lockstep import book
from lockstep.queries import streams
from lockstep.queries.deliveries import NUMBERED_JSON_LINES_SQL, PERKS_FEED, RATES_FEED
from lockstep.queries.storage import STAGED_COHORTS_SQL
from lockstep.sources.small import create_small_df
from lockstep.sources.tables import SCHEMAS, read_table_stream, read_table
from lockstep.streaming.cohorts import CohortStream
from lockstep.streaming.features import FeedUpsertStream, FeatureJoinStream
from lockstep.streaming.monitors import CloseRateMonitor, ExpectedClosingsStream
from lockstep.streaming.refresh import ModelRefreshStream
from tests.support import brute_force as bf
from tests.support import odd_book
from tests.support.results import assert_matches_sql


class LandingZone:
    """A streaming source directory that receives table rows in batches of Parquet files."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def add(self, table_name, rows):
        folder = self.folder / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")
        return read_table_stream(self.spark, str(self.folder), table_name)

    def waves(self, *table_names, num_batches=3):
        """Write the named edge-case tables in random batches, yielding their streaming DataFrames after each batch."""
        rng = np.random.default_rng(0)
        tables = odd_book.tables()
        batch_indices = {
            name: np.array_split(rng.permutation(len(tables[name])), num_batches)
            for name in table_names
        }
        for batch_id in range(num_batches):
            yield [
                self.add(name, tables[name].take(batch_indices[name][batch_id]))
                for name in table_names
            ]


def run_batches_with_restarts(create_job, batches):
    """Restart the job for each batch and return the final result.

    On the second batch, a job with `take_batch` fails after writing its output but before Spark commits the batch.
    """
    for batch_id, sources in enumerate(batches):
        failing_job = create_job()
        if batch_id == 1 and hasattr(failing_job, "take_batch"):

            def process_then_fail(*args, process_batch=failing_job.take_batch):
                process_batch(*args)
                raise ConnectionError("power cut")

            failing_job.take_batch = process_then_fail
            with pytest.raises(StreamingQueryException, match="power cut"):
                failing_job.catch_up(*sources)
        create_job().catch_up(*sources)
    return create_job().catch_up(*sources)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def test_cohort_stream_matches_sql(spark, landing, path, odd_dir):
    def create_job():
        return CohortStream(
            spark, path, book.RETURNING_GOVT_STUDY, SCHEMAS["loan_observations"]
        )

    staged_df = run_batches_with_restarts(
        create_job, landing.waves("loan_observations")
    )
    assert_matches_sql(
        staged_df.select("cohort", *book.RETURNING_GOVT_STUDY.columns),
        STAGED_COHORTS_SQL,
        odd_dir,
    )


def test_upserted_and_quarantined_records_match_sql(spark, landing, path, odd_dir):
    records_df = run_batches_with_restarts(
        lambda: FeedUpsertStream(spark, path, PERKS_FEED),
        landing.waves("feature_json_lines"),
    )
    assert_matches_sql(records_df, streams.CURRENT_PERKS_SQL, odd_dir)
    rejected_df = (
        FeedUpsertStream(spark, path, PERKS_FEED)
        .quarantine.read()
        .select("line_id", "verdict")
    )
    rejected_sql = f"SELECT line_id, verdict FROM ({NUMBERED_JSON_LINES_SQL}) WHERE verdict != 'ok'"
    assert_matches_sql(rejected_df, rejected_sql, odd_dir)


def test_malformed_json_does_not_overwrite_existing_record(spark, path):
    # The second line is deliberately malformed.
    key_fields = '"loannumber":1,"observation_dt":"2-3-2019"'
    job = FeedUpsertStream(spark, path, PERKS_FEED)
    lines = [f'{{{key_fields},"perk_amount":5}}', f"{{{key_fields}}},null]}} junk"]
    for index, line in enumerate(lines):
        job.take_batch(
            create_small_df(spark, [(index, line)], "line_id bigint, raw_line string"),
            index,
        )
    assert job.read().collect() == [(1, dt.date(2019, 2, 3), 0, 5.0, None)]


def test_interval_join_matches_sql(spark, landing, path, odd_dir):
    batches = landing.waves("loan_observations", "new_features")
    joined_df = run_batches_with_restarts(
        lambda: FeatureJoinStream(spark, path, RATES_FEED, dt.timedelta(hours=720)),
        batches,
    )
    assert_matches_sql(joined_df, streams.INTERVAL_JOIN_SQL, odd_dir)


def test_expected_closings_match_sql(spark, landing, path, odd_dir):
    def create_job():
        models_df = read_table(spark, odd_dir, "stored_models")
        return ExpectedClosingsStream(
            spark,
            path,
            book.FULL_PORTFOLIO_STUDY,
            models_df,
            "hedgegroup",
            "loanamount",
        )

    metrics_df = run_batches_with_restarts(
        create_job, landing.waves("loan_observations")
    )
    assert_matches_sql(metrics_df, streams.EXPECTED_CLOSINGS_SQL, odd_dir)


def test_weekly_closings_match_sql(spark, landing, path, odd_dir):
    def create_job():
        return CloseRateMonitor(
            spark, path, book.FULL_PORTFOLIO_STUDY, "hedgegroup", "loanlevel_score"
        )

    metrics_df = run_batches_with_restarts(
        create_job, landing.waves("loan_observations")
    )
    assert_matches_sql(metrics_df, streams.WEEKLY_CLOSINGS_SQL, odd_dir)


def excess_loss(weights_df, data_dir):
    """Return the log loss of the published weights minus that of the optimal fit, over all valid training rows."""
    train_pdf = bf.table(data_dir, "loan_observations")
    train_pdf = train_pdf[
        np.isfinite(train_pdf[bf.BASE_FEATURES]).all(axis=1)
        & train_pdf.label.isin([0, 1])
    ]
    terms = weights_df.collect()
    assert [(term.term, term.n_rows) for term in terms] == [
        (name, len(train_pdf)) for name in [*bf.BASE_FEATURES, "intercept"]
    ]
    probs = bf.sigmoid(
        bf.build_design_matrix(train_pdf, bf.BASE_FEATURES)
        @ [term.weight for term in terms]
    )
    return bf.log_loss(probs, train_pdf) - bf.log_loss(
        bf.predict(train_pdf, train_pdf, bf.BASE_FEATURES), train_pdf
    )


@pytest.mark.parametrize(
    "order", ["loaded_at", "label", "creditscore", "ispurchaseloan"]
)
def test_refreshed_weights_are_near_optimal_for_any_row_order(
    spark, landing, path, medium_dir, order
):
    observations = pq.read_table(f"{medium_dir}/loan_observations.parquet").sort_by(
        order
    )
    batch_indices = np.split(
        np.arange(len(observations)), [1, 8, 40, 5000, 10_000, 20_000]
    )
    batches = (
        [landing.add("loan_observations", observations.take(indices))]
        for indices in batch_indices
    )
    weights_df = run_batches_with_restarts(
        lambda: ModelRefreshStream(spark, path, book.BASELINE_FEATURES), batches
    )
    assert excess_loss(weights_df, medium_dir) < 1e-4


@pytest.mark.parametrize(("value", "count"), [(9_999, 30), (99_999, 3)])
@pytest.mark.parametrize("batches", [3, 30])
@pytest.mark.parametrize("come_first", [True, False])
def test_refreshed_weights_stay_near_optimal_with_outliers(
    spark, path, medium_dir, value, count, batches, come_first
):
    train_pdf = bf.table(medium_dir, "loan_observations")[[*bf.BASE_FEATURES, "label"]]
    train_pdf = train_pdf[
        np.isfinite(train_pdf).all(axis=1) & train_pdf.label.isin([0, 1])
    ].copy()
    closed_indices = train_pdf.index[train_pdf.label == 1]
    # Deliberately corrupt some credit scores to create outliers.
    train_pdf.loc[
        closed_indices[:count] if come_first else closed_indices[-count:], "creditscore"
    ] = value
    job = ModelRefreshStream(spark, path, book.BASELINE_FEATURES)
    for batch_id, indices in enumerate(np.array_split(train_pdf.index, batches)):
        job.take_batch(
            spark.createDataFrame(pa.table(train_pdf.loc[indices])).coalesce(1),
            batch_id,
        )
    probs = bf.sigmoid(
        bf.build_design_matrix(train_pdf, bf.BASE_FEATURES)
        @ [term.weight for term in job.read().collect()]
    )
    assert (
        bf.log_loss(probs, train_pdf)
        - bf.log_loss(bf.predict(train_pdf, train_pdf, bf.BASE_FEATURES), train_pdf)
        < 1e-4
    )
    assert len(job.current().cells) < 40


def test_single_batch_gives_optimal_weights(spark, odd_dir):
    assert excess_loss(streams.stream_model_refresh(spark, odd_dir), odd_dir) < 1e-9


def test_separable_data_gives_finite_weights_and_near_zero_loss(spark, landing, path):
    observations = odd_book.tables()["loan_observations"]
    pdf = observations.select(bf.BASE_FEATURES).to_pandas()
    pdf["label"] = (
        pdf.creditscore / 50 - pdf.dti / 9 + pdf.requiredpts / 0.77 > 11
    ) * 1.0
    observations = observations.drop_columns("label").append_column(
        "label", [pdf.label]
    )
    weights = (
        ModelRefreshStream(spark, path, book.BASELINE_FEATURES)
        .catch_up(landing.add("loan_observations", observations))
        .collect()
    )
    pdf = pdf[np.isfinite(pdf).all(axis=1)]
    assert (
        bf.log_loss(
            bf.sigmoid(
                bf.build_design_matrix(pdf, bf.BASE_FEATURES)
                @ [term.weight for term in weights]
            ),
            pdf,
        )
        < 0.002
    )


@pytest.mark.parametrize("tables", ["one_label_dir", "empty_dir"])
def test_no_weights_without_both_labels(spark, request, tables):
    assert (
        streams.stream_model_refresh(spark, request.getfixturevalue(tables)).count()
        == 0
    )

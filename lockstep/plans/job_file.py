"""A selection job described in a TOML file. ``examples/returning_govt.toml`` shows every setting."""

from __future__ import annotations

import pkgutil
import tomllib
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep import book
from lockstep.models.newton import Penalty
from lockstep.operators.features import join_features, require_unique_keys
from lockstep.operators.search import StopRule
from lockstep.plans.selection import (
    SelectionJob,
    Staging,
    run_segment_selections,
    run_selection,
    run_staged_selection,
)
from lockstep.session import setting
from lockstep.sources.deliveries import CsvFeed, JsonFeed
from lockstep.sources.results import ResultStore
from lockstep.sources.staging import StagedCohorts
from lockstep.streaming.cohorts import read_streamed_cohorts
from lockstep.study import BACK_TEST, TEST, TRAIN, Period, Study

CATALOG_SETTING = "spark.sql.catalogImplementation"


@dataclass(frozen=True)
class SourceConfig:
    """The job's input data source.

    Observations are read from a catalog ``table``, or from files in the given ``format`` under ``path``. Prebuilt
    cohorts are read from ``staged_tables`` (keyed by cohort name), a ``staged_folder``, or a ``streamed_folder``.
    """

    table: str | None = None
    path: str | None = None
    format: str = "parquet"
    staged_tables: Mapping[str, str] | None = None
    staged_folder: str | None = None
    streamed_folder: str | None = None

    def __post_init__(self) -> None:
        if (
            sum(
                map(
                    bool,
                    (
                        self.table,
                        self.path,
                        self.staged_tables,
                        self.staged_folder,
                        self.streamed_folder,
                    ),
                )
            )
            != 1
        ):
            raise ValueError(
                "the source needs either a table, a path or one kind of staged cohorts"
            )

    @property
    def is_staged(self) -> bool:
        return not (self.table or self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.staged_tables:
            return StagedCohorts(spark, self.staged_tables).read_all()
        if self.staged_folder:
            return StagedCohorts.reopen(spark, self.staged_folder).read_all()
        if self.streamed_folder:
            return read_streamed_cohorts(spark, self.streamed_folder)
        return (
            spark.table(self.table)
            if self.table
            else spark.read.load(self.path, self.format)
        )


@dataclass(frozen=True)
class OutputConfig:
    """The output folder for the trace, and an optional checkpoint folder that makes the run resumable."""

    folder: str
    progress_folder: str | None = None


@dataclass(frozen=True)
class NewFeaturesConfig:
    """A ``csv`` or ``json`` feed whose ``columns`` are added to the candidate features.

    Duplicate (loan, date) keys fail the job unless ``allow_repeated_keys`` is set, in which case the join keeps
    every matching pair.
    """

    path: str
    format: str
    columns: Sequence[str]
    allow_repeated_keys: bool = False

    def __post_init__(self) -> None:
        if self.format not in ("csv", "json"):
            raise ValueError(f"new features come as csv or json, not as {self.format}")

    def join(self, observations_df: DataFrame, study: Study) -> DataFrame:
        spark = observations_df.sparkSession
        key_columns = {"entity": study.entity, "date": study.date}
        if self.format == "csv":
            feed = CsvFeed.from_header(
                spark, self.path, tuple(self.columns), **key_columns
            )
        else:
            feed = JsonFeed(tuple(self.columns), **key_columns)
        features_df = feed.read_records(spark, self.path)
        if not self.allow_repeated_keys:
            require_unique_keys(features_df, feed.keys)
        return join_features(observations_df, features_df, study, self.columns)


@dataclass(frozen=True)
class JobFile:
    """The full configuration for one run. Feature selection runs separately for each entry in ``segments``.

    ``session`` holds the Spark settings to start the session with. If a session is already running, only the
    runtime-modifiable settings are applied, for the duration of the run.
    """

    source: SourceConfig
    output: OutputConfig
    job: SelectionJob
    new_features: Sequence[NewFeaturesConfig] = ()
    segments: Mapping[str, str] = field(default_factory=dict)
    session: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.segments and (self.output.progress_folder or self.source.is_staged):
            raise ValueError(
                "saved progress and staged cohorts are for a single segment only"
            )

    @classmethod
    def load(cls, path: str | Path) -> JobFile:
        """Load and validate a config file. Raises ``ValueError`` if a setting is missing or unknown."""
        try:
            return cls.parse(Path(path).read_text(encoding="utf-8"))
        except (AttributeError, ImportError, TypeError, ValueError) as error:
            raise ValueError(f"{path}: {error}") from error

    @classmethod
    def parse(cls, text: str) -> JobFile:
        return cls._of(**tomllib.loads(text))

    def run(self, spark: SparkSession) -> DataFrame:
        """Run the job and return the trace it wrote."""
        result_store = ResultStore(spark, self.output.folder)
        with ExitStack() as stack:
            with result_store.recording_errors():
                for key, value in self.session.items():
                    if spark.conf.isModifiable(key):
                        stack.enter_context(setting(spark, key, value))
                    elif key == CATALOG_SETTING and spark.conf.get(key) != value:
                        raise ValueError(
                            f"the job needs the {value} catalog, but the session was started without it"
                        )
                source_df = self.source.read(spark)
                for feed_config in self.new_features:
                    source_df = feed_config.join(source_df, self.job.study)
            if self.segments:
                segments = {
                    name: F.expr(predicate) for name, predicate in self.segments.items()
                }
                return run_segment_selections(
                    source_df, segments, self.job, result_store
                )
            selection_fn = (
                run_staged_selection if self.source.is_staged else run_selection
            )
            return selection_fn(
                source_df, self.job, result_store, self.output.progress_folder
            )

    @classmethod
    def _of(
        cls,
        result_name: str,
        source: Mapping[str, Any],
        output: Mapping[str, Any],
        cohorts: Mapping[str, Any],
        search: Mapping[str, Any] | None = None,
        stop: Mapping[str, Any] | None = None,
        penalty: Mapping[str, Any] | None = None,
        staging: Mapping[str, Any] | bool = True,
        new_features: Sequence[Mapping[str, Any]] = (),
        segments: Mapping[str, str] | None = None,
        session: Mapping[str, Any] | None = None,
    ) -> JobFile:
        feed_configs = [NewFeaturesConfig(**settings) for settings in new_features]
        study = _study(**cohorts).with_new_candidates(
            [name for feed_config in feed_configs for name in feed_config.columns]
        )
        search = dict(search or {})
        if ":" in search.get("metric", ""):
            search.setdefault("metric_id", search["metric"])
            search["metric"] = pkgutil.resolve_name(search["metric"])
        job = SelectionJob(
            result_name,
            study,
            rule=StopRule(**stop or {}),
            penalty=Penalty(**penalty or {}),
            staging=(
                Staging(**staging)
                if isinstance(staging, Mapping)
                else Staging() if staging else None
            ),
            **search,
        )
        return cls(
            SourceConfig(**source),
            OutputConfig(**output),
            job,
            feed_configs,
            segments or {},
            _build_session_config(**session or {}),
        )


def _build_session_config(
    catalog: str | None = None, settings: Mapping[str, Any] | None = None
) -> dict[str, str]:
    if catalog not in (None, "hive", "in-memory"):
        raise ValueError(f"the catalog is hive or in-memory, not {catalog}")
    if any(isinstance(value, Mapping) for value in (settings or {}).values()):
        raise ValueError("the name of a Spark setting needs quotes around it")
    spark_conf = {key: str(value) for key, value in (settings or {}).items()}
    return {**spark_conf, CATALOG_SETTING: catalog} if catalog else spark_conf


def _study(
    train: Sequence,
    test: Sequence,
    back_test: Sequence | None = None,
    candidates: Sequence[str] = book.CANDIDATE_FEATURES,
    pass_through: Sequence[str] = (),
    **settings: str,
) -> Study:
    periods = {TRAIN: Period.of(*train), TEST: Period.of(*test)}
    if back_test:
        periods[BACK_TEST] = Period.of(*back_test)
    return Study(
        tuple(candidates), periods, pass_through=tuple(pass_through), **settings
    )

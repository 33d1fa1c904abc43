"""Model publishing: rerun feature selection for each group and store the resulting models as new versions."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lockstep.models.logistic import LogisticModel
from lockstep.plans.selection import SelectionJob, select_per_segment
from lockstep.sources.results import ResultStore
from lockstep.sources.small import collect_config_rows, create_small_df
from lockstep.sources.stored import BatchTable


class ModelVersions:
    """An append-only table of scorecard versions for the groups in column ``by``.

    The table is initialized from ``initial_df`` unless it already exists. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, initial_df: DataFrame, by: str):
        self.by = by
        self._columns = ["model_id", by, "valid_from", "intercept", "weights"]
        self._table = BatchTable(
            spark, path, initial_df.select(*self._columns).schema.toDDL()
        )
        self._table.append(0, initial_df.select(*self._columns))

    def read(self) -> DataFrame:
        return self._table.read()

    def in_force_before(self, cutoff_date: dt.date) -> dict[str, Row]:
        """Return each group's version with the latest ``valid_from`` before ``cutoff_date``. Ties go to the highest id."""
        prior_df = self.read().filter(
            F.col(self.by).isNotNull() & (F.col("valid_from") < cutoff_date)
        )
        versions = sorted(
            collect_config_rows(prior_df, "models"),
            key=lambda model: (model.valid_from, model.model_id),
        )
        return {version[self.by]: version for version in versions}

    def publish(
        self, models: Mapping[str, LogisticModel], valid_from: dt.date
    ) -> dict[str, int]:
        """Append each group's model as a version effective from ``valid_from``, and return the model ids by group.

        If a group's latest version for that date already matches the model, its id is reused.
        """
        versions = sorted(
            collect_config_rows(self.read(), "models"),
            key=lambda version: version.model_id,
        )
        same_date_versions = {
            version[self.by]: version
            for version in versions
            if version.valid_from == valid_from
        }
        next_id = versions[-1].model_id + 1 if versions else 0
        model_ids = {}
        new_rows = []
        for group, model in models.items():
            if group in same_date_versions and _is_same_model(
                same_date_versions[group], model
            ):
                model_ids[group] = same_date_versions[group].model_id
            else:
                model_ids[group] = next_id + len(new_rows)
                new_rows.append(
                    (
                        model_ids[group],
                        group,
                        valid_from,
                        model.intercept,
                        list(model.weights.items()),
                    )
                )
        if new_rows:
            self._table.append(
                len(self._table),
                create_small_df(self._table.spark, new_rows, self._table.schema),
            )
        return model_ids


def reselect_and_publish(
    source_df: DataFrame,
    job: SelectionJob,
    versions: ModelVersions,
    valid_from: dt.date,
    result_store: ResultStore,
) -> DataFrame:
    """Run feature selection from each group's current model, and publish the final model effective ``valid_from``.

    Returns one row per group that could be searched: the group, ``start_model_id``, the new ``model_id``, and the
    last step's ``variables`` and ``score``. Traces and error records are written per group under ``result_store``.
    """
    incumbents = versions.in_force_before(valid_from)
    group_filters = {group: F.col(versions.by) == group for group in incumbents}
    incumbent_features = {
        group: {entry.variable for entry in model.weights or () if entry}
        for group, model in incumbents.items()
    }
    start_subsets = {
        group: [
            name for name in job.study.candidates if name in incumbent_features[group]
        ]
        for group in group_filters
    }
    selections = select_per_segment(
        source_df, group_filters, job, result_store, start_subsets
    )
    model_ids = versions.publish(
        {group: selection.model for group, selection in selections.items()}, valid_from
    )
    last_steps = {
        group: max(selection.trace.collect()) for group, selection in selections.items()
    }
    rows = [
        (
            group,
            incumbents[group].model_id,
            model_ids[group],
            step.variables,
            step.score,
        )
        for group, step in last_steps.items()
    ]
    schema = f"{versions.by} string, start_model_id bigint, model_id bigint, variables array<string>, score double"
    return create_small_df(source_df.sparkSession, rows, schema)


def _is_same_model(version: Row, model: LogisticModel) -> bool:
    """Check whether a stored version matches the model, allowing for floating-point error from summation order."""
    stored = {
        "intercept": version.intercept,
        **dict(filter(None, version.weights or ())),
    }
    fitted = dict(model.terms())
    if stored.keys() != fitted.keys() or None in stored.values():
        return False
    return all(
        math.isclose(stored[name], weight, rel_tol=1e-6, abs_tol=1e-12)
        for name, weight in fitted.items()
    )

"""Test publishing new versions to the model table."""

import datetime as dt

from lockstep.models.logistic import LogisticModel
from lockstep.plans.publishing import ModelVersions
from lockstep.sources.tables import read_table
from tests.support.results import assert_rows_equal

DAY = dt.date(2020, 4, 11)


def test_publish_is_idempotent_and_preserves_existing_versions(
    spark, odd_dir, tmp_path
):
    existing_df = read_table(spark, odd_dir, "stored_models")

    def publish(weight):
        versions = ModelVersions(spark, str(tmp_path), existing_df, "hedgegroup")
        return (
            versions,
            versions.publish({"NEW": LogisticModel(0.5, {"dti": weight})}, DAY)["NEW"],
        )

    (_, first_id), (_, republished_id), (versions, updated_id) = (
        publish(0.1),
        publish(0.1 + 1e-12),
        publish(0.2),
    )
    expected_new_rows = [
        (model_id, "NEW", DAY, 0.5, [("dti", weight)])
        for model_id, weight in ((first_id, 0.1), (updated_id, 0.2))
    ]
    assert first_id == republished_id < updated_id and first_id > max(
        model.model_id for model in existing_df.collect()
    )
    assert (
        sorted(versions.read().filter(f"model_id >= {first_id}").collect())
        == expected_new_rows
    )
    assert_rows_equal(
        versions.read().filter(f"model_id < {first_id}").exceptAll(existing_df), []
    )
    assert versions.read().count() == existing_df.count() + 2
    assert (
        versions.in_force_before(DAY + dt.timedelta(days=1))["NEW"].model_id
        == updated_id
    )

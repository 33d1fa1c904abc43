"""Point-in-time scoring: score each row with the stored model that was in effect on its date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.losses import sigmoid
from lockstep.functions.values import (
    finite_or_null,
    quoted,
    balanced_sum_sql,
    string_array_literal,
)
from lockstep.study import Study


def apply_scorecards(
    df: DataFrame, models_df: DataFrame, study: Study, by: str
) -> DataFrame:
    """Add ``model_id`` and ``probability`` to each row of a batch or streaming DataFrame.

    Each row uses the model in its group with the latest ``valid_from`` on or before its date, with ties going
    to the highest ID. The probability is null if no model matches, the model is invalid, or a required feature
    value is not finite. Models are converted to non-overlapping validity intervals, so each row matches at most
    one and no deduplication is needed after the join. Spark broadcasts the models if their measured size allows.
    """
    model_features_df = models_df.select(
        F.explode("weights.variable").alias("name")
    ).filter(F.col("name").isin(*study.candidates))
    feature_cols = sorted(name for (name,) in model_features_df.distinct().collect())
    scorecards_df = _prepare_scorecards(models_df, feature_cols, by)
    row_date = F.col(study.date)
    join_condition = (F.col(by) == F.col("card_group")) & (
        row_date >= F.col("valid_from")
    )
    join_condition &= F.col("valid_until").isNull() | (row_date < F.col("valid_until"))
    term_exprs = (
        f"IF(slopes[{index}] IS NULL, 0D, slopes[{index}] * IF(abs({name}) < double('Infinity'), {name}, NULL))"
        for index, name in enumerate(map(quoted, feature_cols))
    )
    probability = sigmoid(F.expr(balanced_sum_sql(["intercept", *term_exprs])))
    return df.join(scorecards_df, join_condition, "left").select(
        *df.columns, "model_id", probability.alias("probability")
    )


def _prepare_scorecards(
    models_df: DataFrame, feature_cols: list[str], by: str
) -> DataFrame:
    """Return each model with its validity interval and one slope per feature. Invalid models get a null intercept."""
    feature_names = string_array_literal(feature_cols)
    entries = F.coalesce(
        "weights", F.array().cast(models_df.schema["weights"].dataType)
    )
    has_valid_weights = F.forall(
        entries,
        lambda e: F.array_contains(feature_names, e.variable)
        & finite_or_null(e.weight).isNotNull(),
    )
    slopes = F.transform(
        feature_names,
        lambda name: F.aggregate(
            F.filter(entries, lambda entry: entry.variable == name),
            F.lit(None).cast("double"),
            lambda acc, entry: F.coalesce(acc, F.lit(0.0)) + entry.weight,
        ),
    )
    return models_df.select(
        F.col(by).alias("card_group"),
        "model_id",
        "valid_from",
        F.lead("valid_from")
        .over(Window.partitionBy(by).orderBy("valid_from", "model_id"))
        .alias("valid_until"),
        F.when(has_valid_weights, finite_or_null(F.col("intercept"))).alias(
            "intercept"
        ),
        slopes.alias("slopes"),
    )

"""Statistical inference for models: standard errors, bootstrapped feature gains and permutation importance."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.losses import log_loss, sigmoid
from lockstep.models.fitter import Fitter, FitRequest, TrainTestSplit
from lockstep.models.logistic import LogisticModel
from lockstep.models.moments import Moments
from lockstep.models.packed import PackedRows
from lockstep.models.scorer import CohortScorer
from lockstep.operators.cohorts import get_usable_cohort_rows
from lockstep.sources.small import create_small_df
from lockstep.study import TEST, TRAIN, Study

ROWS_PER_SHUFFLE_BUCKET = 20_000


def compute_standard_errors(
    source_df: DataFrame, study: Study, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit on the train cohort and return the coefficients with classical and loan-clustered sandwich standard errors.

    A constant feature has a coefficient of 0 and null standard errors.
    """
    train_df = get_usable_cohort_rows(source_df, study.only(TRAIN))
    rows = []
    with PackedRows(train_df, feature_cols, study.label) as packed:
        cells = packed.cells()
        if packed.has_both_labels(cells):
            (fit,) = Fitter(packed).fit(
                [FitRequest(TrainTestSplit(cells), feature_cols)]
            )
            std_errors = _compute_term_standard_errors(
                train_df, study, fit.model, packed.moments(cells)
            )
            rows = [
                (*term, *term_errors)
                for term, term_errors in zip(fit.model.terms(), std_errors)
            ]
    return create_small_df(
        source_df.sparkSession,
        rows,
        "term string, weight double, std_error double, loan_std_error double",
    )


def _compute_term_standard_errors(
    train_df: DataFrame, study: Study, model: LogisticModel, moments: Moments
) -> list[tuple]:
    """Return each term's classical and clustered standard errors.

    Sums are computed on standardised features so that the matrices are well conditioned.
    """
    varying_indices = np.flatnonzero(moments.varies[:-1])
    centre = moments.mean[varying_indices]
    scale = np.sqrt(moments.scatter.diagonal()[varying_indices] / moments.weight)
    feature_cols = list(model.weights)
    terms = [
        (F.col(feature_cols[i]) - float(c)) / float(s)
        for i, c, s in zip(varying_indices, centre, scale)
    ] + [F.lit(1.0)]
    n_terms = len(terms)
    design_df = train_df.select(
        study.entity,
        model.probability().alias("p"),
        F.col(study.label).alias("y"),
        *(term.alias(f"x{i}") for i, term in enumerate(terms)),
    ).persist()
    try:
        fisher_information = _sum_outer_products(design_df, n_terms, "p * (1 - p)")
        loan_gradients_df = design_df.groupBy(study.entity).agg(
            *(F.expr(f"sum((y - p) * x{i}) AS x{i}") for i in range(n_terms))
        )
        gradient_covariance = _sum_outer_products(loan_gradients_df, n_terms, "1")
    finally:
        design_df.unpersist()

    unscale_matrix = np.diag([*(1 / scale), 1.0])
    unscale_matrix[-1, :-1] = -centre / scale
    influence = unscale_matrix @ np.linalg.pinv(fisher_information, hermitian=True)
    variances = [
        np.diag(influence @ middle @ influence.T)
        for middle in (fisher_information, gradient_covariance)
    ]
    errors_by_index = dict(
        zip(
            [*varying_indices, len(feature_cols)],
            np.sqrt(np.maximum(variances, 0)).T.tolist(),
        )
    )
    return [
        tuple(errors_by_index.get(index, (None, None)))
        for index in range(len(feature_cols) + 1)
    ]


def _sum_outer_products(df: DataFrame, n_terms: int, weight_expr: str) -> np.ndarray:
    """Return the weighted sum of outer products of the columns ``x0``, ``x1`` and so on."""
    row_indices, col_indices = np.triu_indices(n_terms)
    sums = df.selectExpr(
        *(f"sum({weight_expr} * x{i} * x{j})" for i, j in zip(row_indices, col_indices))
    ).first()
    matrix = np.empty((n_terms, n_terms))
    matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = tuple(sums)
    return matrix


def bootstrap_feature_gains(
    source_df: DataFrame,
    study: Study,
    base_features: Sequence[str],
    new_features: Sequence[str],
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return test log-loss before and after adding each feature, with a loan-level bootstrap standard error of the gain.

    Models are fitted once. Each resample gives every loan a Poisson(1) weight, which approximates sampling with
    replacement without coordination between loans. The draws are hash-based, so task retries are deterministic.

    A resample's deviation from the observed gain is divided by the observed row count (the linearised
    bootstrap). Otherwise a loan with a large share of the rows would rescale all others whenever it is left out.
    """
    schema = "feature string, base_loss double, new_loss double, gain_std_error double"
    feature_cols = list(dict.fromkeys([*base_features, *new_features]))
    with CohortScorer(
        get_usable_cohort_rows(source_df, study), study, features=feature_cols
    ) as scorer:
        split = scorer.split()
        if scorer.fault(split):
            return create_small_df(source_df.sparkSession, [], schema)
        base_fit, *new_fits = scorer.fit(
            [
                (split, base_features),
                *((split, [*base_features, name]) for name in new_features),
            ]
        )
        n_rows = scorer.packed.count(split.test)

    base_loss = base_fit.model.log_loss(study.label)
    centred_gains = {
        f"excess_{i}": base_loss
        - fit.model.log_loss(study.label)
        - (base_fit.score - fit.score)
        for i, fit in enumerate(new_fits)
    }
    std_errors = (
        get_usable_cohort_rows(source_df, study.only(TEST))
        .groupBy(study.entity)
        .agg(*(F.sum(gain).alias(name) for name, gain in centred_gains.items()))
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
        .withColumn("draw", F.xxhash64(F.lit(seed), study.entity, "resample"))
        .withColumn("times", _to_poisson_count(F.col("draw")))
        .groupBy("resample")
        .agg(
            *(F.sum(F.col("times") * F.col(name)).alias(name) for name in centred_gains)
        )
        .agg(*(F.stddev(name) / n_rows for name in centred_gains))
        .first()
    )
    rows = [
        (name, base_fit.score, fit.score, std_error)
        for name, fit, std_error in zip(new_features, new_fits, std_errors)
    ]
    return create_small_df(source_df.sparkSession, rows, schema)


def _to_poisson_count(uniform_draw: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count, capped at 12 (higher counts have probability below 1e-10)."""
    count = F.lit(12)
    cdf = itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    for k, cumulative_prob in reversed(list(enumerate(cdf))):
        count = F.when(
            uniform_draw < int((cumulative_prob - 0.5) * 2**64), k
        ).otherwise(count)
    return count


def compute_permutation_losses(
    source_df: DataFrame, study: Study, feature_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Return a model's test log-loss before and after permuting each feature across the test rows.

    Rows are randomly assigned to small buckets, and values are cyclically shifted by one row within each bucket.
    This gives a true permutation in which every row is an equally likely donor, using one shuffle and no join.
    """
    schema = "feature string, base_loss double, shuffled_loss double"
    with CohortScorer(
        get_usable_cohort_rows(source_df, study), study, features=feature_cols
    ) as scorer:
        split = scorer.split()
        if scorer.fault(split):
            return create_small_df(source_df.sparkSession, [], schema)
        (fit,) = scorer.fit([(split, feature_cols)])
        n_buckets = math.ceil(scorer.packed.count(split.test) / ROWS_PER_SHUFFLE_BUCKET)

    # Sort first so that a retried task assigns the same random numbers to the same rows.
    randomised_df = (
        get_usable_cohort_rows(source_df, study.only(TEST))
        .select(study.label, *feature_cols)
        .sortWithinPartitions(*feature_cols, study.label)
        .withColumn("lot", F.rand(seed))
    )
    bucket_window = Window.partitionBy(F.floor(F.col("lot") * n_buckets)).orderBy("lot")
    values = F.struct(*feature_cols)
    paired_df = randomised_df.withColumn(
        "donor",
        F.coalesce(
            F.lead(values).over(bucket_window), F.first(values).over(bucket_window)
        ),
    )
    log_odds = fit.model.log_odds()
    label = F.col(study.label)
    losses = paired_df.agg(
        *(
            F.avg(
                log_loss(
                    sigmoid(log_odds + weight * (F.col("donor")[name] - F.col(name))),
                    label,
                )
            )
            for name, weight in fit.model.weights.items()
        )
    ).first()
    return create_small_df(
        source_df.sparkSession,
        [(name, fit.score, loss) for name, loss in zip(feature_cols, losses)],
        schema,
    )

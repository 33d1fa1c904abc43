"""Expected results of the model queries, computed by brute force. Each public function is named after its query."""

import itertools
from collections import Counter
from decimal import Decimal
from functools import cache

import numpy as np
import pandas as pd

from lockstep.queries import deliveries
from tests.support import brute_force as bf
from tests.support.brute_force import ALL_FEATURES, BASE_FEATURES
from tests.support.results import run_sql


def _split_returning_segment(data_dir):
    return bf.cohorts(bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT))


def _score_each_subset(train, test, subsets):
    return (
        [bf.make_scorer(train, test)(tuple(subset)) for subset in subsets]
        if bf.can_score(train, test)
        else []
    )


def _join_features_and_split(data_dir, segment, records_sql, columns):
    join_keys = "loannumber, observation_dt AS day"
    records = (
        run_sql(
            f"SELECT {join_keys}, {', '.join(columns)} FROM ({records_sql})", data_dir
        )
        .df()
        .dropna()
    )
    records = records.astype({"loannumber": "int64", "day": "datetime64[ns]"})
    return bf.cohorts(
        bf.load_usable_rows(data_dir, segment).merge(records, on=["loannumber", "day"])
    )


def _load_variable_list(data_dir, list_name):
    return set().union(*bf.load_feature_lists(data_dir, list_name).values())


@cache
def _run_default_search(data_dir, min_gain=0.0005):
    return bf.run_stepwise_search(
        *_split_returning_segment(data_dir), ALL_FEATURES[:15], min_gain=min_gain
    )


def selection_job(data_dir):
    return bf.trace(
        bf.run_stepwise_search(
            *_split_returning_segment(data_dir), bf.sample_features(0)
        )
    )


def selection_job_warm_start(data_dir):
    return bf.trace(
        bf.run_stepwise_search(
            *_split_returning_segment(data_dir),
            _load_variable_list(data_dir, "incumbent_govt"),
        )
    )


def selection_job_csv_features(data_dir):
    new_features = ["quote_gap", "contact_count"]
    return bf.trace(
        bf.run_stepwise_search(
            *_join_features_and_split(
                data_dir, bf.READY_SEGMENT, deliveries.TYPED_CSV_LINES_SQL, new_features
            ),
            ALL_FEATURES[:15],
            new_features + ALL_FEATURES,
        )
    )


def selection_job_json_forced(data_dir):
    new_features = ["perk_amount", "member_years"]
    train, test = _join_features_and_split(
        data_dir, bf.RETURNING_SEGMENT, deliveries.TYPED_JSON_LINES_SQL, new_features
    )
    return bf.trace(
        bf.run_stepwise_search(
            train,
            test,
            new_features + ALL_FEATURES[:15],
            new_features + ALL_FEATURES,
            units=[{name} for name in ALL_FEATURES],
        )
    )


def selection_job_all_segments(data_dir):
    return [
        (name, *step)
        for name, rows in bf.segments(data_dir, bf.load_usable_rows(data_dir)).items()
        for step in bf.trace(
            bf.run_stepwise_search(*bf.cohorts(rows), ALL_FEATURES[:15])
        )
    ]


def selection_job_rerun(data_dir):
    previous_cohorts = bf.cohorts(
        bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT).query(
            "loaded_at < '2020-01-01'"
        )
    )
    paths = {
        "previous": bf.run_stepwise_search(*previous_cohorts, ALL_FEATURES[:15]),
        "current": _run_default_search(data_dir),
    }
    return [
        (version, *step) for version, path in paths.items() for step in bf.trace(path)
    ]


def selection_job_resume(data_dir):
    seen = set()
    for step, (subset, score) in enumerate(
        bf.run_stepwise_search(*_split_returning_segment(data_dir), ALL_FEATURES[1::3])
    ):
        seen |= {subset, *bf.neighbour_subsets(subset)}
        yield step, subset, score, len(seen)


def selection_job_from_catalog(data_dir):
    rows = bf.load_usable_rows(
        data_dir, f"{bf.GOVT_SEGMENT} and submodel == 'GOVT_15YR_VA'"
    )
    (train, test), back_test = bf.cohorts(rows), bf.filter_period(
        rows, ("2017-10-01", "2017-12-31")
    )
    for step in bf.trace(bf.run_stepwise_search(train, test, ALL_FEATURES[:15])):
        yield *step, (
            bf.make_scorer(train, back_test)(step[1]) if len(back_test) else None
        )


def selection_job_from_staged(data_dir):
    row_counts = list(map(len, _split_returning_segment(data_dir)))
    steps = list(enumerate(_run_default_search(data_dir)))
    return [
        (source, step_number, *row_counts, *step)
        for source in ("batch", "stream")
        for step_number, step in steps
    ]


def publish_selected_models(data_dir):
    observations, models = (
        bf.table(data_dir, name) for name in ("loan_observations", "stored_models")
    )
    is_after_test = pd.to_datetime(observations.observation_dt) > bf.TEST_PERIOD[1]
    scoring_rows = observations[
        np.isfinite(observations[ALL_FEATURES]).all(axis=1) & is_after_test
    ]
    rows = bf.load_usable_rows(data_dir)
    effective_models = models[
        pd.to_datetime(models.valid_from) <= bf.TEST_PERIOD[1]
    ].sort_values(["valid_from", "model_id"])
    for model in effective_models.groupby("hedgegroup").tail(1).itertuples():
        train, test = bf.cohorts(rows[rows.hedgegroup == model.hedgegroup])
        entries = () if model.weights is None else model.weights
        if path := bf.run_stepwise_search(
            train, test, [entry["variable"] for entry in entries if entry]
        ):
            group_rows = scoring_rows[scoring_rows.hedgegroup == model.hedgegroup]
            predicted_rate = (
                bf.predict(train, group_rows, path[-1][0]).mean()
                if len(group_rows)
                else None
            )
            yield model.hedgegroup, model.model_id, *path[-1], len(
                group_rows
            ), predicted_rate


def fit_logistic(data_dir):
    train = _split_returning_segment(data_dir)[0]
    columns = [*BASE_FEATURES, "retentionclient"]
    return (
        zip([*columns, "intercept"], bf.fit(train, columns))
        if bf.can_score(train, train)
        else []
    )


def predict_holdout(data_dir):
    train, test = bf.cohorts(bf.load_usable_rows(data_dir))
    if not bf.can_score(train, test):
        return []
    return zip(
        test.loannumber,
        test.observation_dt,
        test.label,
        bf.predict(train, test, BASE_FEATURES),
    )


def _compute_error_metrics(train, groups):
    for name, rows in groups:
        if bf.can_score(train, rows):
            p = bf.predict(train, rows, BASE_FEATURES)
            metrics = bf.log_loss(p, rows), bf.brier(p, rows), bf.rate_error(p, rows)
            yield None if pd.isna(name) else name, len(rows), *metrics


def score_subset(data_dir):
    rows = bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT)
    periods = {
        "back_test": ("2017-10-01", "2017-12-31"),
        "train": bf.TRAIN_PERIOD,
        "test": bf.TEST_PERIOD,
    }
    return _compute_error_metrics(
        bf.filter_period(rows, bf.TRAIN_PERIOD),
        [(name, bf.filter_period(rows, period)) for name, period in periods.items()],
    )


def evaluate_train(data_dir):
    train = bf.filter_period(bf.load_usable_rows(data_dir), bf.TRAIN_PERIOD)
    return _compute_error_metrics(train, train.groupby("hedgegroup", dropna=False))


def score_subset_loan_weighted(data_dir):
    def compute_sample_weights(rows):
        return 1 / rows.groupby("loannumber").label.transform("size").to_numpy()

    train, test = bf.cohorts(bf.load_usable_rows(data_dir))
    for name, rows in (("train", train), ("test", test)):
        if bf.can_score(train, rows):
            losses = bf.compute_log_losses(
                bf.sigmoid(
                    bf.build_design_matrix(rows, BASE_FEATURES)
                    @ bf.fit(train, BASE_FEATURES, compute_sample_weights(train))
                ),
                rows,
            )
            yield name, len(rows), rows.loannumber.nunique(), np.average(
                losses, weights=compute_sample_weights(rows)
            ), losses.mean()


def score_subsets(data_dir):
    feature_lists = bf.load_feature_lists(data_dir)
    scores = _score_each_subset(
        *_split_returning_segment(data_dir), feature_lists.values()
    )
    return [
        (list_id, subset, len(subset), score)
        for (list_id, subset), score in zip(feature_lists.items(), scores)
    ]


def score_neighbours(data_dir, segment=bf.RETURNING_SEGMENT):
    scores = _score_each_subset(
        *bf.cohorts(bf.load_usable_rows(data_dir, segment)),
        [BASE_FEATURES, *bf.neighbour_subsets(BASE_FEATURES)],
    )
    changes = [
        (None, "keep"),
        *((name, "drop" if name in BASE_FEATURES else "add") for name in ALL_FEATURES),
    ]
    return [
        (i, *changes[i], score, i == bf.argmin_with_tolerance(scores))
        for i, score in enumerate(scores)
    ]


def best_candidate(data_dir):
    return [
        row[1:4] for row in score_neighbours(data_dir, bf.ADJUSTABLE_SEGMENT) if row[4]
    ]


def score_unseen_neighbours(data_dir):
    current_features = ["creditscore", "dti"]
    visited = {
        neighbour
        for subset in bf.load_feature_lists(data_dir).values()
        for neighbour in (subset, *bf.neighbour_subsets(subset))
    }
    unseen = {
        name: subset
        for name, subset in zip(ALL_FEATURES, bf.neighbour_subsets(current_features))
        if subset not in visited
    }
    scores = _score_each_subset(*_split_returning_segment(data_dir), unseen.values())
    return [
        (name, "drop" if name in current_features else "add", unseen[name], score)
        for name, score in zip(unseen, scores)
    ]


def best_subset_exhaustive(data_dir):
    shortlist = "banker_performance creditscore dti highltv interestrate ltv nocashamt ispurchaseloan".split()
    for subset_size in range(9):
        subsets = {
            sum(2 ** shortlist.index(name) for name in subset): subset
            for subset in itertools.combinations(shortlist, subset_size)
        }
        masks = sorted(subsets)
        scores = _score_each_subset(
            *_split_returning_segment(data_dir), [subsets[mask] for mask in masks]
        )
        yield from (
            (masks[i], subset_size, score, i == bf.argmin_with_tolerance(scores))
            for i, score in enumerate(scores)
        )


def new_feature_lift(data_dir):
    new_features = ["rate_ratio", "rate_spread"]
    train, test = _join_features_and_split(
        data_dir, bf.RETURNING_SEGMENT, deliveries.TYPED_RATES_SQL, new_features
    )
    scores = _score_each_subset(
        train,
        test,
        [
            BASE_FEATURES,
            BASE_FEATURES + new_features[:1],
            BASE_FEATURES + new_features[1:],
            BASE_FEATURES + new_features,
        ],
    )
    return [
        (name, len(train), len(test), score)
        for name, score in zip(["base", "ratio", "spread", "both"], scores)
    ]


def stepwise_search(data_dir):
    return bf.trace(_run_default_search(data_dir))


def search_random_start(data_dir):
    return bf.trace(
        bf.run_stepwise_search(
            *bf.cohorts(bf.load_usable_rows(data_dir, bf.ADJUSTABLE_SEGMENT)),
            bf.sample_features(42),
        )
    )


def search_warm_start(data_dir):
    return bf.trace(
        bf.run_stepwise_search(
            *bf.cohorts(bf.load_usable_rows(data_dir, bf.ADJUSTABLE_SEGMENT)),
            _load_variable_list(data_dir, "incumbent_adjustable"),
        )
    )


def search_forced(data_dir):
    forced_features = ["creditscore", "dti", "ltv"]
    optional_features = [name for name in ALL_FEATURES if name not in forced_features]
    train, test = bf.cohorts(bf.load_usable_rows(data_dir, bf.READY_SEGMENT))
    return bf.trace(
        bf.run_stepwise_search(
            train,
            test,
            forced_features + bf.sample_features(42, 14, optional_features),
            units=[{name} for name in optional_features],
        )
    )


def search_new_features(data_dir):
    new_features = ["rate_ratio", "rate_spread"]
    return bf.trace(
        bf.run_stepwise_search(
            *_join_features_and_split(
                data_dir,
                bf.RETURNING_SEGMENT,
                deliveries.CURRENT_RATES_SQL,
                new_features,
            ),
            BASE_FEATURES,
            new_features + ALL_FEATURES,
        )
    )


def search_trace(data_dir):
    steps = bf.trace(
        bf.run_stepwise_search(
            *bf.cohorts(bf.load_usable_rows(data_dir, bf.GOVT_SEGMENT)), BASE_FEATURES
        )
    )
    yield from ((*first_step, None, None, None) for first_step in steps[:1])
    for previous, current in itertools.pairwise(steps):
        added = set(current[1]) - set(previous[1])
        dropped = set(previous[1]) - set(current[1])
        yield *current, min(added, default=None), min(dropped, default=None), previous[
            3
        ] - current[3]


def search_plateau_stop(data_dir):
    steps = bf.trace(_run_default_search(data_dir, 0.005))
    return [
        (*step, steps[i - 3][3] - step[3] if i >= 3 else None)
        for i, step in enumerate(steps)
    ]


def search_multi_start(data_dir):
    paths = [
        path
        for seed in (1, 2, 3, 4)
        if (
            path := bf.run_stepwise_search(
                *_split_returning_segment(data_dir), bf.sample_features(seed)
            )
        )
    ]
    final_scores = [path[-1][1] for path in paths]
    return [
        (i + 1, len(path) - 1, *path[-1], i == bf.argmin_with_tolerance(final_scores))
        for i, path in enumerate(paths)
    ]


def search_plateau_report(data_dir):
    for min_gain in ("0.0300", "0.0050", "0.0010", "0.0005"):
        if path := _run_default_search(data_dir, float(min_gain)):
            subset, score = path[-1]
            best_neighbour_score = min(
                _score_each_subset(
                    *_split_returning_segment(data_dir), bf.neighbour_subsets(subset)
                )
            )
            yield Decimal(min_gain), len(path) - 1, score, best_neighbour_score, (
                "plateau" if score - best_neighbour_score > 1e-8 else "optimum"
            )


def search_rate_error(data_dir):
    return bf.trace(
        bf.run_stepwise_search(
            *_split_returning_segment(data_dir),
            ALL_FEATURES[:15],
            metric=bf.rate_error,
            tie=1e-6,
        )
    )


def search_custom_metric(data_dir):
    def mishedged_share(p, rows):
        loan_amounts = rows.loanamount.where(
            np.isfinite(rows.loanamount) & (rows.loanamount > 0), 0
        )
        hedge_errors = (
            (loan_amounts * (p - rows.label))
            .groupby([rows.day.dt.to_period("M"), rows.hedgestatus], dropna=False)
            .sum()
        )
        return hedge_errors.abs().sum() / loan_amounts.sum()

    return bf.trace(
        bf.run_stepwise_search(
            *_split_returning_segment(data_dir),
            ALL_FEATURES[:15],
            metric=mishedged_share,
        )
    )


def search_grouped_levels(data_dir):
    def get_feature_group(name):
        return next(
            (
                prefix
                for prefix in ("statusgroup_split35___", "suspensereason_")
                if prefix in name
            ),
            name,
        )

    feature_groups = [
        set(names) for _, names in itertools.groupby(ALL_FEATURES, get_feature_group)
    ]
    return bf.trace(
        bf.run_stepwise_search(
            *_split_returning_segment(data_dir), ALL_FEATURES[:15], units=feature_groups
        )
    )


def search_forward(data_dir):
    train, test = _split_returning_segment(data_dir)
    if bf.can_score(train, test):
        scorer, subset, added = bf.make_scorer(train, test), (), None
        for step in range(11):
            yield step, added, subset, scorer(subset)
            remaining = [name for name in ALL_FEATURES if name not in subset]
            added = remaining[
                bf.argmin_with_tolerance(
                    [
                        scorer(bf.order_by_candidates([*subset, name]))
                        for name in remaining
                    ]
                )
            ]
            subset = bf.order_by_candidates([*subset, added])


def search_backward(data_dir):
    train, test = _split_returning_segment(data_dir)
    if bf.can_score(train, test):
        scorer, subset, dropped, best_score = (
            bf.make_scorer(train, test),
            tuple(ALL_FEATURES),
            None,
            np.inf,
        )
        while scorer(subset) <= best_score + 0.0005:
            yield len(ALL_FEATURES) - len(subset), dropped, len(subset), scorer(subset)
            best_score = min(best_score, scorer(subset))
            dropped = subset[
                bf.argmin_with_tolerance(
                    [
                        scorer(bf.order_by_candidates(set(subset) - {name}))
                        for name in subset
                    ]
                )
            ]
            subset = bf.order_by_candidates(set(subset) - {dropped})


def search_untouched_holdout(data_dir):
    rows = bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT)
    periods = (
        bf.TRAIN_PERIOD,
        ("2019-09-01", "2019-12-31"),
        ("2020-01-01", "2020-04-10"),
    )
    train, test, holdout = (bf.filter_period(rows, period) for period in periods)
    path = bf.run_stepwise_search(train, test, ALL_FEATURES[:15])
    return [
        (step, subset, score, bf.make_scorer(train, holdout)(subset))
        for step, (subset, score) in enumerate(path)
    ]


def search_stability(data_dir):
    rows = bf.load_usable_rows(data_dir, bf.RETURNING_SEGMENT)
    paths = [
        bf.run_stepwise_search(
            *bf.cohorts(rows[rows.loannumber % 5 != fold]), ALL_FEATURES[:15]
        )
        for fold in range(5)
    ]
    selection_counts = Counter(name for path in paths if path for name in path[-1][0])
    return [(name, selection_counts[name]) for name in ALL_FEATURES]


def cross_validate_by_loan(data_dir):
    rows = _split_returning_segment(data_dir)[0]
    feature_lists = bf.load_feature_lists(data_dir)
    for fold in range(5):
        train, test = (
            rows[rows.loannumber % 5 != fold],
            rows[rows.loannumber % 5 == fold],
        )
        scores = _score_each_subset(train, test, feature_lists.values())
        yield from (
            (list_id, fold, len(test), score)
            for list_id, score in zip(feature_lists, scores)
        )


def rolling_back_test(data_dir):
    rows = bf.load_usable_rows(data_dir)
    months = rows.day.dt.to_period("M")
    for month, test in rows.groupby(months):
        train = rows[(months < month) & (months >= month - 12)]
        if bf.can_score(train, test):
            p = bf.predict(train, test, BASE_FEATURES)
            yield month.start_time.date(), len(train), len(test), bf.log_loss(
                p, test
            ), p.mean(), test.label.mean()


def fit_segment_models(data_dir):
    rows = bf.load_usable_rows(data_dir)
    for name, segment_rows in bf.segments(data_dir, rows).items():
        train, test = bf.cohorts(segment_rows)
        if bf.can_score(train, test):
            losses = _score_each_subset(
                train, test, [BASE_FEATURES]
            ) + _score_each_subset(
                bf.filter_period(rows, bf.TRAIN_PERIOD), test, [BASE_FEATURES]
            )
            yield name, len(train), len(test), *losses


def champion_challenger(data_dir):
    for name, rows in bf.load_usable_rows(data_dir).groupby("hedgegroup"):
        train = bf.filter_period(rows, bf.TRAIN_PERIOD)
        test = bf.filter_period(rows, bf.AFTER_TRAIN_PERIOD).query(
            "0 <= loanlevel_score <= 1"
        )
        if len(test) and min(sum(train.label == 0), sum(train.label == 1)) >= 50:
            champion_brier = bf.brier(test.loanlevel_score, test)
            challenger_brier = bf.brier(
                bf.predict(
                    train,
                    test,
                    [*BASE_FEATURES, "hassuspense", "status_age_businessdays"],
                ),
                test,
            )
            yield name, len(test), champion_brier, challenger_brier, (
                "challenger" if champion_brier - challenger_brier > 1e-6 else "champion"
            )


def weight_significance(data_dir):
    train = bf.filter_period(bf.load_usable_rows(data_dir), bf.TRAIN_PERIOD)
    if not bf.can_score(train, train):
        return []
    x = bf.build_design_matrix(train, BASE_FEATURES)
    p = bf.predict(train, train, BASE_FEATURES)
    inverse_hessian = np.linalg.inv((x.T * (p * (1 - p))) @ x)
    loan_gradients = (
        pd.DataFrame(x * (train.label.to_numpy() - p)[:, None])
        .groupby(train.loannumber.to_numpy())
        .sum()
    )
    sandwich_covariance = (
        inverse_hessian
        @ loan_gradients.to_numpy().T
        @ loan_gradients.to_numpy()
        @ inverse_hessian
    )
    return zip(
        [*BASE_FEATURES, "intercept"],
        bf.fit(train, BASE_FEATURES),
        np.sqrt(np.diag(inverse_hessian)),
        np.sqrt(np.diag(sandwich_covariance)),
    )


def candidate_correlations(data_dir):
    train = bf.filter_period(bf.load_usable_rows(data_dir), bf.TRAIN_PERIOD)
    correlations = train[ALL_FEATURES].corr().replace({np.nan: None})
    return [
        (a, b, len(train), correlations.at[a, b])
        for a, b in itertools.combinations(ALL_FEATURES, 2)
    ]


def candidate_collinearity(data_dir):
    train = _split_returning_segment(data_dir)[0]
    for name in ALL_FEATURES if len(train) else ():
        if train[name].nunique() == 1:
            yield name, "constant", None
            continue
        predictors = bf.build_design_matrix(
            train, [other for other in ALL_FEATURES if other != name]
        )
        target = train[name].to_numpy()
        predictors /= np.maximum(np.abs(predictors).max(axis=0), 1)
        unexplained_ratio = np.var(
            target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-10)[0]
        ) / np.var(target)
        yield (
            (name, "collinear", None)
            if unexplained_ratio < 1e-6
            else (name, "ok", 1 / unexplained_ratio)
        )

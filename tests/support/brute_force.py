"""Brute-force reference models and feature selection in pandas and NumPy. Every subset is fitted from scratch."""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import cache

import numpy as np
import pandas as pd

from lockstep.book import CANDIDATE_FEATURES

ALL_FEATURES = list(CANDIDATE_FEATURES)
BASE_FEATURES = [
    "banker_performance",
    "creditscore",
    "dti",
    "interestrate",
    "requiredpts",
    "ispurchaseloan",
]
TRAIN_PERIOD = ("2018-01-01", "2019-08-31")
TEST_PERIOD = ("2019-01-01", "2020-04-10")
AFTER_TRAIN_PERIOD = ("2019-09-01", "2020-04-10")

GOVT_SEGMENT = "hedgegroup == 'GOVT_15YR'"
RETURNING_SEGMENT = f"{GOVT_SEGMENT} and hassuspense == 0 and nothasappraisalvalue == 0 and retentionclient == 1"
ADJUSTABLE_SEGMENT = "submodel == 'ARM' and hedgegroup in ['ARM_30YR', 'GARM_30YR']"
READY_SEGMENT = f"{ADJUSTABLE_SEGMENT} and status == '35'"
READY_SEGMENT += (
    " and (statusgroup_split35___approved_appraised == 1 or noappraisalrequired == 1)"
)

ScoreFn = Callable[[tuple[str, ...]], float]
Path = list[tuple[tuple[str, ...], float]]


@cache
def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_usable_rows(data_dir: str, segment: str | None = None) -> pd.DataFrame:
    rows = table(data_dir, "loan_observations")
    rows = rows[np.isfinite(rows[ALL_FEATURES]).all(axis=1) & rows.label.isin([0, 1])]
    rows = rows.assign(day=pd.to_datetime(rows.observation_dt))
    return rows.query(segment) if segment else rows


def filter_period(rows: pd.DataFrame, period: tuple[str, str]) -> pd.DataFrame:
    return rows[rows.day.between(*period)]


def cohorts(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return filter_period(rows, TRAIN_PERIOD), filter_period(rows, TEST_PERIOD)


def can_score(train: pd.DataFrame, test: pd.DataFrame) -> bool:
    return train.label.nunique() == 2 and len(test) > 0


def segments(data_dir: str, rows: pd.DataFrame) -> dict[str, pd.DataFrame]:
    rows_by_segment = {}
    for name, rules in table(data_dir, "segment_rules").groupby("segment_name"):
        segment_mask = np.ones(len(rows), dtype=bool)
        for _, clause in rules.groupby("clause_no"):
            clause_mask = np.zeros(len(rows), dtype=bool)
            for rule in clause.itertuples():
                if rule.column_name in (
                    "hedgegroup",
                    "submodel",
                    "status",
                    "hedgestatus",
                ):
                    clause_mask |= (
                        rows[rule.column_name] == rule.text_value
                    ).to_numpy()
                elif rule.column_name in ("noappraisalrequired", *ALL_FEATURES):
                    clause_mask |= (
                        rows[rule.column_name] == rule.number_value
                    ).to_numpy()
            segment_mask &= clause_mask
        rows_by_segment[name] = rows[segment_mask]
    return rows_by_segment


def load_feature_lists(
    data_dir: str, list_name: str | None = None
) -> dict[int, tuple[str, ...]]:
    return {
        row.list_id: order_by_candidates(() if row.variables is None else row.variables)
        for row in table(data_dir, "variable_lists").itertuples()
        if list_name in (None, row.list_name)
    }


def order_by_candidates(
    names: Iterable[str], candidates: Sequence[str] = CANDIDATE_FEATURES
) -> tuple[str, ...]:
    names = set(names)
    return tuple(name for name in candidates if name in names)


def sample_features(
    seed: int, count: int = 15, names: Sequence[str] = CANDIDATE_FEATURES
) -> list[str]:
    return sorted(
        names, key=lambda name: hashlib.md5(f"{seed}:{name}".encode()).hexdigest()
    )[:count]


def build_design_matrix(rows: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [*(rows[name].to_numpy(dtype=float) for name in columns), np.ones(len(rows))]
    )


def fit(
    rows: pd.DataFrame, columns: Sequence[str], sample_weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Fit a logistic regression by Newton's method with least-squares solves. Return coefficients, intercept last."""
    x = build_design_matrix(rows, columns)
    y = rows.label.to_numpy()
    has_variance = np.ptp(x, axis=0) > 0
    centre = np.where(has_variance, x.mean(axis=0), x[0])
    scale = np.where(has_variance, x.std(axis=0), 1)
    centre[-1] = 0
    z = (x - centre) / scale
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = sigmoid(z @ beta)
        step = np.linalg.lstsq(
            (z.T * (sample_weights * p * (1 - p))) @ z,
            z.T @ (sample_weights * (y - p)),
            rcond=1e-13,
        )[0]
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    beta /= scale
    beta[-1] -= beta @ centre
    return beta


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def predict(
    train: pd.DataFrame, test: pd.DataFrame, columns: Sequence[str]
) -> np.ndarray:
    return sigmoid(build_design_matrix(test, columns) @ fit(train, columns))


def compute_log_losses(p: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    return -np.log(np.maximum(np.where(rows.label == 1, p, 1 - p), 1e-15))


def log_loss(p: np.ndarray, rows: pd.DataFrame) -> float:
    return float(compute_log_losses(p, rows).mean())


def brier(p: np.ndarray, rows: pd.DataFrame) -> float:
    return float(((p - rows.label) ** 2).mean())


def rate_error(p: np.ndarray, rows: pd.DataFrame) -> float:
    return float(
        (p - rows.label).groupby(rows.day.dt.to_period("M")).mean().abs().mean()
    )


def make_scorer(
    train: pd.DataFrame, test: pd.DataFrame, metric: Callable = log_loss
) -> ScoreFn:
    return cache(lambda columns: metric(predict(train, test, columns), test))


def argmin_with_tolerance(scores: Sequence[float], tie: float = 1e-8) -> int:
    return int(np.flatnonzero(np.array(scores) <= min(scores) + tie)[0])


def neighbour_subsets(subset: Iterable[str]) -> list[tuple[str, ...]]:
    return [order_by_candidates(set(subset) ^ {name}) for name in ALL_FEATURES]


def run_stepwise_search(
    train: pd.DataFrame,
    test: pd.DataFrame,
    initial_features: Iterable[str],
    candidates: Sequence[str] = CANDIDATE_FEATURES,
    units: Sequence[set[str]] | None = None,
    metric: Callable = log_loss,
    tie: float = 1e-8,
    min_gain: float = 0.0005,
) -> Path:
    if not can_score(train, test):
        return []
    scorer = make_scorer(train, test, metric)
    visited = [order_by_candidates(initial_features, candidates)]
    while True:
        neighbours = [
            order_by_candidates(set(visited[-1]) ^ unit, candidates)
            for unit in units or [{name} for name in candidates]
        ]
        scores = [scorer(neighbour) for neighbour in neighbours]
        has_plateaued = (
            len(visited) > 3 and scorer(visited[-4]) - scorer(visited[-1]) < min_gain
        )
        if has_plateaued or scorer(visited[-1]) - min(scores) <= tie:
            return [(subset, scorer(subset)) for subset in visited]
        visited.append(neighbours[argmin_with_tolerance(scores, tie)])


def trace(path: Path) -> list[tuple]:
    return [
        (step, subset, len(subset), score) for step, (subset, score) in enumerate(path)
    ]

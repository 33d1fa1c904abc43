"""DuckDB SQL fragments shared by the query definitions."""

from lockstep import book
from lockstep.study import Period


def in_period(period: Period) -> str:
    return f"observation_dt BETWEEN DATE '{period.first}' AND DATE '{period.last}'"


def as_identifier(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,18}} *') THEN CAST({expr} AS BIGINT) END"


def as_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} *')
        AND NOT contains({expr}, '-0000') THEN CAST(try_strptime(trim({expr}), '%m-%d-%Y') AS DATE) END"""


def as_number(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


CANDIDATE_LIST = ", ".join(book.CANDIDATE_FEATURES)
CANDIDATE_NAMES = f"(SELECT unnest({list(book.CANDIDATE_FEATURES)}) AS feature)"
UNNEST_CANDIDATES = f"unnest({list(book.CANDIDATE_FEATURES)}) AS feature, unnest([{CANDIDATE_LIST}]) AS value"

IS_COMPLETE = f"coalesce({' AND '.join(f'NOT isnan({name})' for name in book.CANDIDATE_FEATURES)}, false)"
IS_FINITE = f"coalesce({' AND '.join(f'isfinite({name})' for name in book.CANDIDATE_FEATURES)}, false)"
IS_LABELLED = "coalesce(label IN (0, 1), false)"
IS_USABLE = f"({IS_LABELLED} AND {IS_FINITE})"
IS_SCORED = f"{IS_LABELLED} AND loanlevel_score BETWEEN 0 AND 1"
HAS_AMOUNT = "isfinite(loanamount) AND loanamount > 0"
IN_TRAIN = in_period(book.TRAIN_PERIOD)
IN_TEST = in_period(book.TEST_PERIOD)
MONTH_START = "CAST(date_trunc('month', observation_dt) AS DATE)"

COHORT_NAMES = "(SELECT unnest(['train', 'test']) AS cohort)"
COHORT_ROWS = f"""(
    SELECT 'train' AS cohort, * FROM loan_observations WHERE {IN_TRAIN}
    UNION ALL SELECT 'test', * FROM loan_observations WHERE {IN_TEST})"""

TYPED_FEATURES = f"""(
    SELECT record_id, loannumber, {as_date("observation_dt")} AS observation_dt,
           {as_number("rate_ratio")} AS rate_ratio, {as_number("rate_spread")} AS rate_spread, received_at
    FROM new_features)"""

_RULE_MATCH_CASES = " ".join(
    [
        *(
            f"WHEN '{name}' THEN {name} = text_value"
            for name in book.SEGMENT_STRING_COLUMNS
        ),
        *(
            f"WHEN '{name}' THEN {name} = number_value AND NOT isnan(number_value)"
            for name in book.SEGMENT_NUMERIC_COLUMNS
        ),
    ]
)

# CTEs: ``numbered`` adds a row number to each observation, and ``members`` maps row_no to segment_name.
SEGMENT_MEMBERS = f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM loan_observations),
    clauses AS (SELECT segment_name, count(DISTINCT clause_no) AS n_clauses FROM segment_rules GROUP BY 1),
    members AS (
        SELECT row_no, segment_name
        FROM numbered JOIN segment_rules ON CASE column_name {_RULE_MATCH_CASES} END JOIN clauses USING (segment_name)
        GROUP BY row_no, segment_name, n_clauses HAVING count(DISTINCT clause_no) = n_clauses)"""

# Subquery that as-of joins each observation to its stored model, adding ``model_id`` and ``probability``.
SCORED_BY_STORED_MODELS = f"""(
    WITH latest AS (
        SELECT * FROM stored_models QUALIFY model_id = max(model_id) OVER (PARTITION BY hedgegroup, valid_from)),
    matched AS (
        SELECT o.*, model_id, intercept,
               [e.weight * [{CANDIDATE_LIST}][list_position({list(book.CANDIDATE_FEATURES)}, e.variable)]
                FOR e IN coalesce(weights, [])] AS products
        FROM loan_observations o ASOF LEFT JOIN latest m
          ON o.hedgegroup = m.hedgegroup AND o.observation_dt >= m.valid_from)
    SELECT *, CASE WHEN isfinite(intercept) AND len([x FOR x IN products IF isfinite(x)]) = len(products)
                   THEN 1 / (1 + exp(-intercept - coalesce(list_sum(products), 0))) END AS probability
    FROM matched)"""

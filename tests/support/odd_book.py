"""A small loan dataset covering edge cases. All data, including the corrupt lines, is synthetic."""

import datetime as dt
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from lockstep.book import (
    CANDIDATE_FEATURES,
    STATUS_GROUP_FEATURES,
    SUSPENSE_REASON_FEATURES,
)

NAN, INF = float("nan"), float("inf")
HOT_LOAN = 999_999_999_999

# The boundary dates of each period, their adjacent dates, and a few dates in between.
EDGE_CASE_DATES = """
    2017-10-01 2017-12-31 2018-01-01 2018-02-03 2018-05-14 2018-06-12 2018-06-13 2018-12-31 2019-01-01 2019-02-03
    2019-06-28 2019-08-31 2019-09-01 2019-12-31 2020-01-01 2020-02-29 2020-03-15 2020-03-31 2020-04-10 2020-04-11
""".split()

INVALID_DATES = [
    "02-30-2019",
    "2019-03-04",
    "3-4-19",
    "03-04-2019 10:00",
    "13-01-2019",
    "0-1-2019",
    "1-1-0000",
    "",
    "x",
]
INVALID_NUMBERS = [
    "NaN",
    "Infinity",
    "12%",
    "1d",
    "0x10",
    "1e999",
    "--",
    ".",
    "١٢",
    "\t1",
    "",
]
EDGE_CASE_NUMBERS = ["+2", "-.5", "1e0", "3.", " 0.25 "]

CSV_HEADER = "loannumber,observation_dt,quote_gap,contact_count,memo"
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    "\t",
    CSV_HEADER,
    " " + CSV_HEADER,
    ",,,,",
    "7,2-3-2019,1",
    "7,2-3-2019,1,2",
    "7,2-3-2019,1,2,memo,extra",
    "7,2-3-2019,1,2,memo,",
    '"7","2-3-2019","1,5","","she said ""no"", twice"',
    '7,2-3-2019,1,2,"ends in a backslash\\"',
    " 007 , 2-3-2019 , 1 , 2 ,  spaces stay ",
    "#7,2-3-2019,1,2,not a comment",
    "1234567890123456789,2-3-2019,1,2,too many digits",
    "-7,2-3-2019,1,2,a\\nb é 🏠",
    "7,2-3-2019,1,2," + "long " * 6000,
]
_JSON_KEY_FIELDS = '"loannumber":7,"observation_dt":"2-3-2019"'
EDGE_CASE_JSON_LINES = [
    "",
    "  ",
    "plain text",
    "null",
    "42",
    '"text"',
    "{}",
    "[]",
    f"[{{{_JSON_KEY_FIELDS}}}]",
    f"{{{_JSON_KEY_FIELDS}",
    f"{{{_JSON_KEY_FIELDS}}} and more",
    f"{{{_JSON_KEY_FIELDS}}}{{{_JSON_KEY_FIELDS}}}",
    f"{{{_JSON_KEY_FIELDS}}},{{{_JSON_KEY_FIELDS}}}",
    f"{{{_JSON_KEY_FIELDS}}}]",
    "{'loannumber':7,'observation_dt':'2-3-2019'}",
    f' {{{_JSON_KEY_FIELDS},"perk_amount":true,"member_years":[1]}} ',
    f'{{"old":{{"perk_amount":5}},{_JSON_KEY_FIELDS},"member_years":{{"n":1}}}}',
    f'{{{_JSON_KEY_FIELDS},"Perk_Amount":5,"member_years":1e2,"memo":"é \\" 🏠"}}',
    '{"loannumber":7.5,"observation_dt":"2-3-2019","perk_amount":null}',
    '{"loannumber":" 7 ","observation_dt":20190203,"perk_amount":-0.125}',
]


@cache
def tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(5)
    observations = _observations(rng, 9000)
    keys = list(
        zip(
            observations["loannumber"].to_pylist(),
            observations["observation_dt"].to_pylist(),
        )
    )
    keys = sorted(set(keys))
    return {
        "loan_observations": observations,
        "new_features": _build_rate_records(rng, keys),
        "feature_csv_lines": _build_raw_lines_table(
            [CSV_HEADER, *_build_csv_lines(rng, keys), *EDGE_CASE_CSV_LINES]
        ),
        "feature_json_lines": _build_raw_lines_table(
            [*_build_json_lines(rng, keys), *EDGE_CASE_JSON_LINES]
        ),
        "segment_rules": _build_segment_rules(),
        "variable_lists": _build_variable_lists(),
        "stored_models": _build_stored_models(),
    }


def with_single_class(dataset: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """Return the dataset without the negative class (rate locks that did not close)."""
    return {
        **dataset,
        "loan_observations": dataset["loan_observations"].filter(
            pc.field("label") != 0
        ),
    }


def write(dataset: dict[str, pa.Table], output_dir: Path) -> str:
    """Write the observations as a directory of three Parquet part files, and every other table as a single file."""
    for name, table in dataset.items():
        if name == "loan_observations":
            (output_dir / f"{name}.parquet").mkdir()
            for part, row_indices in enumerate(
                np.array_split(np.arange(len(table)), 3)
            ):
                pq.write_table(
                    table.take(row_indices),
                    output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                )
        else:
            pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _observations(rng: np.random.Generator, n: int) -> pa.Table:
    x = {name: (rng.random(n) < 0.35).astype(float) for name in CANDIDATE_FEATURES}
    for name, mean, stddev in [
        ("banker_performance", 0.7, 0.1),
        ("borrowerage", 48, 12),
        ("creditscore", 710, 50),
        ("dti", 36, 9),
        ("interestrate", 4, 0.5),
        ("ltv", 78, 12),
        ("requiredpts", 0.9, 0.8),
        ("status_age_businessdays", 4, 1),
        ("appraisalvalue", 300_000, 80_000),
        ("tenure", 8, 3),
    ]:
        x[name] = mean + stddev * np.rint(rng.normal(size=n) * 40) / 40
    x["retentionclient"] = (rng.random(n) < 0.8).astype(float)
    x["hassuspense"] = (rng.random(n) < 0.2).astype(float)
    x["nothasappraisalvalue"] = (rng.random(n) < 0.1).astype(float)
    x["cashout"] = 1 - x["nocashamt"]
    x["isforward"] = np.zeros(n)
    status_group = rng.integers(len(STATUS_GROUP_FEATURES), size=n)
    x |= {
        name: (status_group == level).astype(float)
        for level, name in enumerate(STATUS_GROUP_FEATURES)
    }
    x |= {name: x[name] * x["hassuspense"] for name in SUSPENSE_REASON_FEATURES}

    # The credit score effect is reversed for locks in suspense, so that segment benefits from a separate model.
    log_odds = (
        0.4
        + (x["creditscore"] - 710) / 70 * (1 - 2 * x["hassuspense"])
        - (x["interestrate"] - 4)
    )
    log_odds += (
        0.7 * x["ispurchaseloan"]
        + 0.1 * (x["tenure"] - 8)
        - 0.5 * x["isrelo"]
        + 0.6 * (status_group == 3)
    )
    score = np.rint(100 / (1 + np.exp(-log_odds - rng.normal(size=n) / 2))) / 100
    dates = np.array(EDGE_CASE_DATES, dtype="datetime64[D]")[
        rng.integers(len(EDGE_CASE_DATES), size=n)
    ]
    load_delay_hours = rng.choice(
        [24, 26, 7 * 24 + 23, 8 * 24, 2000], size=n, p=[0.4, 0.4, 0.05, 0.05, 0.1]
    )
    hedge_group = rng.choice(
        ["GOVT_15YR", "ARM_30YR", "GARM_30YR", "CONV_30YR"],
        size=n,
        p=[0.5, 0.2, 0.2, 0.1],
    )

    def inject_values(
        values: np.ndarray, replacements: list, fraction: float
    ) -> pa.Array:
        result = values.tolist()
        for index in np.flatnonzero(rng.random(n) < fraction):
            result[index] = replacements[rng.integers(len(replacements))]
        return pa.array(result)

    table = pa.table(
        {
            "loannumber": inject_values(
                rng.integers(-300, 1500, size=n), [HOT_LOAN], 1 / 3
            ),
            "observation_dt": dates,
            "hedgegroup": inject_values(
                hedge_group, [None, "govt_15yr", "GOVT_15YR ", ""], 0.02
            ),
            "submodel": inject_values(
                np.where(np.char.find(hedge_group, "ARM") >= 0, "ARM", hedge_group),
                [None],
                0.02,
            ),
            "status": inject_values(np.full(n, "35"), [None, "20"], 0.1),
            "hedgestatus": inject_values(np.full(n, "covered"), [None, "open"], 0.4),
            "noappraisalrequired": inject_values(
                np.ones(n, dtype=int), [None, 0, 0], 0.4
            ).cast(pa.int32()),
            "lock_age": pa.array(rng.integers(60, size=n), pa.int32()),
            "loanamount": inject_values(
                rng.integers(50, 900, size=n) * 1000.0,
                [None, NAN, INF, 0.0, -5.0],
                0.03,
            ),
            "loanlevel_score": inject_values(
                score, [None, NAN, 0.0, -0.0, 1.0, -1.0, 75.0], 0.04
            ),
            "label": inject_values(
                (rng.random(n) < 1 / (1 + np.exp(-log_odds))) * 1.0,
                [None, NAN, -1.0, 0.5],
                0.03,
            ),
            **{
                name: inject_values(x[name], [None, NAN, INF, -INF], 0.003)
                for name in CANDIDATE_FEATURES
            },
            "remarks": inject_values(np.full(n, "révisé"), [None], 0.9),
            "loaded_at": (dates + load_delay_hours.astype("timedelta64[h]")).astype(
                "datetime64[us]"
            ),
        }
    )
    base_row = table.slice(0, 1).to_pylist()[0] | {"loannumber": 2000}
    overrides = [
        {"dti": 0.0},
        {"dti": -0.0},
        {"dti": NAN},
        {"dti": None, "ltv": 1.0},
        {"dti": 1.0, "ltv": None},
    ]
    versions = pa.Table.from_pylist(
        [base_row | override for override in overrides * 2], table.schema
    )
    return pa.concat_tables([table, table.slice(0, 200), versions])


def _cells(rng: np.random.Generator, keys: list[tuple]) -> list[tuple]:
    """Generate supplier records as (loan number, date, date string, numeric string, numeric string).

    Keys are sampled with replacement, so some are duplicated and some are missing.
    """

    def sample_numeric_string() -> str:
        variants = [
            f"{rng.normal():.3f}",
            rng.choice(EDGE_CASE_NUMBERS),
            rng.choice(INVALID_NUMBERS),
        ]
        return str(variants[rng.choice(3, p=[0.94, 0.03, 0.03])])

    records = []
    for index in rng.integers(len(keys), size=len(keys)):
        loan, day = keys[index]
        date_variants = [
            f"{day:%m-%d-%Y}",
            f" {day.month}-{day.day}-{day.year} ",
            "7-4-2021",
            rng.choice(INVALID_DATES),
        ]
        records.append(
            (
                loan,
                day,
                str(date_variants[rng.choice(4, p=[0.6, 0.36, 0.01, 0.03])]),
                sample_numeric_string(),
                sample_numeric_string(),
            )
        )
    return records


def _build_rate_records(rng: np.random.Generator, keys: list[tuple]) -> pa.Table:
    records = [
        {
            "record_id": record_id,
            "loannumber": None if record_id % 97 == 0 else loan,
            "observation_dt": None if record_id % 89 == 0 else raw_date,
            "rate_ratio": None if record_id % 83 == 0 else ratio,
            "rate_spread": spread,
            "received_at": dt.datetime.combine(day, dt.time())
            + dt.timedelta(hours=int(rng.choice([30, 30, 30, 744, 745, -696, -697]))),
        }
        for record_id, (loan, day, raw_date, ratio, spread) in enumerate(
            _cells(rng, keys)
        )
    ]
    return pa.Table.from_pylist(records + records[:100])


def _build_csv_lines(rng: np.random.Generator, keys: list[tuple]) -> list[str]:
    return [
        f"{loan},{raw_date},{gap},{count},"
        for loan, _, raw_date, gap, count in _cells(rng, keys)
    ]


def _build_json_lines(rng: np.random.Generator, keys: list[tuple]) -> list[str]:
    return [
        json.dumps(
            {
                "member_years": years,
                "loannumber": loan,
                "observation_dt": raw_date,
                "perk_amount": amount,
            }
        )
        for loan, _, raw_date, amount, years in _cells(rng, keys)
    ]


def _build_raw_lines_table(lines: list[str]) -> pa.Table:
    return pa.table(
        {
            "line_id": range(len(lines)),
            "file_name": ["desk/00 é.txt"] * len(lines),
            "raw_line": lines,
        }
    )


def _build_segment_rules() -> pa.Table:
    rules = [
        ("govt", 1, "hedgegroup", "GOVT_15YR", None),
        ("govt", 1, "hedgegroup", "GOVT_15YR", None),
        ("Govt/held *", 1, "hedgegroup", "GOVT_15YR", 5.0),
        ("Govt/held *", 2, "hassuspense", "ignored", 1.0),
        ("Govt/held *", 2, "dti", None, NAN),
        ("équilibré", 1, "hedgegroup", "ARM_30YR", None),
        ("équilibré", 1, "hedgegroup", "GARM_30YR", None),
        ("équilibré", 1, "submodel", None, None),
        ("équilibré", 7, "noappraisalrequired", None, 1.0),
        ("équilibré", 7, "isqlms", None, -0.0),
        ("unknown column", 1, "lock_age", None, 3.0),
        ("unknown column", 1, "HEDGEGROUP", "GOVT_15YR", None),
        ("wrong kind", 1, "status", None, 35.0),
    ]
    schema = pa.schema(
        {
            "rule_id": pa.int64(),
            "segment_name": pa.string(),
            "clause_no": pa.int32(),
            "column_name": pa.string(),
            "text_value": pa.string(),
            "number_value": pa.float64(),
        }
    )
    return pa.Table.from_pylist(
        [
            dict(zip(schema.names, (rule_id, *rule)))
            for rule_id, rule in enumerate(rules)
        ],
        schema,
    )


def _build_variable_lists() -> pa.Table:
    feature_lists = [
        (
            "incumbent_govt",
            ["ltv", "creditscore", "loanamount", "Cashout", "ltv", None],
        ),
        ("incumbent_govt", ["isrelo", "hassuspense"]),
        ("same", ["dti", "creditscore", "tenure", "isqlms"]),
        ("same", ["isqlms", "tenure", "creditscore", "dti", " ltv"]),
        ("stages", list(STATUS_GROUP_FEATURES)),
        ("pinned", ["retentionclient"]),
        ("everything", list(CANDIDATE_FEATURES)),
        ("blank", []),
        (None, None),
    ]
    names, variables = zip(*feature_lists)
    return pa.table(
        {
            "list_id": range(len(feature_lists), 0, -1),
            "list_name": names,
            "variables": variables,
        }
    )


def _build_stored_models() -> pa.Table:
    models = [
        (
            9,
            "GOVT_15YR",
            "2018-01-01",
            -2.0,
            [("creditscore", 0.004), ("dti", -0.01), ("dti", -0.005)],
        ),
        (3, "GOVT_15YR", "2019-02-03", 9.0, []),
        (4, "GOVT_15YR", "2019-02-03", 0.5, [("ltv", 0.0), ("isrelo", -0.4)]),
        (1, "GOVT_15YR", "2030-01-01", 0.0, []),
        (2, "ARM_30YR", "2017-01-01", 0.3, None),
        (5, "ARM_30YR", "2018-06-13", 0.3, [("ltv", None)]),
        (6, "ARM_30YR", "2019-01-01", 0.3, [("lock_age", 0.1)]),
        (7, "ARM_30YR", "2019-09-01", 0.3, [(None, 0.1)]),
        (8, "ARM_30YR", "2020-01-01", 0.3, [("ltv", INF)]),
        (10, "GARM_30YR", "2018-01-01", NAN, []),
        (11, "GARM_30YR", "2019-01-01", 0.0, [("appraisalvalue", -1.0)]),
        (12, "GARM_30YR", "2020-01-01", 0.0, [None]),
    ]
    return pa.Table.from_pylist(
        [
            {
                "model_id": model_id,
                "hedgegroup": hedge_group,
                "valid_from": dt.date.fromisoformat(valid_from),
                "intercept": intercept,
                "weights": entries
                and [
                    entry and dict(zip(("variable", "weight"), entry))
                    for entry in entries
                ],
            }
            for model_id, hedge_group, valid_from, intercept, entries in models
        ]
    )

"""Tests for parsing and ingesting supplier files. All data, including the corrupt lines, is synthetic."""

import csv
import datetime as dt
import io
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lockstep.queries.deliveries import PERKS_FEED, QUOTES_FEED, RATES_FEED
from lockstep.sources.deliveries import CsvFeed, ingest, read_lines
from lockstep.sources.small import create_small_df
from lockstep.sources.tables import read_table
from tests.support.results import assert_rows_equal

DAY = dt.date(2019, 2, 3)


def write_delivery_file(tmp_path, file_name, *lines, line_end="\n"):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir(exist_ok=True)
    (delivery_dir / file_name).write_bytes(line_end.join([*lines, ""]).encode())
    return str(delivery_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_ingest_stores_valid_rows_and_quarantines_invalid_lines(
    spark, tmp_path, line_end
):
    lines = ['1,2-3-2019,1e3,x,"a ""b"", c"', "", "2,2-30-2019,1,2,"]
    write_delivery_file(
        tmp_path, "a.csv", QUOTES_FEED.header, *lines, line_end=line_end
    )
    path = write_delivery_file(
        tmp_path, "b.csv", QUOTES_FEED.header, "3,2-3-2019,1", line_end=line_end
    )
    ingest(
        spark, QUOTES_FEED, path, str(tmp_path / "table"), str(tmp_path / "quarantine")
    )
    valid_rows = [(1, DAY, 1000.0, None, 'a "b", c')]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), valid_rows)
    assert_rows_equal(QUOTES_FEED.read_records(spark, path), valid_rows)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            "file_name", "raw_line", "verdict"
        ),
        [
            ("a.csv", "2,2-30-2019,1,2,", "bad_key"),
            ("b.csv", "3,2-3-2019,1", "malformed"),
        ],
    )


def test_json_values_are_cast_from_raw_text(spark, tmp_path):
    date_field = '"observation_dt":"2-3-2019"'
    expected_by_line = {
        f'{{"loannumber":1,{date_field},"perk_amount":1.50,"member_years":" 2 "}}': (
            1,
            DAY,
            1.5,
            2.0,
            "ok",
        ),
        f'{{"loannumber":2,\r{date_field},"perk_amount":1e999,"member_years":"\\u0033"}}': (
            2,
            DAY,
            None,
            3.0,
            "ok",
        ),
        f'{{"loannumber":3e0,{date_field}}}': (None, DAY, None, None, "bad_key"),
        f'{{"loannumber":4.0,{date_field},"perk_amount":4}}': (
            None,
            DAY,
            4.0,
            None,
            "bad_key",
        ),
        f'{{"loannumber":5,{date_field},"perk_amount":NaN}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber":06,{date_field}}}': (None, None, None, None, "malformed"),
        f'{{"loannumber":7,{date_field},}}': (None, None, None, None, "malformed"),
        f'{{"loannumber":8,{date_field},"more":{{"a":}}}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber":9,{date_field},"perk_amount":"\\q"}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber":10,{date_field},"perk_amount":[1,]}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber":11,{date_field}}},null]}} junk': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber":12,{date_field}}},{{}}]}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber":13,{date_field}}},{{"loannumber":13,{date_field}}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{}}],"values":[{{"loannumber":14,{date_field}}}': (
            None,
            None,
            None,
            None,
            "malformed",
        ),
        f'{{"loannumber" : -0,{date_field},"perk_amount":-0}}': (
            None,
            DAY,
            0.0,
            None,
            "bad_key",
        ),
        "\r": (None, None, None, None, "malformed"),
    }
    path = write_delivery_file(tmp_path, "a.jsonl", *expected_by_line)
    assert_rows_equal(
        ingest(
            spark,
            PERKS_FEED,
            path,
            str(tmp_path / "table"),
            str(tmp_path / "quarantine"),
        ),
        expected_by_line.values(),
    )


def test_malformed_json_detection_matches_python_parser(spark):
    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    valid_line = '{"a":{"b":[1,"x"]},"loannumber":"1","perk_amount":[{"c":-1.5e2}],"member_years":{"d":"\\n"},"e":null}'
    rng = random.Random(0)
    lines = [valid_line[:end] for end in range(1, len(valid_line) + 1)]
    for _ in range(20_000):
        line = valid_line
        for index in rng.sample(range(len(valid_line) + 1), rng.randint(1, 2)):
            line = (
                line[:index]
                + rng.choice([*'{}[]",:\\ 0e-\t', ""])
                + line[index + rng.randint(0, 1) :]
            )
        lines.append(line)
    parsed_df = PERKS_FEED.parse(
        create_small_df(spark, [(line,) for line in lines], "raw_line string")
    )
    assert_rows_equal(
        parsed_df.selectExpr("raw_line", "verdict != 'malformed'"),
        [(line, is_json_object(line)) for line in lines],
    )


def test_random_csv_fields_round_trip(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        [
            "".join(rng.choices('a ",\\#\té', k=rng.randint(0, 4)))
            for _ in range(rng.choice([4, 5, 5, 6]))
        ]
        for _ in range(5000)
    ]
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
    path = write_delivery_file(
        tmp_path, "a.csv", QUOTES_FEED.header, *buffer.getvalue().splitlines()
    )
    records = [[field or None for field in row] for row in rows if len(row) == 5]
    assert_rows_equal(QUOTES_FEED.read_cells(spark, path), records)
    memos_df = (
        QUOTES_FEED.parse(read_lines(spark, path))
        .filter("verdict != 'malformed'")
        .select("memo")
    )
    assert_rows_equal(memos_df, [record[4:] for record in records])


def test_infers_csv_columns_from_header(spark, tmp_path):
    path = write_delivery_file(
        tmp_path,
        "a.csv",
        "spread,desk,observation_dt,loannumber",
        "1.5,north,2-3-2019,7",
    )
    assert_rows_equal(
        CsvFeed.from_header(spark, path, ("spread",)).read_records(spark, path),
        [(7, DAY, 1.5)],
    )
    with pytest.raises(ValueError, match="no column ratio"):
        CsvFeed.from_header(spark, path, ("ratio",))


def test_swapped_csv_columns_raise_header_error(spark, tmp_path):
    path = write_delivery_file(
        tmp_path,
        "a.csv",
        "loannumber,observation_dt,contact_count,quote_gap,memo",
        "1,2-3-2019,1,2,",
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        QUOTES_FEED.read_records(spark, path).collect()
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        ingest(
            spark,
            QUOTES_FEED,
            path,
            str(tmp_path / "table"),
            str(tmp_path / "quarantine"),
        )


def test_quarantine_preserves_source_file_name_for_restored_files(spark, tmp_path):
    lines = [
        (1, "north.csv", QUOTES_FEED.header),
        (2, "north.csv", "1,2-3-2019,1,2,"),
        (3, "north.csv", "cut,short"),
    ]
    archive_df = create_small_df(
        spark, lines, "line_id bigint, file_name string, raw_line string"
    )
    files_path, table_path, quarantine_path = (
        str(tmp_path / name) for name in ("files", "table", "quarantine")
    )
    QUOTES_FEED.restore_files(archive_df, files_path)
    assert (
        ingest(
            spark, QUOTES_FEED, files_path, table_path, quarantine_path, archive_df
        ).count()
        == 2
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select(*archive_df.columns), lines[2:]
    )


def test_strict_date_parsing_raises_on_invalid_date(spark, odd_dir):
    with pytest.raises(PySparkException, match="not a month-day-year date"):
        RATES_FEED.typed(
            read_table(spark, odd_dir, "new_features"), strict_dates=True
        ).collect()

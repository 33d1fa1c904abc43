import numpy as np
import pytest
from pyspark.sql import functions as F

from lockstep.llm.blocks import TextBlocks
from lockstep.llm.substring_dedup import remove_repeated_windows
from lockstep.llm.texts import BASE, rolling_hashes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_edge_case_documents,
    spans_to_tuples,
    find_true_ranges,
)


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(35, 2**22), (4, 50_000), (1, 100_000)]
)
def test_deduplication_matches_brute_force(table, window, block_bytes):
    rows = make_edge_case_documents()
    actual = remove_repeated_windows(table(rows), window, block_bytes).collect()
    expected = []
    for (doc_id, text), removal_mask in zip(
        rows, brute_force.find_repeated_words(rows, window)
    ):
        kept_words = [
            word
            for word, is_removed in zip(brute_force.split(text), removal_mask)
            if not is_removed
        ]
        expected.append(
            (
                doc_id,
                text is None,
                len(removal_mask),
                find_true_ranges(removal_mask),
                kept_words,
            )
        )
    actual = [
        (
            row.doc_id,
            row.text is None,
            row.n_words,
            spans_to_tuples(row.removed),
            brute_force.split(row.text),
        )
        for row in actual
    ]
    assert_same_rows(actual, expected)


def test_preserves_whitespace_outside_removed_spans(table):
    rows = [(1, "keep\tthis a b c\n"), (2, " a  b c and that")]
    cleaned_texts = sorted(
        row.text for row in remove_repeated_windows(table(rows), 3).collect()
    )
    assert cleaned_texts == ["  and that", "keep\tthis \n"]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_input_without_full_window_is_unchanged(table, rows):
    assert [
        (row.doc_id, row.text) for row in remove_repeated_windows(table(rows)).collect()
    ] == rows


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**64, 40, dtype=np.uint64)
    expected = [
        sum(int(v) * BASE**p for p, v in enumerate(values[start : start + 7][::-1]))
        % 2**64
        for start in range(34)
    ]
    assert rolling_hashes(values, 7).tolist() == expected


@pytest.mark.parametrize("shared_id", [False, True])
def test_heavy_duplication_does_not_skew_block_sizes(spark, shared_id):
    is_duplicate = F.col("id") % 3 == 0
    text = F.sha2(
        F.when(is_duplicate, 0).otherwise(F.col("id")).cast("string"), 256
    ).alias("text")
    docs_df = spark.range(36_000).select(
        F.when(is_duplicate & shared_id, 0).otherwise(F.col("id")).alias("doc_id"), text
    )
    blocks = TextBlocks.deal(docs_df, block_bytes=300_000)
    block_stats = (
        blocks.rows.groupBy("block").agg(F.count("*"), F.sum("copies")).collect()
    )
    assert sum(copies for *_, copies in block_stats) == 36_000
    assert max(size for _, size, _ in block_stats) < 1.2 * min(
        size for _, size, _ in block_stats
    )
    assert remove_repeated_windows(docs_df, 1).filter("text = ''").count() == 12_000


def test_texts_are_scanned_and_shuffled_once(spark, small_dir):
    cleaned_df = remove_repeated_windows(
        spark.read.parquet(f"{small_dir}/documents.parquet"), block_bytes=200_000
    )
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1

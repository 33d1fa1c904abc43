import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm.decontamination import decontaminate
from lockstep.llm.fm_index import NO_SYMBOL, FmIndex
from lockstep.sources.small import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_edge_case_documents,
    spans_to_tuples,
    find_true_ranges,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200), st.integers(1, 20), st.data()
)
def test_fm_index_locates_all_occurrences(text, sample_rate, data):
    pattern = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=4))
    index = FmIndex(np.array(text), sample_rate)
    (first,), (count,) = index.search(np.array([[*pattern, NO_SYMBOL]]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "settings", [{}, {"shard_bytes": 5_000, "benchmark_block_bytes": 400}]
)
def test_contamination_matches_brute_force(spark, table, settings):
    rows = make_edge_case_documents()
    long_texts = [text.split(" ") for _, text in rows if text and text.count(" ") > 60]
    items = [
        (item_id, ", ".join(text[5 : 17 + item_id]))
        for item_id, text in enumerate(long_texts[:8])
    ]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "Two... WORDS!"),
        (22, None),
        (23, "?!"),
        (None, "one"),
        (0, "ab ab"),
    ]
    actual = decontaminate(
        table(rows), create_small_df(spark, items, ITEMS_SCHEMA), **settings
    ).collect()
    expected = brute_force.contamination(rows, items, 10)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.spans,
                (result := row.contamination).n_words,
                spans_to_tuples(result.spans),
                result.item_ids,
            )
            for row in actual
        ],
        [
            (doc_id, "extra", len(mask), find_true_ranges(mask), item_ids)
            for (doc_id, _), (mask, item_ids) in zip(rows, expected)
        ],
    )
    assert all(
        row.contamination.clean_text == row.text
        for row in actual
        if not row.contamination.spans
    )


def test_spans_are_removed_and_do_not_cross_document_boundaries(spark, table):
    rows = [(1, "Start: What is, two plus TWO? End what is"), (2, "two plus two")]
    benchmark_df = create_small_df(
        spark, [("q", "what is two plus two")], "item_id string, text string"
    )
    first, second = (
        row.contamination
        for row in decontaminate(table(rows).coalesce(1), benchmark_df, 4).collect()
    )
    assert (first.clean_text, first.item_ids, second.spans) == (
        "Start: ? End what is",
        ["q"],
        [],
    )


def test_handles_empty_documents_or_benchmark(spark, table):
    assert (
        decontaminate(
            table([]), create_small_df(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    (row,) = decontaminate(
        table([(1, "a b")]), create_small_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert tuple(row.contamination) == (2, [], [], "a b")

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm.disk_queue import ExternalPriorityQueue, SpillConfig
from lockstep.llm.induced_sorting import sort_suffixes
from lockstep.llm.suffix_dedup import remove_repeated_strings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    make_edge_case_documents,
    spans_to_tuples,
    find_true_ranges,
    words,
)

_REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(st.lists(st.sampled_from(b"ab\x00\xff"), max_size=12), st.integers(1, 9)),
    max_size=6,
)


@settings(max_examples=120, deadline=None)
@given(
    _REPETITIVE_BYTES_STRATEGY,
    st.sampled_from([1, 4, 300]),
    st.sampled_from([8, 2**19]),
)
def test_suffix_order_and_lcp_match_naive_sort(parts, max_lcp, tuples_in_memory):
    text = b"".join(bytes(part) * repeats for part, repeats in parts)
    suffix_order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    prefixes = [text[pos : pos + max_lcp] for pos in suffix_order]
    lcp = [len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    chunks = sort_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, SpillConfig(tuples_in_memory)
    )
    assert [pair for chunk in chunks for pair in zip(*chunk)] == list(
        zip(suffix_order, lcp)
    )


def test_sort_peak_memory_stays_well_below_suffix_array_size(tmp_path):
    text = np.random.default_rng(0).integers(0, 4, 400_000, dtype=np.uint8)
    tracemalloc.start()
    n_suffixes = sum(
        len(positions)
        for positions, _ in sort_suffixes(text, 100, SpillConfig(8192, str(tmp_path)))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_suffixes == len(text) and peak_bytes < 24 * len(text) / 8


def test_priority_queue_pops_in_order_with_interleaved_pushes(tmp_path):
    rng, queue, queued_keys = (
        random.Random(0),
        ExternalPriorityQueue(SpillConfig(40, str(tmp_path))),
        [],
    )
    keys = rng.sample(range(10**6), 3000)
    while keys or queued_keys:
        batch, keys = sorted(keys[:17]), keys[17:]
        queue.push(
            np.array([[key, -key] for key in batch], dtype=np.int64).reshape(-1, 2)
        )
        rows, queued_keys = queue.pop(rng.randint(1, 20)), sorted(queued_keys + batch)
        assert len(rows) and rows.tolist() == [
            [key, -key] for key in queued_keys[: len(rows)]
        ]
        queued_keys = queued_keys[len(rows) :]


def assert_matches_brute_force(docs_df, rows, min_length, **options):
    actual = remove_repeated_strings(docs_df, min_length, **options).collect()
    expected = []
    for (doc_id, text), removal_mask in zip(
        rows, brute_force.find_repeated_bytes(rows, min_length)
    ):
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), removal_mask)
            if not is_removed
        )
        expected.append((doc_id, "extra", find_true_ranges(removal_mask), kept_bytes))
    assert_same_rows(
        [
            (row.doc_id, row.version, spans_to_tuples(row.removed), bytes(row.kept))
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize("length", [100, 9])
def test_deduplication_matches_brute_force(table, length):
    rows = make_edge_case_documents()
    assert_matches_brute_force(
        table(rows),
        rows,
        length,
        shard_bytes=400_000,
        block_bytes=100_000,
        space=SpillConfig(2**14),
    )


def test_finds_all_repeats_when_hot_key_is_split_across_shards(table):
    rng = random.Random(1)
    passage = words(rng, 80)
    excerpts = [passage[rng.randrange(30) : -rng.randint(1, 20)] for _ in range(60)]
    rows = list(
        enumerate(" ".join([*words(rng, 3), *excerpt, "end"]) for excerpt in excerpts)
    )
    assert_matches_brute_force(table(rows), rows, 100, shard_bytes=4_000)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(2, "aa"), (1, "ba")]]
)
@pytest.mark.parametrize("length", [1, 100])
def test_handles_empty_and_tiny_inputs(table, rows, length):
    assert_matches_brute_force(table(rows), rows, length)

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lockstep.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from lockstep.llm.texts import TextBatch
from lockstep.llm.tokenizing import Encoder, read_tokenizer
from lockstep.session import setting
from lockstep.sources.small import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, make_edge_case_documents

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!aZ7é\u00a0\u0085\u2003文🙂\x00\x1c",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer(request.param)), Tokenizer.from_str(
        read_tokenizer(request.param)
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous_sequences(placements, capacity):
    sequences = defaultdict(list)
    for placement in sorted(placements, key=lambda placement: placement.offset):
        assert placement.offset == sum(
            previous.length for previous in sequences[placement.sequence_id]
        )
        assert placement.offset + placement.length <= capacity
        sequences[placement.sequence_id].append(placement)
    return sequences


def test_documents_round_trip_through_packed_sequences(table):
    rows = make_edge_case_documents()
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    packed_df = pack_documents(table(rows), tokenizer_json, end_id=2, capacity=256)
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(token_ids), 0, -256))
        expected += [
            (doc_id, i, start, token_ids[start:end])
            for i, (start, end) in enumerate(zip([0, *ends], ends))
        ]
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in pieces
    ]
    assert_same_rows(actual, expected)
    assert len(
        assert_contiguous_sequences(pieces, 256)
    ) <= 1 + brute_force.best_fit_decreasing([row.length for row in pieces], 256)


@pytest.mark.parametrize(
    "choices", [range(1, 129), [1], [40, 45, 50], [3, 3, 3, 3, 20, 70]], ids=str
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, choices):
    lengths = random.Random(0).choices(choices, k=2_000)
    items_df = create_small_df(spark, enumerate(lengths), "item bigint, length bigint")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        placements = pack_best_fit(items_df, 128).join(items_df, "item").collect()
    assert sorted(placement.item for placement in placements) == list(
        range(len(lengths))
    )
    assert len(
        assert_contiguous_sequences(placements, 128)
    ) <= 1.02 * brute_force.best_fit_decreasing(lengths, 128)


def test_handles_empty_input(table):
    assert (
        pack_documents(table([]), read_tokenizer("byte_bpe_50k.json"), 2).collect()
        == []
    )

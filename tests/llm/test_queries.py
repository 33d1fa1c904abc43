"""Check query results on the test corpus against brute-force reference implementations."""

import hashlib
import zlib
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lockstep.llm import queries
from lockstep.llm.tokenizing import read_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import assert_same_rows, find_true_ranges


def read(data_dir, table_name, key_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[key_column].to_pylist(), table["text"].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(medium_dir):
    return read(medium_dir, "documents", "doc_id")


def test_repeated_passages(spark, medium_dir, rows):
    expected = []
    for (doc_id, text), removal_mask in zip(
        rows, brute_force.find_repeated_words(rows, 35)
    ):
        kept_text = b" ".join(
            word
            for word, is_removed in zip(brute_force.split(text), removal_mask)
            if not is_removed
        )
        expected.append(
            (doc_id, len(removal_mask), sum(removal_mask), sha256(kept_text))
        )
    assert_same_rows(
        queries.repeated_passages(spark, medium_dir).drop("removed").collect(), expected
    )


def test_repeated_strings(spark, medium_dir, rows):
    expected = []
    for (doc_id, text), removal_mask in zip(
        rows, brute_force.find_repeated_bytes(rows, 100)
    ):
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip((text or "").encode(), removal_mask)
            if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(removal_mask),
                sum(removal_mask),
                len(find_true_ranges(removal_mask)),
                sha256(kept_bytes),
            )
        )
    assert_same_rows(
        queries.repeated_strings(spark, medium_dir).drop("removed").collect(), expected
    )


def test_benchmark_overlap(spark, medium_dir, rows):
    contamination = brute_force.contamination(
        rows, read(medium_dir, "benchmark", "item_id"), 10
    )
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()),
            any(mask),
        )
        for (doc_id, _), (mask, item_ids) in zip(rows, contamination)
    ]
    assert_same_rows(
        queries.benchmark_overlap(spark, medium_dir).drop("spans").collect(), expected
    )


def test_toxicity_grades(spark, medium_dir, rows):
    predictions = dict(
        queries.toxicity_grades(spark, medium_dir).select("doc_id", "toxic").collect()
    )
    labels = pq.read_table(f"{medium_dir}/labels.parquet").drop_null().to_pylist()
    assert predictions.keys() == dict(rows).keys()
    assert (
        np.mean([predictions[label["doc_id"]] == label["toxic"] for label in labels])
        > 0.98
    )


def test_similar_documents(spark, medium_dir, rows):
    expected = brute_force.linked(rows, 3, Fraction(9, 10))
    assert_same_rows(queries.similar_documents(spark, medium_dir).collect(), expected)


def test_packed_pieces(spark, medium_dir, rows):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -1024))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        len({piece.sequence_id for piece in pieces})
        < 1.005 * sum(piece.length for piece in pieces) / 1024
    )


def test_personal_data_spans(spark, medium_dir, rows):
    result_df = queries.personal_data_spans(spark, medium_dir)
    actual = {row.doc_id: row for row in result_df.collect()}
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    for doc_id, text in rows:
        spans = brute_force.find_pii(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()),
        ) and actual[doc_id].spans.startswith(serialized_spans)

import base64
import random

import pytest
from pyspark.sql import functions as F

from lockstep.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerScheme,
    fingerprint_documents,
    jaccard_similarity,
)
from lockstep.sources.small import create_small_df
from tests.llm.corpora import make_edge_case_documents


def get_anchor_positions(anchors):
    return [anchor % 2**32 for anchor in anchors]


@pytest.mark.parametrize(
    ("scheme", "split"),
    [(SyncmerScheme(), str.split), (SyncmerScheme(9, 3, CHARACTER_PATTERN), list)],
)
def test_anchors_match_closed_syncmers(spark, table, scheme, split):
    text = " ".join(random.Random(0).choices(["a", "é", "🙂", "word", "a"], k=400))
    symbols = split(text)
    window_size = scheme.k - scheme.s + 1
    smers = [
        (pos, symbols[pos : pos + scheme.s])
        for pos in range(len(symbols) - scheme.s + 1)
    ]
    smer_hash = F.xxhash64(*(F.col("smer")[i] for i in range(scheme.s)))
    hashed_df = create_small_df(spark, smers, "at int, smer array<string>").select(
        "at", smer_hash
    )
    hashes = [value for _, value in sorted(hashed_df.collect())]
    windows = [
        hashes[pos : pos + window_size] for pos in range(len(symbols) - scheme.k + 1)
    ]
    anchors = fingerprint_documents(table([(1, text)]), scheme).first().anchors
    assert get_anchor_positions(anchors) == [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    assert (
        max(
            b - a
            for a, b in zip(
                get_anchor_positions(anchors), get_anchor_positions(anchors)[1:]
            )
        )
        <= scheme.k - scheme.s
    )
    hash_kmer_pairs = {
        (anchor >> 32, tuple(symbols[pos : pos + scheme.k]))
        for anchor, pos in zip(anchors, get_anchor_positions(anchors))
    }
    assert (
        len(hash_kmer_pairs)
        == len(dict(hash_kmer_pairs))
        == len({kmer for _, kmer in hash_kmer_pairs})
    )


def test_shared_passages_reports_offsets_of_shifted_passage(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    scheme = SyncmerScheme()
    passage = make_numbered_words("p", 100)
    left = scheme.anchors(
        F.lit(
            f"{make_numbered_words('a', 30)} {passage} {make_numbered_words('b', 70)}"
        )
    )
    right = scheme.anchors(
        F.lit(
            f"{make_numbered_words('c', 77)}\n{passage} {make_numbered_words('d', 23)}"
        )
    )
    (shared,), similarity = (
        spark.range(1)
        .select(scheme.shared_passages(left, right), jaccard_similarity(left, right))
        .first()
    )
    assert (
        30 <= shared.start <= 32
        and 128 <= shared.end <= 130
        and shared.other_start - shared.start == 47
    )
    assert similarity == pytest.approx(1 / 3, abs=0.08)


def test_handles_edge_case_documents(table):
    rows = make_edge_case_documents()
    anchors_col = F.col("anchors")
    empty_anchors = SyncmerScheme().anchors(F.lit(""))
    actual = (
        fingerprint_documents(table(rows))
        .select(
            "text",
            anchors_col,
            jaccard_similarity(anchors_col, anchors_col),
            jaccard_similarity(anchors_col, empty_anchors),
        )
        .collect()
    )
    assert len(actual) == len(rows)
    assert len({(text, tuple(anchors)) for text, anchors, *_ in actual}) == len(
        {text for _, text in rows}
    )
    for text, anchors, self_similarity, empty_similarity in actual:
        is_blank = not (text or "").encode().split()
        assert (not anchors, self_similarity, empty_similarity) == (
            is_blank,
            1,
            is_blank,
        )


def test_cjk_text_without_spaces_produces_many_anchors(table):
    text = "".join(chr(0x4E00 + i * 7 % 500) for i in range(200))
    assert len(fingerprint_documents(table([(1, text)])).first().anchors) > 60


def compare_fingerprints(spark, pairs):
    scheme = SyncmerScheme()
    left = F.col("one")
    right = F.col("other")
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        scheme.anchors(left).alias("one"), scheme.anchors(right).alias("other")
    )
    return fingerprints_df.select(
        jaccard_similarity(left, right), scheme.shared_passages(left, right)
    ).collect()


def test_short_texts_match_on_common_prefix(spark):
    pairs = [
        ("morning walks along quiet rivers", other)
        for other in ("morning walks alter my mood", "just by luck")
    ]
    (similarity, (passage,)), unrelated = compare_fingerprints(spark, pairs)
    assert 0.1 < similarity < 0.6 and tuple(unrelated) == (0, [])
    assert (
        passage.spelled
        and passage.start == passage.other_start <= 2
        and 12 <= passage.end <= 14
    )


def test_appending_a_word_keeps_similarity_high_across_lengths(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijkl", k=5)) for _ in range(60)]
    pairs = [
        (" ".join(words[:count]), " ".join(words[: count + 1]))
        for count in range(15, 60)
    ]
    assert min(similarity for similarity, _ in compare_fingerprints(spark, pairs)) > 0.8


def test_long_strings_without_spaces_match_on_shifted_overlap(spark):
    # Synthetic test data: base64-encoded random bytes.
    encoded = base64.b64encode(random.Random(0).randbytes(2_250)).decode()
    ((similarity, passages),) = compare_fingerprints(
        spark, [(encoded[:2_000], encoded[1_001:])]
    )
    assert similarity == pytest.approx(1 / 3, abs=0.05)
    assert {passage.start - passage.other_start for passage in passages} == {1_001}


def test_handles_empty_input(table):
    assert fingerprint_documents(table([])).collect() == []

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from lockstep.llm import signature_tree
from lockstep.llm.components import find_connected_components
from lockstep.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from lockstep.sources.folders import CheckpointManager
from lockstep.sources.small import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_same_rows,
    apply_random_edits,
    make_edge_case_documents,
    words,
)


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.3")])
def test_links_match_brute_force(table, width, threshold):
    rows = make_edge_case_documents()
    result_df = link_similar_documents(
        table(rows), width, float(threshold), block_bytes=100_000
    )
    assert_same_rows(
        result_df.collect(), brute_force.linked(rows, width, Fraction(threshold))
    )


def test_finds_all_links_in_dense_cluster_and_chain(table):
    rng = random.Random(2)
    base, chain = words(rng, 300), [words(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    cluster = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 5]))
        for _ in range(150)
    ]
    texts = [" ".join(text) for text in cluster + chain]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result_df = link_similar_documents(table(rows), 3, 0.9, tree_tokens=6_000)
    assert_same_rows(result_df.collect(), brute_force.linked(rows, 3, Fraction(9, 10)))


def test_counts_links_in_large_cluster_without_materializing_pairs(spark):
    text = F.concat(F.lit(" ".join(f"w{i}" for i in range(40)) + " "), F.col("id"))
    result_df = link_similar_documents(
        spark.range(40_000).select(F.col("id").alias("doc_id"), text.alias("text")),
        3,
        0.9,
    )
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 39_999, 40_000)
    ]


def test_similarity_threshold_is_inclusive(table):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    assert sorted(link_similar_documents(table(rows), 1, 0.9).collect()) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(table):
    rows = make_edge_case_documents()
    deduplicated_df = drop_near_duplicates(table(rows))
    linked_rows = list(zip(rows, brute_force.linked(rows, 5, Fraction(4, 5))))
    representatives = {
        row
        for row, (doc_id, _, component_id, n_links) in linked_rows
        if n_links and doc_id == component_id
    }
    assert deduplicated_df.columns == table(rows).columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [*representatives, *(row for row, (*_, n_links) in linked_rows if not n_links)],
    )


def test_handles_empty_input(table):
    assert link_similar_documents(table([])).collect() == []


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    set_ids = np.repeat(np.arange(512), 20)
    tokens = set_ids // 2 * 20 + np.tile(np.arange(20), 512)
    tree = signature_tree.build_tree(
        signature_tree.build_bitmaps(set_ids, tokens, 512), np.full(512, 20)
    )
    comparison_counts = []
    original_overlaps = signature_tree.overlaps
    monkeypatch.setattr(
        signature_tree,
        "overlaps",
        lambda a, b: comparison_counts.append(len(a)) or original_overlaps(a, b),
    )
    pairs = [
        pair
        for batch in signature_tree.find_similar_pairs(tree, tree, Fraction(4, 5))
        for pair in zip(*batch)
    ]
    assert (
        sorted(pairs) == [(leaf, leaf + 1) for leaf in range(0, 512, 2)]
        and sum(comparison_counts) < 5 * 512
    )


def test_finds_connected_components_of_long_paths(spark):
    nodes = random.Random(0).sample(range(200), 200)
    paths = nodes[:150], nodes[150:]
    edges_df = create_small_df(
        spark,
        [edge for path in paths for edge in zip(path, path[1:])],
        "one bigint, other bigint",
    )
    with CheckpointManager() as checkpoints:
        roots = dict(find_connected_components(edges_df, checkpoints).collect())
    assert roots == {
        node: min(path) for path in paths for node in path if node != min(path)
    }

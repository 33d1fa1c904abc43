"""Exact self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root, so the texts are bucketed first:

1. Prefix filtering: shingles are counted across the corpus and sorted by ascending frequency. Two similar sets must
   share a shingle among the first few of each, their *prefixes*.
2. Each prefix shingle maps to a bucket (``home``), identified by its *pivot*: of the texts with that shingle in their
   prefix, the one with the fewest unshared shingles. A text is assigned to the buckets of all its prefix shingles, so
   similar texts share a bucket, and a cluster of near duplicates usually maps to just one.
3. Each bucket is indexed by a signature tree, and a dual-tree traversal finds the similar pairs (links). A large
   bucket is split into several trees, and each pair of trees is traversed in a separate task.
4. The *core* of a large bucket holds the members so similar to the pivot that any two of them must be linked. Their
   links are counted without enumerating the pairs, so a huge cluster of near duplicates takes only linear work.

Aggregates per shingle, bucket or component are checkpointed before they are joined back. Otherwise the join would
inherit the partitioning of the aggregation, and Spark could not split skewed keys.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    run_start_mask,
    from_lists,
    offsets_to_parent_indices,
    concat_ranges,
)
from lockstep.llm.blocks import BLOCK_BYTES, TextBlocks, HashStats
from lockstep.llm.components import find_connected_components, union_edges
from lockstep.llm.expressions import index_range, or_empty
from lockstep.llm.signature_tree import (
    build_bitmaps,
    build_tree,
    overlaps,
    find_similar_pairs,
)
from lockstep.llm.texts import (
    NON_SPACE_MASK,
    TextBatch,
    WordBatch,
    rolling_hashes,
    mix_hashes,
)
from lockstep.sources.folders import CheckpointManager, checkpoint_to_shared_dir
from lockstep.sources.small import broadcast_if_small

MAX_TREE_TOKENS = 2**19
# Each set counts as at least 1 / MAX_LEAVES of a tree's token budget, which bounds the leaf count and the bitmap size.
MAX_LEAVES = 1024


def link_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tree_tokens: int = MAX_TREE_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and ASCII letters are compared case-insensitively. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by their 64-bit hashes.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's connected
    component, including its own) and ``n_links`` (the number of other rows linked to it).

    Null texts and texts without words have no links, and long texts are not truncated. Duplicate rows are linked to
    each other. ``component_id`` is null only if every id in the component is null, and sharing an id does not by itself
    link rows. Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    distinct_texts = _link_distinct_texts(
        documents, shingle_words, threshold, tree_tokens, block_bytes
    )
    joined = documents.select("doc_id", _text_digest().alias("digest")).join(
        distinct_texts, "digest"
    )
    component_id = F.coalesce("leader.doc_id", "doc_id").alias("component_id")
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id, "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep all unlinked rows and one row per connected component of :func:`link_similar_documents`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by the smallest text digest, then by
    the smallest row hash. All input columns are preserved, regardless of their names.
    """
    distinct_texts = _link_distinct_texts(
        documents, shingle_words, threshold, MAX_TREE_TOKENS, BLOCK_BYTES
    )
    linked = broadcast_if_small(
        distinct_texts.filter("n_links > 0").select("digest", "leader")
    )
    rows = documents.select(F.struct("*").alias("row"), _text_digest().alias("digest"))
    is_leader = F.col("row.doc_id").eqNullSafe(F.col("leader.doc_id")) & (
        F.col("digest") == F.col("leader.digest")
    )
    leaders = rows.join(
        linked.filter("digest = leader.digest").select("leader"), is_leader, "semi"
    ).groupBy("digest")
    leaders = leaders.agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return rows.join(linked, "digest", "anti").unionByName(leaders).select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(or_empty("text"), 224))


def _link_distinct_texts(
    documents: DataFrame,
    width: int,
    threshold: float,
    tree_tokens: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``digest``, ``size`` and ``n_links`` per distinct text, plus its component's ``leader`` if it has links."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    blocks = TextBlocks.deal(
        documents.select(
            or_empty("text").alias("text"), _text_digest().alias("digest")
        ),
        block_bytes,
    )
    schema = (
        "digest binary, copies bigint, size bigint, tokens array<bigint>, prefix int"
    )
    with CheckpointManager() as checkpoints:
        shingle_sets = blocks.map_with_tally(
            partial(_extract_shingles, width),
            partial(_select_shared_shingles, min_similarity),
            schema,
            exact=False,
        )
        shingle_sets = checkpoints.write(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )
        links = checkpoints.write(
            _find_links(
                shingle_sets.filter("prefix > 0").drop("digest"),
                min_similarity,
                tree_tokens,
                checkpoints,
            )
        )
        roots = find_connected_components(links.select("node", "root"), checkpoints)
        n_exact_duplicates = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        n_links = n_exact_duplicates + F.coalesce("links", F.lit(0))
        distinct_texts = checkpoints.write(
            shingle_sets.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(roots, "node", "left")
            .select(
                "digest",
                "size",
                n_links.alias("n_links"),
                F.coalesce("root", "node").alias("root"),
            )
        )
        members = documents.select("doc_id", _text_digest().alias("digest")).join(
            distinct_texts.filter("n_links > 0"), "digest"
        )
        leader = F.min(
            F.struct(F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "digest")
        )
        leaders = checkpoints.write(members.groupBy("root").agg(leader.alias("leader")))
        return checkpoint_to_shared_dir(distinct_texts.join(leaders, "root", "left"))


class _Shingles(NamedTuple):
    hashes: np.ndarray
    owners: np.ndarray
    routes: np.ndarray


def _extract_shingles(width: int, block: pa.Table) -> _Shingles:
    """Return the distinct shingles of each text, sorted by hash."""
    words = WordBatch.of(TextBatch.of(block["text"]).lower(), NON_SPACE_MASK)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    hashes = mix_hashes(
        rolling_hashes(padded, width)[
            concat_ranges(
                lengths_to_offsets(word_counts + width - 1)[:-1], shingle_counts
            )
        ]
    )
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))[order]
    is_first = run_start_mask(hashes) | run_start_mask(text_indices)
    return _Shingles(hashes[is_first], text_indices[is_first], hashes[is_first] >> 32)


def _select_shared_shingles(
    threshold: Fraction, block: pa.Table, shingles: _Shingles, hash_stats: HashStats
) -> pa.Table:
    """Return the shingles each text shares with other texts, rarest first, and how many of them are in its prefix.

    A text with no shared shingle in its prefix can only match its exact duplicates, so it gets an empty list.
    """
    is_shared = hash_stats.commonness > 0
    sizes = np.bincount(shingles.owners, minlength=len(block))
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.maximum(
        np.bincount(shingles.owners[is_shared], minlength=len(block))
        - min_overlaps
        + (sizes > 0),
        0,
    )
    selected = np.flatnonzero(is_shared & (prefix_lengths > 0)[shingles.owners])
    selected = selected[
        np.lexsort((hash_stats.commonness[selected], shingles.owners[selected]))
    ]
    offsets = np.searchsorted(shingles.owners[selected], np.arange(len(block) + 1))
    columns = {
        "size": sizes,
        "tokens": as_lists(shingles.hashes[selected].view(np.int64), offsets),
    }
    return pa.table(
        {
            "digest": block["digest"],
            "copies": block["copies"],
            **columns,
            "prefix": np.int32(prefix_lengths),
        }
    )


def _find_links(
    shingle_sets: DataFrame,
    threshold: Fraction,
    tree_tokens: int,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Return rows of ``node``, a ``root`` in its component, and a partial count of its ``links`` to other texts' rows."""
    weight = F.greatest(F.size("tokens"), F.lit(tree_tokens // MAX_LEAVES)).alias(
        "weight"
    )
    shingle_sets = shingle_sets.select("*", weight)
    assignments = checkpoints.write(
        _mark_core_members(
            _assign_buckets(shingle_sets, threshold, checkpoints),
            shingle_sets,
            threshold,
            tree_tokens,
        )
    )

    def count_trees(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.col("weight") * condition.cast("int")) / tree_tokens),
            F.count_if(condition),
        ).cast("int")

    in_core = F.col("in_core")
    buckets = assignments.groupBy("home").agg(
        count_trees(~in_core).alias("rim_trees"),
        count_trees(in_core).alias("core_trees"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    buckets = checkpoints.write(buckets)
    core_sizes = broadcast_if_small(buckets.select("home", "core_copies").dropna())
    n_core_links = F.col("core_copies") - F.col("copies")
    core_links = (
        assignments.filter(in_core)
        .join(core_sizes, "home")
        .select("node", "home", n_core_links)
    )

    node_hash = F.xxhash64("node")
    non_core_trees = F.col("rim_trees")
    core_trees = F.col("core_trees")
    tree_id = F.when(in_core, non_core_trees + F.pmod(node_hash, core_trees)).otherwise(
        F.pmod(node_hash, non_core_trees)
    )
    partner_tree_ids = index_range(
        F.when(in_core, non_core_trees).otherwise(non_core_trees + core_trees)
    )
    leaves = assignments.join(buckets, "home").select(
        "home",
        "node",
        "copies",
        "size",
        "tokens",
        "earlier",
        tree_id.alias("tree"),
        F.explode(partner_tree_ids).alias("partner"),
    )
    leaves = leaves.withColumns(
        {"low": F.least("tree", "partner"), "high": F.greatest("tree", "partner")}
    )

    def join_tree_pair(tree_pair: pa.Table) -> pa.Table:
        return _join_trees(tree_pair, threshold)

    # Repartition explicitly, or Spark would reuse the join's partitioning and run all trees of a bucket in one task.
    tree_pairs = leaves.repartition("home", "low", "high").groupBy(
        "home", "low", "high"
    )
    return tree_pairs.applyInArrow(
        join_tree_pair, "node bigint, root bigint, links bigint"
    ).union(core_links)


def _assign_buckets(
    shingle_sets: DataFrame, threshold: Fraction, checkpoints: CheckpointManager
) -> DataFrame:
    """Return one row per set and bucket, with the bucket's weight (``crowd``) and the set's heavier buckets (``earlier``)."""
    n_unshared = (F.col("size") - F.size("tokens")).alias("own_shingles")
    token = F.explode(F.slice("tokens", 1, F.col("prefix"))).alias("token")
    postings = shingle_sets.select("node", "size", "weight", n_unshared, token)
    # Length filter: most shingles shared by chance occur in just two sets, whose sizes alone rule out a match.
    passes_length_filter = (
        F.min("size") * threshold.denominator >= F.max("size") * threshold.numerator
    )
    has_candidates = (F.count("*") > 2) | (F.count("*") == 2) & passes_length_filter
    pivot = F.min(F.struct("own_shingles", "node"))["node"]
    token_buckets = (
        postings.groupBy("token")
        .agg(F.when(has_candidates, pivot).alias("home"))
        .dropna()
    )
    members = (
        postings.join(checkpoints.write(token_buckets), "token")
        .select("home", "node", "weight")
        .distinct()
    )
    members = checkpoints.write(members)
    members = members.join(
        checkpoints.write(members.groupBy("home").agg(F.sum("weight").alias("crowd"))),
        "home",
    )
    bucket_lists = members.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("crowd", "home")), False).alias("tour")
    )
    assignments = shingle_sets.join(bucket_lists, "node").select(
        "*", F.posexplode("tour").alias("stop_no", "stop")
    )
    earlier_buckets = F.slice("tour.home", 1, F.col("stop_no")).alias("earlier")
    return assignments.select(
        "stop.home",
        "stop.crowd",
        earlier_buckets,
        "node",
        "copies",
        "size",
        "tokens",
        "weight",
    )


def _mark_core_members(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    tree_tokens: int,
) -> DataFrame:
    """Add ``in_core``, which flags the members of a large bucket that are guaranteed to match each other.

    Two sets containing ``a`` and ``b`` of the pivot's ``n`` tokens share at least ``a + b - n`` tokens. A member is in
    the core if its part of that bound, ``a - n / 2``, covers the overlap its size requires and this is its first bucket.
    """
    pivots = shingle_sets.select(
        F.col("node").alias("home"), F.col("tokens").alias("host")
    )
    is_core_candidate = (F.col("crowd") > tree_tokens) & (F.size("earlier") == 0)
    self_overlap_bound = (
        2 * F.size(F.array_intersect("tokens", "host")) - F.size("host")
    ).cast("long")
    in_core = self_overlap_bound * (
        threshold.numerator + threshold.denominator
    ) >= 2 * threshold.numerator * F.col("size")
    candidates = (
        assignments.filter(is_core_candidate)
        .join(pivots, "home")
        .withColumn("in_core", in_core)
        .drop("host")
    )
    return candidates.unionByName(
        assignments.filter(~is_core_candidate).withColumn("in_core", F.lit(False))
    )


def _join_trees(leaves: pa.Table, threshold: Fraction) -> pa.Table:
    """Join two trees of a bucket, or self-join one. Each pair is counted only in the first bucket both sets share."""
    tokens, token_offsets = from_lists(leaves["tokens"])
    earlier_buckets, bucket_offsets = from_lists(leaves["earlier"])
    token_bitmaps = build_bitmaps(
        offsets_to_parent_indices(token_offsets), tokens, len(leaves)
    )
    earlier_bitmaps = build_bitmaps(
        offsets_to_parent_indices(bucket_offsets), earlier_buckets, len(leaves)
    )
    nodes, copies, sizes, tree_ids = (
        leaves[name].to_numpy() for name in ("node", "copies", "size", "tree")
    )
    minhash_order = np.lexsort((sizes, np.minimum.reduceat(tokens, token_offsets[:-1])))
    sides = [
        minhash_order[tree_ids[minhash_order] == tree_id]
        for tree_id in sorted({leaves["low"][0].as_py(), leaves["high"][0].as_py()})
    ]
    roots = np.arange(len(leaves))
    link_counts = np.zeros(len(leaves), dtype=np.int64)
    if all(map(len, sides)):
        trees = [build_tree(token_bitmaps[side], sizes[side]) for side in sides]
        for left, right in find_similar_pairs(trees[0], trees[-1], threshold):
            left, right = sides[0][left], sides[-1][right]
            is_new = overlaps(earlier_bitmaps[left], earlier_bitmaps[right]) == 0
            left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_edges(roots, left, right)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return pa.table(
        {"node": nodes, "root": min_nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)

"""Token bitmap trees and a dual-tree traversal that finds all set pairs meeting a Jaccard similarity threshold."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

WORDS_PER_BATCH = 2**19


class TreeLevel(NamedTuple):
    """One tree level: for each node, the bitwise OR of its leaf bitmaps and their minimum and maximum set sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_bitmaps(
    set_indices: np.ndarray, tokens: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build one row of 64-bit words per set. Each shared token gets its own bit, so overlap counts are exact."""
    _, token_indices, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_indices]
    bits = (np.cumsum(is_shared) - 1)[token_indices[shared_mask]]
    bitmaps = np.zeros((num_sets, is_shared.sum() // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices[shared_mask], bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps


def overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left & right).sum(axis=1, dtype=np.int64)


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the levels bottom-up, where node ``i`` merges ``2i`` and ``2i + 1``. Similar sets should be adjacent."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels[-1].bitmaps) > 1:
        pair_starts = np.arange(0, len(levels[-1].bitmaps), 2)
        reductions = zip(
            (np.bitwise_or, np.minimum, np.maximum), levels[-1], strict=True
        )
        levels.append(
            TreeLevel(
                *(ufunc.reduceat(values, pair_starts) for ufunc, values in reductions)
            )
        )
    return levels


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf pairs that meet the threshold. A self-join yields each pair once.

    A node pair is pruned, along with its subtrees, if the upper bound on its overlap is too small even for its
    smallest sets. Batched depth-first traversal bounds memory use regardless of the number of pairs.
    """
    batch_size = max(1, WORDS_PER_BATCH // left[0].bitmaps.shape[1])
    root = np.zeros(1, dtype=np.int32)
    stack = [(len(left) - 1, len(right) - 1, root, root)]
    while stack:
        left_height, right_height, left_nodes, right_nodes = stack.pop()
        left_level = left[left_height]
        right_level = right[right_height]
        max_overlap = overlaps(
            left_level.bitmaps[left_nodes], right_level.bitmaps[right_nodes]
        )
        max_overlap = np.minimum(
            max_overlap,
            np.minimum(
                left_level.largest[left_nodes], right_level.largest[right_nodes]
            ),
        )
        min_union = (
            np.maximum(left_level.smallest[left_nodes], max_overlap)
            + np.maximum(right_level.smallest[right_nodes], max_overlap)
            - max_overlap
        )
        is_candidate = (
            max_overlap * threshold.denominator >= min_union * threshold.numerator
        )
        if left is right:
            is_candidate &= left_nodes < right_nodes + bool(left_height)
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
        if not left_height and not right_height:
            yield left_nodes, right_nodes
            continue
        if left_height:
            left_height -= 1
            left_nodes, right_nodes = _expand_children(
                left_nodes, right_nodes, len(left[left_height].bitmaps)
            )
        if right_height:
            right_height -= 1
            right_nodes, left_nodes = _expand_children(
                right_nodes, left_nodes, len(right[right_height].bitmaps)
            )
        for start in range(0, len(left_nodes), batch_size):
            stack.append(
                (
                    left_height,
                    right_height,
                    left_nodes[start : start + batch_size],
                    right_nodes[start : start + batch_size],
                )
            )


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level_size: int
) -> tuple[np.ndarray, np.ndarray]:
    children = np.concatenate([2 * nodes, 2 * nodes + 1])
    return (
        children[children < level_size],
        np.tile(paired_nodes, 2)[children < level_size],
    )

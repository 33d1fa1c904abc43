"""Remove duplicate passages by counting the Rabin-Karp hashes of sliding word windows."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import (
    SPANS_SCHEMA,
    Spans,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from lockstep.llm.blocks import BLOCK_BYTES, TextBlocks, HashStats
from lockstep.llm.expressions import repeat_rows
from lockstep.llm.texts import (
    NON_SPACE_MASK,
    OTHER_BASE,
    TextBatch,
    WordBatch,
    rolling_hashes,
    propagate_nulls,
)


class _Windows(NamedTuple):
    hashes: np.ndarray
    owners: np.ndarray
    routes: np.ndarray
    starts: np.ndarray
    texts: TextBatch
    words: WordBatch


def remove_repeated_windows(
    documents: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first. Windows
    are identified by a 64-bit hash within a bucket chosen by a second hash, so the false positive probability is below
    1e-11 per window even at 100 TB.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its whitespace preserved, the input's
    ``n_words``, and ``removed``, the maximal intervals of removed words.

    Null texts stay null and have no words. Texts shorter than a window are unchanged, and long texts are not
    truncated. IDs are ignored, so they may be null or non-unique; identical rows count as duplicates of each other.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = TextBlocks.deal(
        documents.select("doc_id", F.col("text").cast("string")), block_bytes
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    cleaned = blocks.map_with_tally(
        partial(_hash_windows, window),
        partial(_remove_repeats, window),
        f"doc_id {id_type}, text string, n_words bigint, removed {SPANS_SCHEMA}, copies bigint",
        count_copies=True,
    )
    return repeat_rows(cleaned, "copies")


def _hash_windows(width: int, block: pa.Table) -> _Windows:
    texts = TextBatch.of(block["text"])
    words = WordBatch.of(texts, NON_SPACE_MASK)
    window_counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    word_hashes = words.hashes()
    hashes = rolling_hashes(word_hashes, width)[starts]
    partition_keys = rolling_hashes(word_hashes, width, OTHER_BASE)[starts] >> 32
    return _Windows(
        hashes,
        offsets_to_parent_indices(lengths_to_offsets(window_counts)),
        partition_keys,
        starts,
        texts,
        words,
    )


def _remove_repeats(
    width: int, block: pa.Table, windows: _Windows, stats: HashStats
) -> pa.Table:
    is_duplicate = stats.commonness > 0
    starts = windows.starts[is_duplicate]
    removed_spans = Spans(starts, starts + width, windows.owners[is_duplicate]).merged()
    cleaned_texts = windows.texts.without(windows.words.in_bytes(removed_spans))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": propagate_nulls(block["text"], cleaned_texts.as_strings()),
            "n_words": np.diff(windows.words.bounds),
            "removed": removed_spans.as_lists(windows.words.bounds),
            "copies": block["copies"],
        }
    )

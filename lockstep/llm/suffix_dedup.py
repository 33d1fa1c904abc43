"""Deduplicate long substrings using disk-backed suffix arrays, keeping the first occurrence of each.

A *window* is a substring of the minimum duplicate length. A suffix array only finds duplicates within its own shard,
so the data is partitioned to co-locate all occurrences of a window:

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash. Equal windows have equal
   anchors, and adjacent windows usually share one, so there are few enough to count across the whole corpus.
2. A window whose anchor occurs once cannot be a duplicate. All others are partitioned by their anchor's ``home``, one
   of the documents that contain it. A copied passage has the same home throughout, so it is shuffled in long segments.
3. A shard holds the distinct segments of many homes in corpus order. Among adjacent suffix array entries that share
   a full window, all but the earliest are duplicates.
4. A skewed home that is too large for one shard is salted across several. The earliest occurrences in each of those
   shards go through another pass.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import SPANS_SCHEMA, lengths_to_offsets, run_start_mask
from lockstep.llm.blocks import BLOCK_BYTES, TextBlocks, HashStats
from lockstep.llm.disk_queue import DiskArray, SpillConfig
from lockstep.llm.expressions import let, or_empty
from lockstep.llm.induced_sorting import sort_suffixes
from lockstep.llm.texts import TextBatch, rolling_hashes, mix_hashes, slices_by_size
from lockstep.sources.folders import (
    CheckpointManager,
    WorkFolder,
    checkpoint_to_shared_dir,
)
from lockstep.sources.small import broadcast_if_small

SHARD_BYTES = 5 * 2**20
ANCHOR_WINDOW_SIZE = 32
# Short segments, each ending in its own tag, keep induced sorting chains short in periodic texts like "aaaa" or "ababab".
WINDOWS_PER_PIECE = 4096
WINDOWS_PER_PERIODIC_PIECE = 128
TAG_BYTES = 4
HASH_CHUNK_SIZE = 2**16
WRITE_CHUNK_SIZE = 2**20

# Status of the window starting at each byte position of a shard.
NO_WINDOW, FIRST, REPEAT = 0, 1, 2


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 100,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
    space: SpillConfig = SpillConfig(),
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one. Matches never span
    documents. Tasks spill to ``space.folder``, by default a new directory under the shared directory, so memory use
    does not depend on ``shard_bytes``. If only Spark can access the shared directory, large shards require an explicit
    ``space.folder``.

    Returns the input rows with two added columns, overwriting any of the same names: ``removed``, the maximal spans of
    removed bytes, and ``kept``, the remaining bytes. ``kept`` is binary because a span may end mid-character.

    Null texts are treated as empty. Texts shorter than ``length`` are kept, and long texts are not truncated. Null IDs
    sort last, and different texts with the same ID are ordered by hash. Duplicate rows count as one document and all
    get the same result. Empty input produces no rows.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    content = or_empty("text").cast("binary")
    content_hash = F.xxhash64(content)
    segments = documents.select(
        "doc_id",
        content_hash.alias("version"),
        F.lit(0).cast("long").alias("start"),
        content,
    )
    segments = segments.toDF("doc_id", "version", "start", "text")
    choices = min(ANCHOR_WINDOW_SIZE, (length + 2) // 3)
    duplicate_dfs = []
    with CheckpointManager() as checkpoints, WorkFolder(
        documents.sparkSession, "queues"
    ) as work_dir:
        space = replace(space, folder=space.folder or work_dir.mounted_path)
        while True:
            candidates = checkpoints.write(
                _find_candidates(segments, length, choices, block_bytes)
            )
            verified = checkpoints.write(
                _verify_candidates(candidates, length, shard_bytes, space)
            )
            checkpoints.remove(candidates)
            duplicate_dfs.append(verified.filter(F.col("text").isNull()))
            segments = verified.filter(F.col("text").isNotNull()).drop("end")
            if segments.isEmpty():
                break
            # Using full windows as anchors reduces skew, and doubling the shard size guarantees termination.
            choices, shard_bytes = 1, 2 * shard_bytes
        spans = reduce(DataFrame.union, duplicate_dfs).groupBy("doc_id", "version")
        spans = spans.agg(
            _merge_spans(F.sort_array(F.collect_list(F.struct("start", "end")))).alias(
                "spans"
            )
        )
        removed_spans = checkpoint_to_shared_dir(
            spans.select(F.struct("doc_id", "version", "spans").alias("removed"))
        )
    join_condition = F.col("doc_id").eqNullSafe(F.col("removed.doc_id")) & (
        content_hash == F.col("removed.version")
    )
    annotated = documents.drop("removed").join(removed_spans, join_condition, "left")
    annotated = annotated.withColumn(
        "removed", F.coalesce("removed.spans", F.array().cast(SPANS_SCHEMA))
    )
    return annotated.withColumn(
        "kept", let(content, lambda data: _remove_spans(data, F.col("removed")))
    )


def _find_candidates(
    segments: DataFrame, length: int, choices: int, block_bytes: int
) -> DataFrame:
    """Return the sub-segments covering all potentially duplicated windows, each with its ``home`` partition key."""
    labelled = segments.withColumn("label", F.hash("doc_id", "version", "start"))
    return TextBlocks.deal(labelled, block_bytes).map_with_tally(
        partial(_select_anchors, length, choices),
        partial(_extract_block_candidates, length),
        f"{_origin_schema(segments)}, text binary, home int",
        exact=False,
        with_homes=True,
    )


def _verify_candidates(
    candidates: DataFrame, length: int, shard_bytes: int, space: SpillConfig
) -> DataFrame:
    """Return confirmed duplicate spans (null ``text``) and unresolved segments of skewed keys (non-null ``text``)."""
    total_bytes = F.sum(F.octet_length("text"))
    num_shards = math.ceil((candidates.agg(total_bytes).first()[0] or 1) / shard_bytes)
    skewed_keys = (
        candidates.groupBy("home")
        .agg(F.ceil(total_bytes / shard_bytes).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.coalesce(
        F.pmod(F.xxhash64("doc_id", "version", "start"), F.col("parts")), F.lit(0)
    )
    return (
        candidates.join(broadcast_if_small(skewed_keys), "home", "left")
        .repartitionById(
            num_shards, F.pmod(F.hash("home") + salt, num_shards).cast("int")
        )
        .select(
            "doc_id",
            "version",
            "start",
            "text",
            F.col("parts").isNotNull().alias("crowded"),
        )
        .sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "version", "start")
        .mapInArrow(
            partial(_verify_shard, length, space),
            f"{_origin_schema(candidates)}, end bigint, text binary",
        )
    )


def _origin_schema(segments: DataFrame) -> str:
    return f"doc_id {segments.schema['doc_id'].dataType.simpleString()}, version bigint, start bigint"


class _Anchors(NamedTuple):
    """The anchors of a block, each with the first and last window that selected it."""

    hashes: np.ndarray
    owners: np.ndarray
    routes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    texts: TextBatch


def _select_anchors(length: int, choices: int, block: pa.Table) -> _Anchors:
    texts = TextBatch.of(block["text"])
    is_window_start = _window_start_mask(texts.bounds, length)
    anchor_chunks = [
        (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for offset in range(0, len(texts.data), HASH_CHUNK_SIZE):
        data = texts.data[offset : offset + HASH_CHUNK_SIZE + length - 1]
        hashes = mix_hashes(rolling_hashes(data, length - choices + 1))
        windows = np.flatnonzero(is_window_start[offset : offset + HASH_CHUNK_SIZE])
        anchor_positions = _leftmost_minima(hashes, choices)[windows]
        is_run_start = run_start_mask(anchor_positions)
        anchor_chunks.append(
            (
                hashes[anchor_positions[is_run_start]],
                offset + windows[is_run_start],
                offset + windows[np.roll(is_run_start, -1)],
            )
        )
    hashes, first_windows, last_windows = map(
        np.concatenate, zip(*anchor_chunks, strict=True)
    )
    return _Anchors(
        hashes,
        np.searchsorted(texts.bounds, first_windows, "right") - 1,
        hashes >> 32,
        first_windows,
        last_windows,
        texts,
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _window_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the byte positions where a window of ``length`` bytes fits within the same text."""
    sizes = np.diff(bounds)
    window_counts = np.maximum(sizes - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )


def _extract_block_candidates(
    length: int, block: pa.Table, anchors: _Anchors, stats: HashStats
) -> pa.Table:
    duplicate_indices = np.flatnonzero(stats.commonness)
    first_windows, last_windows, rows, partition_keys = (
        values[duplicate_indices]
        for values in (anchors.firsts, anchors.lasts, anchors.owners, stats.homes)
    )
    offsets = first_windows - anchors.texts.bounds[rows]
    is_segment_start = (
        run_start_mask(rows)
        | run_start_mask(partition_keys)
        | run_start_mask(offsets // WINDOWS_PER_PIECE)
    )
    is_segment_start |= run_start_mask(
        offsets // WINDOWS_PER_PERIODIC_PIECE
    ) & ~run_start_mask(anchors.hashes[duplicate_indices])
    is_segment_start[1:] |= first_windows[1:] > last_windows[:-1] + 1
    texts = anchors.texts.parts(
        first_windows[is_segment_start],
        last_windows[np.roll(is_segment_start, -1)] + length,
    )
    origins = _origin_columns(block, rows[is_segment_start], offsets[is_segment_start])
    return pa.table(
        {**origins, "text": texts.as_binary(), "home": partition_keys[is_segment_start]}
    )


def _origin_columns(
    segments: pa.Table | pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray | int
) -> dict:
    starts = segments["start"].to_numpy()[rows] + offsets
    return {
        "doc_id": segments["doc_id"].take(rows),
        "version": segments["version"].take(rows),
        "start": starts,
    }


def _verify_shard(
    length: int, space: SpillConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate a shard's distinct segments on disk, mark duplicate windows, and yield each segment's spans."""
    text = DiskArray(space, np.uint8)
    window_mask = DiskArray(space, bool)
    serialized_batches = DiskArray(space, np.uint8)
    message_sizes = []
    segment_count, schema, seen = 0, None, set()
    for segments in (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], WRITE_CHUNK_SIZE)
    ):
        is_new = _first_seen_mask(segments["text"], seen, space.tuples_in_memory)
        segments, duplicates = segments.filter(is_new), segments.filter(~is_new)
        duplicate_texts = TextBatch.of(duplicates["text"])
        yield _build_span_batch(
            duplicates,
            np.arange(len(duplicates)),
            0,
            np.diff(duplicate_texts.bounds),
            pa.nulls(len(duplicates), pa.binary()),
        )

        tagged = _tag_texts(TextBatch.of(segments["text"]), segment_count)
        text.append(tagged.data)
        window_mask.append(_window_start_mask(tagged.bounds, length + TAG_BYTES))
        serialized_batches.append(
            message := np.frombuffer(segments.serialize(), np.uint8)
        )
        message_sizes.append(len(message))
        segment_count = segment_count + len(segments)
        schema = segments.schema
    marks = _mark_windows(text.finish(), window_mask.finish(), length, space)
    for message in np.split(
        serialized_batches.finish(), np.cumsum(message_sizes, dtype=np.int64)
    )[:-1]:
        segments = pa.ipc.read_record_batch(pa.py_buffer(message), schema)
        tagged = _tag_texts(TextBatch.of(segments["text"]), 0)
        batch_marks, marks = np.split(marks, [len(tagged.data)])
        yield _marks_to_spans(segments, tagged, batch_marks, length)


def _first_seen_mask(texts: pa.Array, seen: set[int], max_seen: int) -> np.ndarray:
    """Return a mask of unseen texts. Once ``seen`` is full, duplicates of untracked texts are left to the suffix sort."""
    is_new = np.empty(len(texts), dtype=bool)
    for row, digest in enumerate(
        map(xxhash.xxh3_128_intdigest, texts.to_numpy(zero_copy_only=False))
    ):
        is_new[row] = digest not in seen
        if len(seen) < max_seen:
            seen.add(digest)
    return is_new


def _tag_texts(texts: TextBatch, start_index: int) -> TextBatch:
    sizes = np.diff(texts.bounds)
    tags = mix_hashes(
        np.arange(start_index, start_index + len(sizes), dtype=np.uint64)
    ).astype(f"u{TAG_BYTES}")
    data = np.insert(
        texts.data, np.repeat(texts.bounds[1:], TAG_BYTES), tags.view(np.uint8)
    )
    return TextBatch(data, lengths_to_offsets(sizes + TAG_BYTES))


def _mark_windows(
    text: np.ndarray, is_window_start: np.ndarray, length: int, space: SpillConfig
) -> np.ndarray:
    """Mark the earliest in each suffix array run of equal windows as ``FIRST`` and the rest as ``REPEAT``."""
    marks = space.zeros(len(text), np.uint8)
    # The earliest window, if any, of the previous chunk's last run, which may continue into the next chunk.
    carryover = np.empty(0, dtype=np.int64)
    for positions, lcp in sort_suffixes(text, length, space):
        all_run_ids = np.cumsum(lcp < length)
        is_full_window = is_window_start[positions]
        windows = np.append(carryover, positions[is_full_window])
        run_ids = np.append(np.zeros_like(carryover), all_run_ids[is_full_window])
        run_starts = np.flatnonzero(run_start_mask(run_ids))
        earliest = np.minimum.reduceat(windows, run_starts)
        marks[windows] = REPEAT
        marks[earliest] = FIRST
        carryover = earliest[run_ids[run_starts] == all_run_ids[-1]]
    return marks


def _marks_to_spans(
    segments: pa.RecordBatch, tagged: TextBatch, marks: np.ndarray, length: int
) -> pa.RecordBatch:
    starts = np.flatnonzero(run_start_mask(marks))
    sizes = np.diff(starts, append=len(marks)) + length - 1
    rows = np.searchsorted(tagged.bounds, starts, "right") - 1
    is_unresolved = (marks[starts] == FIRST) & segments["crowded"].to_numpy(
        zero_copy_only=False
    )[rows]
    should_emit = is_unresolved | (marks[starts] == REPEAT)
    starts = starts[should_emit]
    sizes = sizes[should_emit]
    rows = rows[should_emit]
    is_unresolved = is_unresolved[should_emit]
    texts = pc.if_else(
        is_unresolved,
        tagged.parts(starts, starts + sizes * is_unresolved).as_binary(),
        None,
    )
    return _build_span_batch(segments, rows, starts - tagged.bounds[rows], sizes, texts)


def _build_span_batch(
    segments: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
    texts: pa.Array,
) -> pa.RecordBatch:
    origins = _origin_columns(segments, rows, offsets)
    return pa.record_batch({**origins, "end": origins["start"] + sizes, "text": texts})


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index)["start"]
                > F.get(sorted_spans, index - 1)["end"],
                F.lit(True),
            )

        starts = F.filter(sorted_spans["start"], lambda _, index: has_gap_before(index))
        ends = F.filter(sorted_spans["end"], lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(spans, merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Parts are joined as Latin-1, which maps each byte to one character."""
    starts = F.array_prepend(spans["end"], 0).cast("array<int>")
    ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    joined = F.array_join(
        F.transform(parts, lambda part: F.decode(part, "ISO-8859-1")), ""
    )
    return F.when(F.size(spans) == 0, data).otherwise(F.encode(joined, "ISO-8859-1"))

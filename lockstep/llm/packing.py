"""Pack tokenized documents into fixed-length sequences using bulk-synchronous best-fit bin packing.

A piece longer than half the capacity starts its own sequence. The remaining pieces are placed in supersteps:

1. Pending pieces and gaps (the free space in open sequences) are range-partitioned together and sorted by descending
   size.
2. A running sum over that order adds 1 per gap and subtracts 1 per piece. A piece's best fit, the smallest gap that
   holds it, is the last gap before it. If several pieces compete for that gap, the first gets it and the next gets the
   preceding gap. A piece and its gap are therefore adjacent among the rows at the same level of the running sum.
3. Each gap shrinks by the pieces assigned to it, and new sequences are opened according to a lower bound on the number
   that the longest pending pieces need.

A gap with room for several pieces is split into slots, so the number of supersteps is logarithmic in the sequence
length. Only counts per length and per range partition are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.functions.batches import totals_before
from lockstep.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from lockstep.llm.memory import iter_then_release_memory
from lockstep.llm.texts import TextBatch, slices_by_size
from lockstep.llm.tokenizing import SharedEncoder
from lockstep.sources.folders import (
    CheckpointManager,
    WorkFolder,
    checkpoint_to_shared_dir,
)
from lockstep.sources.small import create_small_df

SLICE_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 16 * 2**20
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text with ``tokenizer_json``, append ``end_id``, and bin-pack the token ids into sequences.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian 32-bit integers), ``sequence_id`` and ``offset`` (position in the sequence, contiguous from
    0). The token ids are read from a new table in the shared directory.

    A null or empty text yields one piece containing only ``end_id``. Rows are packed independently, so ``doc_id`` may
    be null or non-unique, and duplicate rows are each packed. Pieces of equal length are placed in read order.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    tokenized = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        partial(
            _tokenize_into_pieces,
            SharedEncoder(spark, tokenizer_json),
            end_id,
            capacity,
        ),
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )
    indexed = tokenized.withColumn("item", F.monotonically_increasing_id())
    path = (WorkFolder(spark, "pieces") / "ids").path
    indexed.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    pieces = spark.read.schema(indexed.schema).parquet(path)

    placements = pack_best_fit(
        pieces.select("item", "length").filter(F.col("length") < capacity), capacity
    )
    # Pieces that start a sequence need no join to find their position, so most token ids are never shuffled.
    starts_sequence = 2 * F.col("length") > capacity
    leading_pieces = pieces.filter(starts_sequence).withColumns(
        {"sequence_id": F.col("item"), "offset": F.lit(0).cast("long")}
    )
    return leading_pieces.unionByName(
        pieces.filter(~starts_sequence).join(placements, "item")
    ).drop("item")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence of :func:`pack_documents`, with its ``ids`` and the ``offsets`` where attention resets."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"],
        F.lit(b""),
        lambda acc, piece_ids: F.concat(acc, piece_ids),
    )
    return pieces.groupBy("sequence_id").agg(
        token_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``item``, a unique non-negative id with ``length <= capacity``."""
    spark = items.sparkSession
    starts_sequence = 2 * F.col("length") > capacity
    size = (
        F.when(starts_sequence, capacity - F.col("length"))
        .otherwise(F.col("length"))
        .cast("long")
    )
    state = items.select(
        starts_sequence.alias("is_gap"), F.col("item").alias("id"), size.alias("size")
    )
    placements = [
        items.filter(starts_sequence).select(
            "item", "length", F.col("item").alias("sequence_id")
        )
    ]
    n_opened = 0
    with CheckpointManager() as checkpoints:
        while True:
            state = checkpoints.write(state)
            piece_counts, gap_counts = _counts_by_size(state, capacity)
            if not piece_counts.any():
                break
            min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
            n_needed = _min_sequences_needed(piece_counts, gap_counts, max_length)
            new_sequences = spark.range(-n_opened - n_needed, -n_opened).select(
                F.lit(True), "id", F.lit(capacity)
            )
            sorted_events = checkpoints.write(
                _sweep(
                    _split_gaps_into_slots(
                        state.filter(F.col("size") >= min_length).union(new_sequences),
                        max_length,
                    )
                )
            )
            matched = checkpoints.write(_match_pieces_to_slots(sorted_events))
            checkpoints.remove(state)
            checkpoints.remove(sorted_events)
            placements.append(
                matched.filter("not is_gap and partner is not null").select(
                    "id", "size", "partner.id"
                )
            )
            state, n_opened = _next_packing_state(matched), n_opened + n_needed
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("length"), "item"
        )
        offset = F.sum("length").over(sequence_window) - F.col("length")
        return checkpoint_to_shared_dir(
            reduce(DataFrame.union, placements).select(
                "item", "sequence_id", offset.alias("offset")
            )
        )


def _tokenize_into_pieces(
    encoder: SharedEncoder,
    end_id: int,
    capacity: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["text"], SLICE_BYTES)
    )
    for documents in iter_then_release_memory(slices):
        token_ids, token_offsets = encoder.get().encode(TextBatch.of(documents["text"]))
        token_ids = np.insert(token_ids, token_offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE
        )
        token_counts = np.diff(token_offsets) + 1
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        ends = ((token_counts - 1) % capacity + 1)[
            doc_indices
        ] + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": TextBatch(
                    token_ids.view(np.uint8),
                    lengths_to_offsets(lengths * TOKEN_ID_DTYPE.itemsize),
                ).as_binary(),
            }
        )


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros((2, capacity + 1), dtype=np.int64)
    for is_gap, size, count in state.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_sequences_needed(
    piece_counts: np.ndarray, gap_counts: np.ndarray, max_length: int
) -> int:
    """Return a lower bound, by volume and by count, on the new sequences needed for pieces over ``max_length / 2``."""
    capacity, lower_bound = len(gap_counts) - 1, 0.0
    for length in range(max_length // 2 + 1, max_length + 1):
        if piece_counts[length]:
            sizes = np.arange(length, capacity + 1)
            volume_bound = (
                sizes @ (piece_counts[length:] - gap_counts[length:]) / capacity
            )
            count_bound = (
                piece_counts[length:].sum() - sizes // length @ gap_counts[length:]
            ) / (capacity // length)
            lower_bound = max(lower_bound, volume_bound, count_bound)
    return math.ceil(lower_bound)


def _split_gaps_into_slots(state: DataFrame, max_length: int) -> DataFrame:
    """Split each gap into as many slots of ``max_length`` as fit, adding the remainder to the first slot."""
    n_extra_slots = F.greatest(F.floor(F.col("size") / max_length) - 1, F.lit(0)).cast(
        "int"
    )
    slot_sizes = F.array_prepend(
        F.array_repeat(F.lit(max_length).cast("long"), n_extra_slots),
        F.col("size") - n_extra_slots * max_length,
    )
    return state.withColumn("size", F.explode(slot_sizes))


def _sweep(events: DataFrame) -> DataFrame:
    """Range-partition and sort the events, then add an exclusive prefix sum of gaps minus pieces per partition."""
    sort_keys = F.desc("size"), F.desc("is_gap"), "id"
    # The sum depends on row order, so mark it nondeterministic to stop the optimiser moving it or dropping the sort.
    prefix_sum_udf = F.arrow_udf(totals_before, "bigint").asNondeterministic()
    return (
        events.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "range_no": F.spark_partition_id(),
                "step": F.when(F.col("is_gap"), 1).otherwise(-1),
            }
        )
        .withColumn("before", prefix_sum_udf("range_no", "step"))
    )


def _match_pieces_to_slots(sorted_events: DataFrame) -> DataFrame:
    """Match each piece and slot to its ``partner``, if any. A level has at most one piece and one slot of each size."""
    partition_totals = sorted(sorted_events.groupBy("range_no").sum("step").collect())
    partition_offsets = zip(
        dict(partition_totals),
        accumulate(dict(partition_totals).values(), initial=0),
        strict=False,
    )
    offsets_df = create_small_df(
        sorted_events.sparkSession, partition_offsets, "range_no int, carried bigint"
    )
    level = F.col("carried") + F.col("before") + F.col("is_gap").cast("int")
    level_window = Window.partitionBy(level).orderBy(F.desc("size"), F.desc("is_gap"))
    event = F.struct("id", "size")
    partner = F.when(F.col("is_gap"), F.lead(event).over(level_window)).otherwise(
        F.lag(event).over(level_window)
    )
    return sorted_events.join(F.broadcast(offsets_df), "range_no").select(
        "is_gap", "id", "size", partner.alias("partner")
    )


def _next_packing_state(matched: DataFrame) -> DataFrame:
    """Return the remaining gaps and the unmatched pieces for the next superstep."""
    remaining_size = F.sum(F.col("size") - F.coalesce("partner.size", F.lit(0))).alias(
        "size"
    )
    gaps = matched.filter("is_gap").groupBy("is_gap", "id").agg(remaining_size)
    return gaps.union(matched.filter("not is_gap and partner is null").drop("partner"))

"""Corpus-wide hash counts for cases where one row per hash would be too expensive.

Texts are hash-partitioned into evenly sized blocks. Each block pre-aggregates its hashes and sends one array of
distinct hashes to each bucket. Each bucket sums the partial counts and returns an array in the same order to each
block. Shuffle overhead per hash is therefore minimal, and even a hot hash that makes up a third of the corpus costs
only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import as_lists, run_start_mask, from_lists
from lockstep.llm.memory import release_memory
from lockstep.sources.folders import checkpoint_to_shared_dir
from lockstep.sources.small import broadcast_if_small

BLOCK_BYTES = 4 * 2**20
ROW_OVERHEAD_BYTES = 32
# For very large corpora, block size scales with the square root of the corpus size, so that each shuffled array
# covers at least this many bytes of text.
MIN_BYTES_PER_ARRAY = 256


class BlockHashes(Protocol):
    """A block's hashes, their source row indices (``owners``), and extra hash bits for bucketing (``routes``)."""

    hashes: np.ndarray
    owners: np.ndarray
    routes: np.ndarray


class HashStats(NamedTuple):
    """Corpus-wide statistics for each hash in a block.

    ``commonness`` is ``ceil(log2(count))``, which is 0 for a hash that occurs once. ``homes``, if requested, is the
    minimum ``label`` among the rows that contain the hash.
    """

    commonness: np.ndarray
    homes: np.ndarray | None = None


@dataclass(frozen=True)
class TextBlocks:
    """Deduplicated rows with a ``text`` column, an occurrence count (``copies``) and a partition ID (``block``)."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextBlocks:
        """Deduplicate rows and partition them by content hash, so a retried task sees the same block."""
        content_hash = F.xxhash64(*df.columns)
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES
        stats_df = df.groupBy(content_hash.alias("content")).agg(
            F.count("*").alias("copies"), F.max(row_bytes).alias("size")
        )
        total_bytes, max_copies = stats_df.agg(F.sum("size"), F.max("copies")).first()
        distinct_df = df.withColumn("copies", F.lit(1).cast("long"))
        if total_bytes and max_copies > 1:
            # Restrict the expensive full-text aggregation to rows that have duplicates.
            duplicate_keys_df = broadcast_if_small(
                checkpoint_to_shared_dir(
                    stats_df.filter("copies > 1").select("content")
                )
            )
            join_condition = content_hash == F.col("content")
            deduplicated_df = (
                df.join(duplicate_keys_df, join_condition, "semi")
                .groupBy(*df.columns)
                .agg(F.count("*"))
            )
            distinct_df = distinct_df.join(
                duplicate_keys_df, join_condition, "anti"
            ).union(deduplicated_df)
        block_bytes = max(
            block_bytes, math.isqrt((total_bytes or 0) * MIN_BYTES_PER_ARRAY)
        )
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        blocks_df = distinct_df.withColumn(
            "block", F.pmod(content_hash, num_blocks).cast("int")
        )
        return cls(blocks_df.repartitionById(num_blocks, "block"), num_blocks)

    def map_with_tally[Found: BlockHashes](
        self,
        extract_hashes: Callable[[pa.Table], Found],
        finalize: Callable[[pa.Table, Found, HashStats], pa.Table],
        schema: str,
        *,
        count_copies: bool = False,
        exact: bool = True,
        with_homes: bool = False,
    ) -> DataFrame:
        """Count hashes from ``extract_hashes`` corpus-wide, then map each block to ``schema`` with ``finalize``.

        Duplicate rows count once unless ``count_copies`` is set. If ``exact`` is false, hashes are truncated to 32
        bits for the shuffle. Collisions then inflate a few counts, but none is underestimated, and equal hashes still
        get equal statistics. ``with_homes`` requires an integer ``label`` column.
        """
        num_buckets = self.count
        key_type, sql_key_type = (np.int64, "bigint") if exact else (np.int32, "int")
        homes_ddl = ", homes array<int>" * with_homes

        def build_requests(block: pa.Table) -> pa.Table:
            return _build_count_requests(
                block,
                extract_hashes(block),
                num_buckets,
                key_type,
                count_copies,
                with_homes,
            )

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            result = _finalize_block(
                block,
                extract_hashes(block),
                responses.sort_by("bucket"),
                num_buckets,
                finalize,
            )
            release_memory()
            return result

        requests_df = self.rows.groupBy("block").applyInArrow(
            build_requests,
            f"block int, bucket int, hashes array<{sql_key_type}>, counts array<float>{homes_ddl}",
        )
        responses_df = (
            requests_df.repartitionById(num_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                _build_count_responses,
                f"block int, bucket int, commonness array<tinyint>{homes_ddl}",
            )
            .repartitionById(num_buckets, "block")
        )
        return (
            self.rows.groupBy("block")
            .cogroup(responses_df.groupBy("block"))
            .applyInArrow(apply_responses, schema)
        )


def _deduplicate_hashes(
    block_hashes: BlockHashes, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes sorted by bucket, each input hash's index into them, and their bucket IDs."""
    hashes, inverse = np.unique(block_hashes.hashes, return_inverse=True)
    bucket_ids = np.empty(len(hashes), dtype=np.min_scalar_type(num_buckets))
    bucket_ids[inverse] = block_hashes.routes % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    sorted_positions = np.empty(len(order), dtype=np.int32)
    sorted_positions[order] = np.arange(len(order))
    return hashes[order], sorted_positions[inverse], bucket_ids[order]


def _build_count_requests(
    block: pa.Table,
    block_hashes: BlockHashes,
    num_buckets: int,
    key_type: type,
    count_copies: bool,
    with_homes: bool,
) -> pa.Table:
    hashes, inverse, bucket_ids = _deduplicate_hashes(block_hashes, num_buckets)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(hashes))
    counts = np.bincount(
        inverse,
        block["copies"].to_numpy()[block_hashes.owners] if count_copies else None,
    )
    columns = {
        "block": pa.repeat(block["block"][0], len(bucket_starts)),
        "bucket": bucket_ids[bucket_starts].astype(np.int32),
        "hashes": as_lists(hashes.astype(key_type), offsets),
        "counts": as_lists(counts.astype(np.float32), offsets),
    }
    if with_homes:
        columns["homes"] = as_lists(
            _min_by_group(
                inverse, block["label"].to_numpy()[block_hashes.owners], len(hashes)
            ),
            offsets,
        )
    return pa.table(columns)


def _build_count_responses(requests: pa.Table) -> pa.Table:
    hashes, offsets = from_lists(requests["hashes"])
    _, inverse = np.unique(hashes, return_inverse=True)
    counts = np.bincount(inverse, from_lists(requests["counts"])[0])
    log2_counts = np.frexp(counts - 1)[1].astype(np.int8)
    responses = requests.select(["block", "bucket"]).append_column(
        "commonness", as_lists(log2_counts[inverse], offsets)
    )
    if "homes" not in requests.column_names:
        return responses
    # Hashes that occur once don't need a minimum label, so use zero, which compresses well.
    min_labels = _min_by_group(
        inverse, from_lists(requests["homes"])[0], len(counts)
    ) * (counts > 1)
    return responses.append_column("homes", as_lists(min_labels[inverse], offsets))


def _finalize_block(
    block: pa.Table,
    block_hashes: BlockHashes,
    responses: pa.Table,
    num_buckets: int,
    finalize: Callable,
) -> pa.Table:
    _, inverse, _ = _deduplicate_hashes(block_hashes, num_buckets)
    return finalize(
        block,
        block_hashes,
        HashStats(
            *(from_lists(column)[0][inverse] for column in responses.columns[2:])
        ),
    )


def _min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, np.iinfo(values.dtype).max, dtype=values.dtype)
    np.minimum.at(min_values, group_ids, values)
    return min_values

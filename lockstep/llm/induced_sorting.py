"""Build suffix and longest common prefix (LCP) arrays by induced sorting with external-memory priority queues.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is
*S-type* if it is smaller than the next suffix, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type
suffix directly after an L-type one. Once the LMS suffixes are sorted, an ascending (``upward``) sweep sorts the L-type
suffixes and a descending sweep sorts the S-type ones: each suffix popped from the queue induces its predecessor. The
LMS suffixes are sorted by naming (ranking) the LMS substrings between them, using the same two sweeps, and then
recursively sorting the reduced text of those names.

All data that grows with the text is stored on disk. Tuples are read and written sequentially. Symbols are looked up in
memory-mapped files, which the operating system caches as memory allows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lockstep.llm.arrays import run_start_mask, argsort_chains
from lockstep.llm.disk_queue import ExternalPriorityQueue, DiskArray, SpillConfig
from lockstep.llm.texts import TextBatch

# Batches of suffix positions in sorted order, with the LCP of each suffix and the one before it in that order.
SuffixBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# A queue tuple is (bucket, induction timestamp, position, LCP), packed into the 32-bit halves of two 64-bit integers.
HALF_BITS = 32
LOWER_HALF_MASK = 2**HALF_BITS - 1
MAX_TEXT_BYTES = 2**31 - 8


def sort_suffixes(text: np.ndarray, cap: int, space: SpillConfig) -> SuffixBatches:
    """Return all suffixes of a byte array in descending order, with LCP values capped at ``cap``."""
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(
            f"a text of {len(text)} bytes is too long to be sorted in one piece"
        )
    return _resolve_lcp_bounds(text, _RecursionLevel(text, 256, space).sort(cap), cap)


class _RecursionLevel:
    """The text at one recursion level. A *code* is a symbol with its S/L type in the low bit; code 1 is the sentinel."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int, space: SpillConfig):
        self.space = space
        self.length = len(symbols)
        self.top_code = 2 * alphabet_size + 1
        self.codes = space.zeros(self.length + 1, np.min_scalar_type(self.top_code))
        self.codes[-1] = 1
        for chunk in reversed(space.chunks(self.length)):
            values = symbols[chunk].astype(np.int64) + 1
            next_code = int(self.codes[chunk.stop])
            # A run of equal symbols takes its type from the first nonzero difference after it.
            diffs = np.append(
                np.diff(values, append=next_code >> 1), 1 if next_code & 1 else -1
            )
            run_ends = np.flatnonzero(diffs)
            self.codes[chunk] = (
                2 * values
                + np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))[:-1]
            )

    def sort(self, cap: int) -> SuffixBatches:
        """Return the suffixes in descending order, with LCP values computed over codes."""
        seeds = ExternalPriorityQueue(self.space)
        seeds.adopt(
            self._turned(
                _resolve_lcp_bounds(self.codes, self._sorted_valleys(cap), cap),
                upward=True,
            )
        )
        return self._induce(seeds, cap)

    def _sorted_valleys(self, cap: int) -> SuffixBatches:
        """Yield the LMS suffixes in descending order, with lower bounds on their LCP values."""
        spill = DiskArray(self.space, np.uint32)
        for chunk in self.space.chunks(self.length + 1):
            spill.append(self._valleys_among(np.arange(chunk.start, chunk.stop)))
        lms_positions = spill.finish()
        sorted_starts, names, alphabet_size = self._name_stretches(lms_positions)
        if alphabet_size == len(names):
            for chunk in self.space.chunks(alphabet_size):
                yield sorted_starts[chunk].astype(np.int64), np.zeros(
                    chunk.stop - chunk.start, dtype=np.int64
                )
            return
        # Each LMS substring spans at least two codes, so the cap can be halved for the reduced text.
        for lms_indices, reduced_lcp in _RecursionLevel(
            names, alphabet_size, self.space
        ).sort((cap + 1) // 2):
            positions = lms_positions[lms_indices].astype(np.int64)
            yield positions, np.minimum(
                lms_positions[lms_indices + reduced_lcp] - positions, cap
            )

    def _name_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Rank the LMS substrings. Each in-memory batch is deduplicated, so only first occurrences are sorted.

        Returns the starts of the sorted substrings by descending rank, all ranks in text order, and the number of ranks.
        """
        seeds = ExternalPriorityQueue(self.space)
        substring_ids = DiskArray(self.space, np.uint32)
        batches = self.space.chunks(len(lms_positions) - 1, self.space.tuples_in_memory)
        for batch in batches:
            bounds = lms_positions[batch.start : batch.stop + 1].astype(np.int64)
            substring_ids.append(batch_ids := self._kinds_of_stretches(bounds))
            ends = bounds[1:][run_start_mask(np.maximum.accumulate(batch_ids))]
            keys = np.sort(self._buckets(ends, upward=True) << HALF_BITS | ends)
            keys = keys[keys & LOWER_HALF_MASK < self.length]
            seeds.push(_pack_tuples(keys, keys & LOWER_HALF_MASK, 0))

        sorted_starts = DiskArray(self.space, np.uint32)
        ranks_by_position = ExternalPriorityQueue(self.space)
        alphabet_size, prev_start = 0, self.length
        for starts in filter(
            len,
            (
                self._valleys_among(positions)
                for positions, _ in self._induce(seeds, cap=0)
            ),
        ):
            lengths = (
                lms_positions[
                    lms_positions.searchsorted(starts.astype(lms_positions.dtype)) + 1
                ]
                - starts
                + 1
            )
            lcp = _extend_common_prefixes(
                self.codes,
                starts,
                np.append(prev_start, starts[:-1]),
                np.zeros_like(lengths),
                lengths,
            )
            ranks = alphabet_size + np.cumsum(lcp < lengths)
            alphabet_size = int(ranks[-1])
            prev_start = starts[-1]
            sorted_starts.append(starts)
            pairs = np.sort(starts << HALF_BITS | ranks)
            ranks_by_position.push(
                np.column_stack([pairs >> HALF_BITS, pairs & LOWER_HALF_MASK])
            )

        names = DiskArray(self.space, np.uint32)
        substring_ids = substring_ids.finish()
        for batch in batches:
            names.append(
                (
                    alphabet_size
                    - ranks_by_position.pop(int(substring_ids[batch].max()) + 1)[:, 1]
                )[substring_ids[batch]]
            )
        return sorted_starts.finish(), names.finish(), alphabet_size

    def _kinds_of_stretches(self, bounds: np.ndarray) -> np.ndarray:
        """Dictionary-encode the LMS substrings (both endpoints included), assigning ids in order of first appearance."""
        prefixes = TextBatch(
            self.codes[bounds[0] : bounds[-1]].view(np.uint8),
            (bounds - bounds[0]) * self.codes.itemsize,
        )
        prefix_ids = (
            prefixes.as_binary().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        return (
            pa.array(prefix_ids << HALF_BITS | self.codes[bounds[1:]])
            .dictionary_encode()
            .indices.to_numpy()
        )

    def _induce(self, seeds: ExternalPriorityQueue, cap: int) -> SuffixBatches:
        """Run both sweeps from a queue of LMS seeds, inducing suffixes from each seed back to the previous LMS suffix."""
        seeds.push(np.array([[1, self.length]]) << HALF_BITS)
        ascending = self._sweep(seeds, cap, upward=True)
        l_type = (
            _filter_columns(self.codes.take(positions) & 1 == 0, positions, lcp)
            for positions, lcp in ascending
        )
        queue = ExternalPriorityQueue(self.space)
        queue.adopt(self._turned(l_type, upward=False))
        return self._sweep(queue, cap, upward=False)

    def _sweep(
        self, queue: ExternalPriorityQueue, cap: int, upward: bool
    ) -> SuffixBatches:
        """Drain the queue in batches, inducing L-type predecessors if ``upward`` and S-type predecessors otherwise."""
        minima = _RangeMinima(self.space.zeros(self.top_code + 1, np.uint32), cap)
        timestamp, last_bucket = 0, -1
        while len(rows := queue.pop(self.space.chunk)):
            buckets, positions, lcp = self._with_early_predecessors(rows, cap, upward)
            # The first suffix in a bucket has an LCP of 0.
            lcp *= buckets == np.append(last_bucket, buckets[:-1])
            last_bucket = buckets[-1]

            sources, target_buckets = self._inducing(positions, upward)
            keys = np.sort(
                (target_buckets << HALF_BITS | sources)[target_buckets >= last_bucket]
            )
            sources = keys & LOWER_HALF_MASK
            induced_lcp = cap and np.minimum(
                minima.advance(lcp, timestamp, keys >> HALF_BITS, sources) + 1, cap
            )
            queue.push(
                _pack_tuples(keys + timestamp, positions.take(sources) - 1, induced_lcp)
            )
            timestamp += len(positions)
            yield positions, lcp

    def _with_early_predecessors(
        self, rows: np.ndarray, cap: int, upward: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the buckets, positions and LCP values of a batch, including suffixes it induces before its last bucket.

        Within a bucket, induced suffixes come after the queued ones and are ordered by their successors.
        """
        keys = [rows[:, 0]]
        positions = [rows[:, 1] >> HALF_BITS]
        successors = [np.arange(len(rows))]
        lcp = rows[:, 1] & LOWER_HALF_MASK
        last_bucket = rows[-1, 0] >> HALF_BITS
        offset = 0
        while len(keys[-1]) and keys[-1].min() >> HALF_BITS < last_bucket:
            sources, target_buckets = self._inducing(positions[-1], upward)
            sources, target_buckets = _filter_columns(
                target_buckets < last_bucket, sources, target_buckets
            )
            keys.append(target_buckets << HALF_BITS | LOWER_HALF_MASK)
            successors.append(offset + sources)
            offset += len(positions[-1])
            positions.append(positions[-1].take(sources) - 1)
        if sum(map(len, keys)) == len(rows):
            return keys[0] >> HALF_BITS, positions[0], lcp
        keys, positions, successors = map(np.concatenate, (keys, positions, successors))
        order = argsort_chains(keys, successors)
        positions = positions[order]
        lcp = lcp.take(order, mode="clip")
        induced = np.flatnonzero(order >= len(rows))
        lcp[induced] = _extend_common_prefixes(
            self.codes, positions[induced], positions[induced - 1], 0 * induced, cap
        )
        return keys[order] >> HALF_BITS, positions, lcp

    def _inducing(
        self, positions: np.ndarray, upward: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the suffixes that induce their predecessors, and those predecessors' buckets."""
        # Even buckets hold L-type suffixes in an ascending sweep and S-type suffixes in a descending sweep.
        target_buckets = self._buckets(positions - 1, upward)
        sources = np.flatnonzero((target_buckets & 1 == 0) & (positions > 0))
        return sources, target_buckets.take(sources)

    def _turned(
        self, suffixes: Iterable[tuple[np.ndarray, np.ndarray]], upward: bool
    ) -> np.ndarray:
        """Spill sorted suffixes as a reversed run for the opposite sweep, shifting LCP values to match the new order."""
        spill = DiskArray(self.space, np.int64)
        timestamp = LOWER_HALF_MASK
        pending = np.empty((0, 2), dtype=np.int64)
        for positions, lcp in suffixes:
            if len(positions):
                keys = self._buckets(positions, upward) << HALF_BITS | np.arange(
                    timestamp, timestamp - len(positions), -1
                )
                rows = _pack_tuples(keys, positions, np.append(lcp[1:], 0))
                spill.append(pending | [0, lcp[0]])
                spill.append(rows[:-1])
                timestamp = timestamp - len(positions)
                pending = rows[-1:]
        spill.append(pending)
        return spill.finish().reshape(-1, 2)[::-1]

    def _buckets(self, positions: np.ndarray, upward: bool) -> np.ndarray:
        codes = self.codes.take(positions).astype(np.int64)
        return codes if upward else self.top_code - codes

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions.compress(
            self.codes.take(positions) & 1 > self.codes.take(positions - 1) & 1
        )


class _RangeMinima:
    """Streaming range minimum queries over the LCP values of a sweep.

    The LCP of a source (inducing) suffix and the previous source for the same bucket is the minimum LCP of all adjacent
    suffixes between the two.
    """

    def __init__(self, last_source: np.ndarray, cap: int):
        self._last_source = last_source
        self._last_at_most = np.zeros(cap + 1, dtype=np.uint32)
        self._narrow = np.min_scalar_type(cap + 2)

    def advance(
        self, lcp: np.ndarray, timestamp: int, buckets: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Consume the next batch of LCP values and return the range minimum for each source, ordered by bucket."""
        values = np.zeros(len(lcp) + 1, dtype=self._narrow)
        values[:-1] = lcp
        minima = np.empty(len(sources), dtype=np.int64)
        if len(sources):
            minima[1:] = np.minimum.reduceat(values, sources + 1)[:-1]
            bucket_starts = np.flatnonzero(run_start_mask(buckets))
            prior_minima = self._last_at_most.searchsorted(
                self._last_source[buckets[bucket_starts]], "right"
            )
            minima[bucket_starts] = np.minimum(
                np.minimum.accumulate(values)[sources[bucket_starts]], prior_minima
            )
            self._last_source[buckets[bucket_starts - 1]] = sources[
                bucket_starts - 1
            ] + (timestamp + 1)
        np.maximum.at(
            self._last_at_most,
            lcp,
            np.arange(timestamp + 1, timestamp + 1 + len(lcp), dtype=np.uint32),
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return minima


def _resolve_lcp_bounds(
    symbols: np.ndarray, suffixes: SuffixBatches, cap: int
) -> SuffixBatches:
    """Extend LCP lower bounds to their exact values, up to ``cap``."""
    last_position = len(symbols)
    for positions, lower_bounds in suffixes:
        prev_positions = np.append(last_position, positions[:-1])
        last_position = positions[-1]
        yield positions, _extend_common_prefixes(
            symbols, positions, prev_positions, lower_bounds, cap
        )


def _extend_common_prefixes(
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lcp: np.ndarray,
    cap: np.ndarray | int,
) -> np.ndarray:
    """Compare suffix pairs starting from the lower bounds in ``lcp``, updating that array in place."""
    max_lcp = np.minimum(len(symbols) - np.maximum(left, right), cap)
    active = np.flatnonzero(lcp < max_lcp)
    while len(active):
        offsets = lcp.take(active)
        is_equal = symbols.take(left.take(active) + offsets) == symbols.take(
            right.take(active) + offsets
        )
        active, offsets = _filter_columns(is_equal, active, offsets + 1)
        lcp[active] = offsets
        active = active.compress(offsets < max_lcp.take(active))
    return lcp


def _pack_tuples(
    keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    rows = np.empty((len(keys), 2), dtype=np.int64)
    rows[:, 0], rows[:, 1] = keys, positions << HALF_BITS | lcp
    return rows


def _filter_columns(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column.take(indices) for column in columns]

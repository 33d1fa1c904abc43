"""NumPy representations of the bytes and words in a batch of texts, and rolling hashes over them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lockstep.llm.arrays import Spans, lengths_to_offsets, run_start_mask, concat_ranges

# Lookup tables for word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# Odd multipliers of maximal order modulo 2**64, for two independent polynomial hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95


class TextBatch(NamedTuple):
    """A batch of texts stored as concatenated UTF-8 bytes and their offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Extract byte ranges into a new batch with one text per range."""
        return TextBatch(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def without(self, spans: Spans) -> TextBatch:
        """Return a copy with the given byte ranges removed. The ranges must be sorted and disjoint."""
        edges = np.concatenate(
            [[0], np.column_stack([spans.starts, spans.ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_bytes = lengths_to_offsets(spans.ends - spans.starts)[
            np.searchsorted(spans.owners, np.arange(len(self.bounds)))
        ]
        return TextBatch(self.data[keep_mask], self.bounds - removed_bytes)

    def as_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.array(self.bounds, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def as_strings(self) -> pa.Array:
        return self.as_binary().view(pa.string())


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a text batch, each with its byte range and index in the batch's vocabulary."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: TextBatch, word_byte_mask: np.ndarray) -> WordBatch:
        in_word = word_byte_mask[texts.data]
        continues_word = np.zeros(len(in_word) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = (
            TextBatch(texts.data[in_word], lengths_to_offsets(ends - starts))
            .as_binary()
            .dictionary_encode()
        )
        return cls(
            starts,
            ends,
            np.searchsorted(starts, texts.bounds),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def in_bytes(self, spans: Spans) -> Spans:
        """Convert word ranges to byte ranges."""
        return Spans(self.starts[spans.starts], self.ends[spans.ends - 1], spans.owners)


def rolling_hashes(values: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Return the Rabin-Karp hash of every ``width`` consecutive values: their polynomial in ``base``, modulo 2**64.

    Each hash is the rescaled difference of two prefix sums, so the cost does not depend on the width.
    """
    num_windows = max(0, len(values) - width + 1)
    prefix_sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(pow(base, -1, 2**64), len(values)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * _powers(
        base, len(values)
    )[width - 1 :]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that any subset of the output bits can be used as a hash."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(OTHER_BASE)
    return mixed ^ (mixed >> 29)


def slices_by_size(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text column into slices of about ``target_bytes`` bytes, keeping each text intact."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def propagate_nulls(
    original: pa.Array | pa.ChunkedArray, rewritten: pa.Array
) -> pa.Array | pa.ChunkedArray:
    """Return ``rewritten`` with nulls wherever ``original`` is null."""
    return (
        pc.if_else(original.is_valid(), rewritten, None)
        if original.null_count
        else rewritten
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))

"""An FM-index over a sequence of integer symbols, with batched pattern search (Ferragina and Manzini, 2000)."""

import numpy as np

from lockstep.llm.arrays import lengths_to_offsets, argsort_chains

NO_SYMBOL = -1


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A symbol sequence stored as one bit vector per level (wavelet matrix layout), least significant bit first.

    Each level stably partitions zeros before ones, so the leaves are sorted. Traversing from a position to its leaf
    therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & 1 << bit != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def follow(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions along the paths of ``symbols``, by default the symbols stored there."""
        for bit, level in enumerate(self._levels):
            ones_before = level.rank(positions)
            is_set = level[positions] if symbols is None else symbols >> bit & 1
            positions = np.where(
                is_set, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform (BWT) and a sampled suffix array of a text of positive integer symbols."""

    def __init__(self, text: np.ndarray, sample_interval: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = argsort_chains(text, np.arange(1, len(text) + 1) % len(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_interval == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]
        self._rows = len(text)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching BWT row and the match count for each pattern, using backward search.

        Each pattern is a row of symbols that occur in the text, padded with ``NO_SYMBOL``.
        """
        ranges = np.repeat([[0], [self._rows]], len(patterns), axis=1)
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((ranges[0] < ranges[1]) & (symbols != NO_SYMBOL))
            ranges[:, active] = self._preceding.follow(
                ranges[:, active], symbols[active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each BWT row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.follow(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions

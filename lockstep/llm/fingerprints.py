"""Fingerprint texts with closed syncmers (Edgar, 2021) and align two fingerprints by position.

A k-mer is a closed syncmer if its smallest s-mer is its first or last. Selection depends only on the k-mer, so a shared
passage yields the same anchors at any position, and every window of ``2k - s - 1`` symbols contains at least one.

An *anchor* is a 64-bit integer with the k-mer hash in the upper 32 bits and its symbol position in the lower bits.

Half of a short text may have too few words to form a k-mer. Short texts therefore also get *character-level* anchors,
computed over non-whitespace characters, flagged, and appended after the regular anchors. Two texts are compared at
character level if both have such anchors, and by their regular anchors otherwise, so a short text can still match a
long one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.expressions import index_range, let, or_empty

# Regexes that match one symbol. WORD_PATTERN tokenizes Thai, Japanese and Chinese by character, as they have no spaces.
# It does the same for runs of more than 60 other characters, such as base64 or minified code.
_LETTER_PATTERN = r"[^\s\x{0E00}-\x{0E7F}\x{3000}-\x{9FFF}]"
WORD_PATTERN = (
    rf"(?<!{_LETTER_PATTERN}){_LETTER_PATTERN}{{1,60}}+(?!{_LETTER_PATTERN})|\S"
)
CHARACTER_PATTERN = r"(?s)."
# A text is short if it has at most this many characters, or if a quarter of its symbols might contain no anchor.
SHORT_TEXT_CHARS = 200

_SECOND_SIDE_FLAG = 2**31
_CHAR_LEVEL_FLAG = 2**30
_POSITION_MASK = _CHAR_LEVEL_FLAG - 1


@dataclass(frozen=True)
class SyncmerScheme:
    """Closed syncmer parameters: k-mer length ``k`` and s-mer length ``s``. Density is about ``2 / (k - s + 1)``."""

    k: int = 5
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and smaller than k")

    def anchors(self, text: Column | str) -> Column:
        """Return a text's anchors in position order, followed by any character-level anchors.

        A non-empty symbol sequence with no syncmer is hashed as a single anchor.
        """

        def hash_smers(symbols: Column) -> Column:
            starts = index_range(F.size(symbols) - self.s + 1)
            return F.transform(
                starts,
                lambda start: F.xxhash64(*_window_elements(symbols, start, self.s)),
            )

        def select_closed_syncmers(hashes: Column) -> Column:
            def is_closed(start: Column) -> Column:
                first, *inner, last = _window_elements(hashes, start, smers_per_kmer)
                return F.least(first, last) <= F.least(*inner, first, last)

            def make_anchor(start: Column) -> Column:
                return _pack_anchor(
                    F.hash(*_window_elements(hashes, start, smers_per_kmer)), start
                )

            return F.transform(
                F.filter(index_range(F.size(hashes) - smers_per_kmer + 1), is_closed),
                make_anchor,
            )

        def select_anchors(symbols: Column) -> Column:
            def apply_fallback(syncmers: Column) -> Column:
                needs_fallback = (F.size(syncmers) == 0) & (F.size(symbols) > 0)
                return F.when(
                    needs_fallback, F.array(_pack_anchor(F.hash(symbols), F.lit(0)))
                ).otherwise(syncmers)

            return let(let(hash_smers(symbols), select_closed_syncmers), apply_fallback)

        def select_with_char_anchors(symbols: Column) -> Column:
            is_short = (F.size(symbols) < 4 * (2 * self.k - self.s - 1)) | (
                F.length(non_null_text) <= SHORT_TEXT_CHARS
            )
            char_anchors = let(
                F.regexp_extract_all(non_null_text, F.lit(r"\S"), 0), select_anchors
            )
            flagged = F.transform(
                char_anchors, lambda anchor: anchor.bitwiseOR(_CHAR_LEVEL_FLAG)
            )
            extra_anchors = F.when(is_short & (F.size(symbols) > 0), flagged).otherwise(
                F.array().cast("array<bigint>")
            )
            return F.concat(select_anchors(symbols), extra_anchors)

        smers_per_kmer = self.k - self.s + 1
        non_null_text = or_empty(text)
        symbols = F.regexp_extract_all(non_null_text, F.lit(self.symbol), 0)
        return let(
            symbols,
            (
                select_anchors
                if self.symbol == CHARACTER_PATTERN
                else select_with_char_anchors
            ),
        )

    def shared_passages(self, left: Column, right: Column) -> Column:
        """Return runs of matching anchors that have a constant offset between the two texts.

        Each run has ``start`` and ``end`` in the left text and ``other_start`` in the right. Positions count symbols,
        or non-whitespace characters when ``spelled`` is true.
        """

        def group_into_runs(matches: Column) -> Column:
            def is_run_boundary(index: Column) -> Column:
                current = F.get(matches, index)
                previous = F.get(matches, index - 1)
                gap = current["position"] - previous["position"]
                return F.coalesce(
                    (gap > self.k) | (gap != current["other"] - previous["other"]),
                    F.lit(True),
                )

            def make_passage(first: Column, last: Column) -> Column:
                start = first["position"].alias("start")
                end = (last["position"] + self.k).alias("end")
                return F.struct(
                    start,
                    end,
                    first["other"].alias("other_start"),
                    first["spelled"].alias("spelled"),
                )

            run_starts = F.filter(matches, lambda _, index: is_run_boundary(index))
            return F.zip_with(
                run_starts,
                F.filter(matches, lambda _, index: is_run_boundary(index + 1)),
                make_passage,
            )

        return let(match_anchors(left, right), group_into_runs)


def fingerprint_documents(
    documents: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Add an ``anchors`` column computed from the full ``text``, replacing any existing column of that name.

    Null texts and texts without symbols have no anchors. Rows are processed independently with no shuffle, so ids and
    duplicate rows do not affect the result. A k-mer is still selected if its first or last s-mer ties with an inner one
    for the minimum. Empty input produces no rows.
    """
    return documents.withColumn("anchors", scheme.anchors("text"))


def fingerprint_to_hex(anchors: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal numbers."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' k-mer sets. Two empty fingerprints score 1."""

    def jaccard(sets: Column) -> Column:
        total_size = F.size(sets[0]) + F.size(sets[1])
        return let(
            F.size(F.array_intersect(sets[0], sets[1])),
            lambda overlap: F.try_divide(overlap, total_size - overlap),
        )

    def compare(*fingerprints: Column) -> Column:
        return let(
            F.array(
                *(
                    F.array_distinct(F.transform(anchors, _unpack_kmer))
                    for anchors in fingerprints
                )
            ),
            jaccard,
        )

    return F.coalesce(_compare_at_same_granularity(left, right, compare), F.lit(1.0))


def match_anchors(left: Column, right: Column) -> Column:
    """Return each shared k-mer's last ``position`` in ``left`` and first (``other``) in ``right``, sorted by position."""

    def find_adjacent_matches(merged: Column) -> Column:
        def pair_with_next(anchor: Column, index: Column) -> Column:
            next_anchor = F.get(merged, index + 1)
            is_match = F.shiftright(anchor.bitwiseXOR(next_anchor), 31) == 1
            return F.when(
                is_match,
                F.shiftleft(anchor.bitwiseAND(_POSITION_MASK), 32)
                + next_anchor.bitwiseAND(_POSITION_MASK),
            )

        return F.sort_array(
            F.filter(F.transform(merged, pair_with_next), lambda pair: pair.isNotNull())
        )

    def compare(left_anchors: Column, right_anchors: Column) -> Column:
        def unpack_pair(pair: Column) -> Column:
            positions = F.shiftright(pair, 32).alias("position"), pair.bitwiseAND(
                _POSITION_MASK
            ).alias("other")
            return F.struct(*positions, _is_char_level(left_anchors).alias("spelled"))

        combined = F.concat(
            left_anchors,
            F.transform(
                right_anchors, lambda anchor: anchor.bitwiseOR(_SECOND_SIDE_FLAG)
            ),
        )
        return F.transform(
            let(F.sort_array(combined), find_adjacent_matches), unpack_pair
        )

    return _compare_at_same_granularity(left, right, compare)


def _compare_at_same_granularity(
    left: Column, right: Column, compare: Callable[[Column, Column], Column]
) -> Column:
    """Compare character-level anchors if both fingerprints have them, and regular anchors otherwise."""

    def align_granularity(pair: Column) -> Column:
        def filter_by_flag(flag: Column) -> Column:
            def filter_anchors(anchors: Column) -> Column:
                filtered = F.filter(
                    anchors, lambda anchor: anchor.bitwiseAND(_CHAR_LEVEL_FLAG) == flag
                )
                return F.when(_is_char_level(anchors), filtered).otherwise(anchors)

            return F.transform(pair, filter_anchors)

        return let(
            F.when(
                _is_char_level(pair[0]) & _is_char_level(pair[1]), _CHAR_LEVEL_FLAG
            ).otherwise(0),
            filter_by_flag,
        )

    return let(
        let(F.array(left, right), align_granularity),
        lambda pair: compare(pair[0], pair[1]),
    )


def _is_char_level(anchors: Column) -> Column:
    return F.try_element_at(anchors, F.lit(-1)).bitwiseAND(_CHAR_LEVEL_FLAG) != 0


def _window_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [
        F.get(values, start + offset if offset else start) for offset in range(length)
    ]


def _pack_anchor(kmer: Column, position: Column) -> Column:
    return F.shiftleft(kmer.cast("long"), 32).bitwiseOR(position)


def _unpack_kmer(anchor: Column) -> Column:
    return F.shiftright(anchor, 32)

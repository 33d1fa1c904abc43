"""Regex-based detectors for structured personal data (PII), built from column expressions."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.llm.expressions import (
    index_range,
    let,
    cumulative_sum,
    extract_substrings,
)

WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"
MENTIONS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, entity: string>>"
)


@dataclass(frozen=True)
class EntityDetector:
    """Detector for one type of protected entity.

    ``pattern`` finds non-overlapping candidates from left to right. ``entity`` returns the normalised value of a match,
    or null to reject it. ``hint`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    hint: str
    entity: Callable[[Column], Column]

    def mentions(self, text: Column) -> Column:
        """Return the valid matches in order of position, with offsets in code points."""

        def locate_matches(matches: Column, gaps: Column) -> Column:
            def build_mention(end: Column, index: Column) -> Column:
                return F.struct(
                    F.lit(self.kind),
                    end - F.length(matches[index]),
                    end,
                    self.entity(matches[index]),
                )

            ends = cumulative_sum(
                F.transform(
                    matches,
                    lambda match, index: F.length(gaps[index]) + F.length(match),
                )
            )
            return F.filter(
                F.transform(ends, build_mention).cast(MENTIONS_SCHEMA),
                lambda mention: mention["entity"].isNotNull(),
            )

        matches_and_gaps = F.array(
            F.regexp_extract_all(text, F.lit(self.pattern), 0),
            F.split(text, self.pattern),
        )
        valid_mentions = let(
            matches_and_gaps, lambda pair: locate_matches(pair[0], pair[1])
        )
        return F.when(text.rlike(self.hint), valid_mentions).otherwise(
            F.array().cast(MENTIONS_SCHEMA)
        )


def extract_context_words(text: Column, mentions: Column, window_size: int) -> Column:
    """Return up to ``window_size`` words on each side of each of one detector's mentions, skipping bare punctuation."""

    def tokenize_segments(boundaries: Column) -> Column:
        indices = index_range(F.size(boundaries) - 1)
        spans = F.transform(
            indices,
            lambda index: F.struct(
                boundaries[index].alias("start"), boundaries[index + 1].alias("end")
            ),
        )
        word_pattern = F.lit(rf"[{WORD_CHARACTERS}]\S*+")
        return F.transform(
            extract_substrings(text, spans),
            lambda segment: F.regexp_extract_all(segment, word_pattern, 0),
        )

    def slice_contexts(words: Column, segment_ends: Column) -> Column:
        def slice_context(_: Column, index: Column) -> Column:
            start = segment_ends[2 * index]
            end = segment_ends[2 * index + 1]
            n_before = F.least(start, F.lit(window_size))
            return F.concat_ws(
                " ",
                F.slice(words, start - n_before + 1, n_before),
                F.slice(words, end + 1, window_size),
            )

        return F.transform(mentions, slice_context)

    def build_contexts(segments: Column) -> Column:
        segment_ends = cumulative_sum(
            F.transform(segments, lambda segment: F.size(segment))
        ).cast("array<int>")
        return let(
            F.flatten(segments),
            lambda words: let(segment_ends, lambda ends: slice_contexts(words, ends)),
        )

    mention_boundaries = F.flatten(
        F.transform(mentions, lambda mention: F.array(mention["start"], mention["end"]))
    )
    segments = let(
        F.array_append(
            F.array_prepend(mention_boundaries, 0), F.length(text).cast("long")
        ),
        tokenize_segments,
    )
    return F.when(F.size(mentions) > 0, let(segments, build_contexts)).otherwise(
        F.array().cast("array<string>")
    )


def whole_word_pattern(pattern: str) -> str:
    """Wrap ``pattern`` so that it matches only when not preceded or followed by a word character."""
    return f"(?<![{WORD_CHARACTERS}])(?:{pattern})(?![{WORD_CHARACTERS}])"


def make_topic_detector(terms: Sequence[str]) -> EntityDetector:
    """Build a case-insensitive detector for sensitive words or phrases, such as diagnoses."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, terms), key=len, reverse=True)))
        or "(?!)"
    )
    pattern = f"(?iu){whole_word_pattern(alternation)}"
    return EntityDetector("topic", pattern, pattern, F.lower)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _validate_ip_address(match: Column) -> Column:
    in_range = F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )
    return F.when(in_range, match)


def _normalize_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(match)
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(16, 19), F.when(checksum % 10 == 0, digits))


def _normalize_phone_number(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(8, 15), _extract_digits(match)
    )


# The possessive quantifiers and lookbehinds do not change what these patterns match. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
DEFAULT_DETECTORS = (
    EntityDetector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.lower,
    ),
    EntityDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "[0-9]",
        _validate_ip_address,
    ),
    EntityDetector("card", "[0-9](?:[ -]?[0-9])++", "[0-9]", _normalize_card_number),
    EntityDetector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", _normalize_phone_number
    ),
)

"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import Rows


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_repeated_words(rows: Rows, ngram_size: int) -> list[list[bool]]:
    docs = [split(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    masks = [[False] * len(words) for words in docs]
    for mask, ngrams in zip(masks, ngrams_by_doc):
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + ngram_size] = [True] * ngram_size
    return masks


def find_repeated_bytes(rows: Rows, length: int) -> list[list[bool]]:
    seen, masks = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        masks[row] = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                masks[row][i : i + length] = [True] * length
            seen.add(data[i : i + length])
    return [masks[row] for row in rows]


def contamination(
    rows: Rows, benchmark_items: Rows, ngram_size: int
) -> list[tuple[list[bool], list[int]]]:
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, tokens in (
        (item_id, tokenize(text)) for item_id, text in benchmark_items
    ):
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            item_ids_by_ngram.setdefault(tokens[i : i + ngram_size], set()).add(item_id)
    results = []
    for tokens in (tokenize(text) for _, text in rows):
        mask, matched_ids = [False] * len(tokens), set()
        for size in set(map(len, item_ids_by_ngram)):
            for i in range(len(tokens) - size + 1):
                if tokens[i : i + size] in item_ids_by_ngram:
                    mask[i : i + size] = [True] * size
                    matched_ids |= item_ids_by_ngram[tokens[i : i + size]]
        results.append((mask, sorted(matched_ids - {None})))
    return results


def linked(rows: Rows, shingle_size: int, threshold: Fraction) -> list[tuple]:
    """Return each row's ID, shingle count, connected component and degree in the Jaccard similarity graph."""
    docs = [[word.lower() for word in split(text)] for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in docs
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    member_ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return [
        (rows[i][0], len(shingles[i]), min(member_ids[i], default=None), degrees[i])
        for i in range(len(rows))
    ]


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return 16 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(float, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space_per_bin: list[int] = []
    for length in sorted(lengths, reverse=True):
        if best_fit := min(
            (space for space in free_space_per_bin if space >= length), default=0
        ):
            free_space_per_bin.remove(best_fit)
        free_space_per_bin.append((best_fit or capacity) - length)
    return len(free_space_per_bin)

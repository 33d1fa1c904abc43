"""Small test corpora. All text, including any PII and toxic language, is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = ["ka", "lo", "mi", "né", "tü", "Ra", "so", "pe", "文", "🙂", "zu", "bi"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"x{rng.randrange(10**6)}"
    return edited


def make_edge_case_documents(seed: int = 0) -> Rows:
    """Generate exact and near duplicates and shared passages, plus null, empty, long, periodic and duplicate rows."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    originals = [words(rng, rng.randint(1, 250)) for _ in range(25)]
    texts = [" ".join(text) for text in originals]
    for text in rng.choices(originals, k=25):
        texts.append(
            " ".join(apply_random_edits(rng, text, min(len(text), rng.randint(0, 4))))
        )
    texts += [
        " ".join([*words(rng, 30), *passage[rng.randrange(20) :], *words(rng, 9)])
        for _ in range(8)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "one",
        "ONE",
        "two words",
        "\ufeff\x00",
        "a" * 3000,
        "ab " * 900,
    ]
    texts += [
        "\r\n\x0b".join(passage),
        "\u00a0".join(passage),
        " ".join(passage * 2),
        " ".join(words(rng, 30_000)),
    ]
    rng.shuffle(texts)
    rows: Rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_text = " ".join(words(rng, 50))
    null_id_text = " ".join(words(rng, 50))
    return [
        *rows,
        (1000, duplicate_text),
        (1000, duplicate_text),
        (None, null_id_text),
        (2**62, null_id_text),
        (None, None),
        (1000, "other"),
    ]


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual, expected = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    assert (
        [row[:300] for row in actual - expected][:3],
        [row[:300] for row in expected - actual][:3],
    ) == ([], [])


def find_true_ranges(mask: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open index range of each run of consecutive true values."""
    boundaries = [
        i
        for i, (previous, current) in enumerate(zip([False, *mask], [*mask, False]))
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def spans_to_tuples(spans: Iterable) -> list[tuple[int, int]]:
    return [(span.start, span.end) for span in spans]

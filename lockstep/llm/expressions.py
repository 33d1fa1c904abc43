"""Column expressions for strings and arrays that run in linear or near-linear time in the size of a row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# UTF-32 byte order mark. The decoder strips a leading BOM, so prepend one to preserve slices that start with U+FEFF.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
_MAX_COPIES_PER_ARRAY = 10_000


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Referenced in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive running sum of an array."""
    return _prefix_scan(
        numbers.cast("array<bigint>"),
        lambda current, previous: current + F.coalesce(previous, F.lit(0)),
    )


def cumulative_max(numbers: Column) -> Column:
    """Return the inclusive running maximum of an array."""
    return _prefix_scan(numbers.cast("array<bigint>"), F.greatest)


def covered(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def extract_substrings(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each span of code point offsets.

    Slices a fixed-width encoding, because ``substring`` rescans a UTF-8 string from the start for every span.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        start = (4 * span["start"] + 1).cast("int")
        length = (4 * (span["end"] - span["start"])).cast("int")
        return F.decode(
            F.concat(F.lit(_BYTE_ORDER_MARK), F.substring(utf32, start, length)),
            "UTF-32",
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Explodes in two stages to avoid large arrays."""
    remaining = F.col(count_col)
    chunks = df.withColumn(
        count_col,
        F.explode(F.sequence(remaining, F.lit(1), F.lit(-_MAX_COPIES_PER_ARRAY))),
    )
    return chunks.withColumn(
        count_col,
        F.explode(
            F.sequence(F.lit(1), F.least(remaining, F.lit(_MAX_COPIES_PER_ARRAY)))
        ),
    ).drop(count_col)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive scan with doubling offsets (Hillis-Steele), since each append would copy the whole array."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc, lambda value, index: combine(value, F.get(acc, index - offset))
        )

    def scan(values: Column) -> Column:
        offsets = F.filter(
            F.lit([2**power for power in range(31)]),
            lambda offset: offset < F.size(values),
        )
        return F.aggregate(offsets, values, scan_step)

    return let(numbers, scan)

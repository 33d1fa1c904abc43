"""Detect and remove benchmark passages from training texts by searching an FM-index of each shard."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import (
    SPANS_SCHEMA,
    Spans,
    as_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from lockstep.llm.fm_index import NO_SYMBOL, FmIndex
from lockstep.llm.memory import iter_then_release_memory
from lockstep.llm.texts import (
    ALPHANUMERIC_MASK,
    TextBatch,
    WordBatch,
    slices_by_size,
    propagate_nulls,
)
from lockstep.sources.folders import checkpoint_to_shared_dir

SHARD_BYTES = 2 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20
END_OF_DOCUMENT, FIRST_WORD = 1, 2


class _BenchmarkNgrams(NamedTuple):
    """A benchmark block's distinct n-grams, as rows of ``vocabulary`` indices, and the items that contain each one."""

    vocabulary: pa.Array
    windows: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of a ``window``-word n-gram from a benchmark item, or of the whole item if it is shorter.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII letters.
    Documents are not shuffled: each task indexes its own partition. The benchmark (columns ``item_id`` and ``text``) is
    sent to the tasks in blocks of about ``benchmark_block_bytes``, and each block requires one pass over the documents.

    Returns the input rows with a ``contamination`` struct, replacing any existing column of that name. Its fields are
    ``n_words``, ``spans`` (maximal intervals of matched words), ``item_ids`` (distinct and sorted) and ``clean_text``
    (the text with those spans removed).

    Null or empty texts have no words and pass through unchanged as ``clean_text``. Long texts are not truncated. Rows
    are processed independently, so ids and duplicate rows do not affect the result. Items without words match nothing,
    items with a null id are removed from the text but omitted from ``item_ids``, and duplicate items count once. An
    empty benchmark produces no matches, and empty input produces no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / benchmark_block_bytes)
    item_ids_type = f"array<{items.schema['item_id'].dataType.simpleString()}>"
    spans = F.array().cast(SPANS_SCHEMA)
    item_ids = F.array().cast(item_ids_type)
    for block in range(num_blocks):
        in_block = (F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block) & (
            F.col("text") != ""
        )
        search_udf = _make_search_udf(
            _build_ngram_index(items.filter(in_block).toArrow(), window),
            shard_bytes,
            item_ids_type,
        )
        documents = checkpoint_to_shared_dir(documents) if block else documents
        result = F.struct(
            search_udf(F.col("text").cast("string"), spans).alias("now"),
            item_ids.alias("before"),
        )
        documents = documents.withColumn("contamination", result).withColumn(
            "contamination", _merge_contamination_results()
        )
        spans = F.col("contamination.spans")
        item_ids = F.col("contamination.item_ids")
    return documents


def _merge_contamination_results() -> Column:
    current = F.col("contamination.now")
    item_ids = F.sort_array(
        F.array_union(F.array_compact(current["item_ids"]), "contamination.before")
    )
    return current.withField("item_ids", item_ids)


def _build_ngram_index(items: pa.Table, ngram_size: int) -> _BenchmarkNgrams:
    words = WordBatch.of(TextBatch.of(items["text"]).lower(), ALPHANUMERIC_MASK)
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    item_indices = offsets_to_parent_indices(lengths_to_offsets(ngram_counts))
    positions = concat_ranges(words.bounds[:-1], ngram_counts)[:, None] + np.arange(
        ngram_size
    )
    ngrams = np.where(
        positions < words.bounds[item_indices + 1, None],
        words.codes.take(positions, mode="clip"),
        NO_SYMBOL,
    )
    distinct, inverse, counts = np.unique(
        ngrams, axis=0, return_inverse=True, return_counts=True
    )
    item_ids = items["item_id"].combine_chunks()
    return _BenchmarkNgrams(
        words.vocabulary,
        distinct,
        item_indices[np.argsort(inverse)],
        lengths_to_offsets(counts),
        item_ids,
    )


def _make_search_udf(ngrams: _BenchmarkNgrams, shard_bytes: int, item_ids_type: str):
    @F.arrow_udf(
        f"n_words bigint, spans {SPANS_SCHEMA}, item_ids {item_ids_type}, clean_text string"
    )
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in iter_then_release_memory(batches):
            for shard in slices_by_size(texts, shard_bytes):
                yield _search_shard(texts[shard], spans[shard], ngrams)

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark build every index twice.
    return search.asNondeterministic()


def _search_shard(
    column: pa.Array, previous_spans: pa.Array, ngrams: _BenchmarkNgrams
) -> pa.StructArray:
    texts = TextBatch.of(column)
    words = WordBatch.of(texts.lower(), ALPHANUMERIC_MASK)
    matches, ngram_indices = _find_ngram_matches(words, ngrams)
    spans = Spans(
        *map(
            np.concatenate,
            zip(matches, Spans.from_lists(previous_spans, words.bounds), strict=True),
        )
    ).merged()

    doc_indices, ngram_indices = np.divmod(
        np.unique(matches.owners << 32 | ngram_indices), 2**32
    )
    item_counts = np.diff(ngrams.item_bounds)[ngram_indices]
    item_indices = ngrams.items[
        concat_ranges(ngrams.item_bounds[ngram_indices], item_counts)
    ]
    doc_indices, item_indices = np.divmod(
        np.unique(np.repeat(doc_indices, item_counts) << 32 | item_indices), 2**32
    )
    fields = {
        "n_words": np.diff(words.bounds),
        "spans": spans.as_lists(words.bounds),
        "item_ids": as_lists(
            ngrams.item_ids.take(item_indices),
            np.searchsorted(doc_indices, np.arange(len(column) + 1)),
        ),
        "clean_text": propagate_nulls(
            column, texts.without(words.in_bytes(spans)).as_strings()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_ngram_matches(
    words: WordBatch, ngrams: _BenchmarkNgrams
) -> tuple[Spans, np.ndarray]:
    """Return the word span and n-gram index of every benchmark n-gram occurrence in ``words``."""
    index = FmIndex(
        np.insert(words.codes + FIRST_WORD, words.bounds[1:], END_OF_DOCUMENT)
    )
    shard_codes = (
        pc.index_in(ngrams.vocabulary, words.vocabulary)
        .fill_null(-FIRST_WORD)
        .to_numpy()
    )
    symbols = np.append(shard_codes + FIRST_WORD, NO_SYMBOL)[ngrams.windows]
    in_vocabulary = np.flatnonzero(symbols.all(axis=1))
    first_rows, counts = index.search(symbols[in_vocabulary])
    positions = index.locate(concat_ranges(first_rows, counts))
    ngram_indices = np.repeat(in_vocabulary, counts)
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - doc_indices
    return (
        Spans(
            starts,
            starts + (symbols != NO_SYMBOL).sum(axis=1)[ngram_indices],
            doc_indices,
        ),
        ngram_indices,
    )

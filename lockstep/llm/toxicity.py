"""Score document toxicity with an ordinal regression on word and stem features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    from_lists,
    offsets_to_parent_indices,
    concat_ranges,
)
from lockstep.llm.memory import iter_then_release_memory
from lockstep.llm.ordinal import SparseRows, fit_ordinal, sigmoid
from lockstep.llm.texts import ALPHANUMERIC_MASK, TextBatch, WordBatch, slices_by_size
from lockstep.sources.folders import CheckpointManager
from lockstep.sources.small import broadcast_if_small

# Byte lengths of the word prefixes used as stems, so that inflections and compounds of a root share features.
STEM_BYTES = np.array([4, 5, 6, 7])
SLICE_BYTES = 2**20
# A term is considered abusive if at least this fraction of the examples containing it are toxic.
ABUSIVE_SHARE_THRESHOLD = 0.9
# Passages overlap by 50%, so any 100 consecutive words fall within a single passage.
PASSAGE_WORDS = 200
# Chi-squared critical value for p = 0.05 with one degree of freedom.
CHI_SQUARED_THRESHOLD = 3.84


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with one weight per hashed term, shared by all grades, and thresholds between adjacent grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def assess(self, documents: DataFrame, cutoff: float = 0.25) -> DataFrame:
        """Add a ``toxicity`` struct column, replacing any existing column of that name.

        Its fields are ``severity`` (expected grade), ``grade`` (median grade), ``p_toxic`` (probability of a grade
        above 0) and ``toxic`` (whether ``p_toxic`` exceeds ``cutoff``). The default cutoff treats a false negative as
        three times as costly as a false positive.

        A document's score is the maximum over its full text and its overlapping passages, so clean text cannot dilute
        an abusive passage. Rows are scored independently, so ids and duplicate rows have no effect. Null or empty text
        gets grade 0 with probability 1. Empty input returns an empty DataFrame.
        """

        @F.arrow_udf("severity double, grade int, p_toxic double, toxic boolean")
        def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_then_release_memory(batches):
                for row_slice in slices_by_size(texts, SLICE_BYTES):
                    yield self._assess(texts[row_slice], cutoff)

        # Mark the UDF nondeterministic so that a filter on the result does not make Spark evaluate it twice.
        return documents.withColumn(
            "toxicity", toxicity_udf.asNondeterministic()(F.col("text").cast("string"))
        )

    def _assess(self, texts: pa.Array, cutoff: float) -> pa.StructArray:
        words = _words(texts)
        n_words, (starts, lengths, first_span_indices) = np.diff(
            words.bounds
        ), _split_passages(words.bounds)
        _, counts = _count_terms(words, starts, lengths, self.terms)
        scores = np.maximum.reduceat(
            _log_term_frequencies(counts, lengths).times(self.weights),
            first_span_indices,
        )
        p_at_least = (
            sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))
            * (n_words > 0)[:, None]
        )
        grade_steps = np.diff(self.grades, prepend=0)
        p_toxic = p_at_least[:, self.grades > 0].max(axis=1, initial=0)
        fields = [
            p_at_least @ grade_steps,
            ((p_at_least > 0.5) @ grade_steps).astype(np.int32),
            p_toxic,
            p_toxic > cutoff,
        ]
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "p_toxic", "toxic"]
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    *,
    split_flags: bool = True,
    most_examples: int = 20_000,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Train a model on ``labels``, which map ``doc_id`` values to an integer ``grade`` from 0 (clean) upwards.

    If the grades are binary (0 and 1) and ``split_flags`` is set, toxic examples with an above-median density of
    abusive terms are relabelled as grade 2, so the model can distinguish mild from severe toxicity.

    Training uses a hash-based sample of at most ``most_examples`` labelled ids to bound memory use. The vocabulary is
    not capped: it includes every term that occurs in at least two toxic examples and is significantly associated with
    toxicity.

    Null texts and labels with a null id or a null or negative grade are ignored. An id with multiple grades gets the
    highest, and only one text is used per id. Identical texts are deduplicated. With no examples the model predicts
    clean for everything, and with a single distinct grade it predicts that grade.
    """
    valid_labels = (
        labels.select("doc_id", F.col(grade).try_cast("int").alias("grade"))
        .dropna()
        .filter("grade >= 0")
    )
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).dropna()
    labelled_df = texts.join(
        broadcast_if_small(shuffled_labels.limit(most_examples)), "doc_id"
    )
    with CheckpointManager() as checkpoints:
        examples = checkpoints.write(_build_examples(labelled_df))
        terms, associations, toxic_shares = _select_toxic_terms(examples)
        grades, counts, n_words = _collect_training_data(examples, terms)
    if split_flags and set(grades) == {0, 1}:
        density = counts.times(
            1.0 * (toxic_shares >= ABUSIVE_SHARE_THRESHOLD)
        ) / np.maximum(n_words, 1)
        grades = grades * (1 + (density > np.median(density[grades == 1])))
    levels, ranks = np.unique(grades, return_inverse=True)
    # Scale features by association strength, so that informative terms are regularised less than noisy ones.
    matrix = _log_term_frequencies(counts, n_words)
    scales = associations / associations.max(initial=1)
    weights, thresholds = fit_ordinal(
        matrix._replace(values=matrix.values * scales[matrix.columns]), ranks, penalty
    )
    return ToxicityModel(
        terms,
        weights * scales,
        thresholds,
        levels if len(levels) else np.zeros(1, dtype=int),
    )


def _build_examples(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate by id and then by text, and return each example's grade, terms and term counts."""

    @F.arrow_udf("terms array<bigint>, counts array<int>, n_words bigint")
    def bag_of_words_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_then_release_memory(batches):
            for row_slice in slices_by_size(texts, SLICE_BYTES):
                words = _words(texts[row_slice])
                n_words = np.diff(words.bounds)
                terms, counts = _count_terms(words, words.bounds[:-1], n_words)
                offsets = np.searchsorted(counts.rows, np.arange(len(n_words) + 1))
                fields = [
                    as_lists(terms[counts.columns], offsets),
                    as_lists(counts.values, offsets),
                    n_words,
                ]
                yield pa.StructArray.from_arrays(fields, ["terms", "counts", "n_words"])

    hashed_df = labelled_df.withColumn("version", F.xxhash64("text"))
    deduped_by_id = hashed_df.groupBy("doc_id", "grade").agg(
        F.min(F.struct("version", "text")).alias("first")
    )
    deduped_by_text = deduped_by_id.groupBy("first.version", "first.text").agg(
        F.max("grade").alias("grade")
    )
    return deduped_by_text.select(
        "version", "grade", bag_of_words_udf("text").alias("bag")
    ).select("version", "grade", "bag.*")


def _select_toxic_terms(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms a chi-squared test associates with toxicity, their association scores and their toxic shares."""
    is_toxic = F.col("grade") > 0
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if(is_toxic)).first()
    term_stats = examples.select(F.explode("terms").alias("term"), "grade").groupBy(
        "term"
    )
    term_stats = term_stats.agg(
        F.count("*").alias("uses"), F.count_if(is_toxic).alias("toxic")
    )
    association = (
        F.col("toxic") - F.col("uses") * n_toxic / max(n_examples, 1)
    ) / F.sqrt("uses")
    base_rate = n_toxic / max(n_examples, 1)
    variance = base_rate * (1 - base_rate) * (1 - F.col("uses") / max(n_examples, 1))
    significant_terms = term_stats.filter(
        (F.col("toxic") > 1)
        & (association > 0)
        & (association * association >= CHI_SQUARED_THRESHOLD * variance)
    )
    table = (
        significant_terms.select("term", association, F.col("toxic") / F.col("uses"))
        .toArrow()
        .sort_by("term")
    )
    return tuple(column.to_numpy() for column in table)


def _collect_training_data(
    examples: DataFrame, terms: np.ndarray
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect each example's grade, counts of the given terms and word count to the driver."""

    def filter_to_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_then_release_memory(batches):
            columns, is_known = _places(*from_lists(batch["terms"]), terms)
            counts = as_lists(
                from_lists(batch["counts"])[0][is_known], columns.offsets.to_numpy()
            )
            passthrough = batch.select(["version", "grade", "n_words"])
            yield passthrough.append_column("columns", columns).append_column(
                "counts", counts
            )

    schema = "version bigint, grade int, n_words bigint, columns array<int>, counts array<int>"
    table = (
        examples.mapInArrow(filter_to_vocabulary, schema).toArrow().sort_by("version")
    )
    columns, offsets = from_lists(table["columns"])
    counts = SparseRows(
        offsets_to_parent_indices(offsets),
        columns,
        from_lists(table["counts"])[0],
        (len(table), len(terms)),
    )
    return table["grade"].to_numpy(), counts, table["n_words"].to_numpy()


def _words(texts: pa.Array) -> WordBatch:
    return WordBatch.of(TextBatch.of(texts).lower(), ALPHANUMERIC_MASK)


def _split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return span starts and lengths in words (each full text, then its passages) and each text's first span index."""
    n_words = np.diff(offsets)
    stride = PASSAGE_WORDS // 2
    span_offsets = lengths_to_offsets(
        np.where(n_words > PASSAGE_WORDS, -(-n_words // stride), 1)
    )
    text_indices = offsets_to_parent_indices(span_offsets)
    span_numbers = np.arange(len(text_indices)) - span_offsets[text_indices]
    text_lengths = n_words[text_indices]
    lengths = np.where(span_numbers == 0, text_lengths, PASSAGE_WORDS)
    return (
        offsets[text_indices]
        + np.clip((span_numbers - 1) * stride, 0, text_lengths - lengths),
        lengths,
        span_offsets[:-1],
    )


def _count_terms(
    words: WordBatch,
    starts: np.ndarray,
    lengths: np.ndarray,
    terms: np.ndarray | None = None,
) -> tuple[np.ndarray, SparseRows]:
    """Return the vocabulary (``terms``, or all observed terms if None) and the term counts of each word span."""
    observed_terms, offsets = _words_and_stems(words)
    terms = np.unique(observed_terms) if terms is None else terms
    columns, word_offsets = from_lists(
        _places(observed_terms, offsets, terms)[0].take(words.codes)
    )
    span_sizes = word_offsets[starts + lengths] - word_offsets[starts]
    packed_keys = (
        np.int64(offsets_to_parent_indices(lengths_to_offsets(span_sizes))) << 32
        | columns[concat_ranges(word_offsets[starts], span_sizes)]
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    return terms, SparseRows(
        *np.divmod(unique_keys, 2**32),
        counts.astype(np.int32),
        (len(starts), len(terms)),
    )


def _words_and_stems(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's terms as values and offsets: its hash, plus each stem that fits, as an integer."""
    data, offsets = TextBatch.of(words.vocabulary)
    prefix_bytes = data.take(offsets[:-1, None] + np.arange(8), mode="clip").view("<i8")
    terms = np.column_stack(
        [words.vocabulary_hashes().view(np.int64), prefix_bytes & (256**STEM_BYTES - 1)]
    )
    is_valid = np.diff(offsets)[:, None] >= np.append(0, STEM_BYTES)
    return terms[is_valid], lengths_to_offsets(is_valid.sum(axis=1))


def _log_term_frequencies(counts: SparseRows, n_words: np.ndarray) -> SparseRows:
    """Return log1p of the term frequency per 200 words, adding 100 words to each length to smooth short texts."""
    return counts._replace(
        values=np.log1p(200 * counts.values / (100 + n_words[counts.rows]))
    )


def _places(
    observed_terms: np.ndarray, offsets: np.ndarray, terms: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Map term lists to indices in ``terms``, dropping out-of-vocabulary terms. Also return the in-vocabulary mask."""
    indices = pc.index_in(observed_terms, pa.array(terms)).fill_null(-1).to_numpy()
    is_known = indices >= 0
    return as_lists(indices[is_known], lengths_to_offsets(is_known)[offsets]), is_known

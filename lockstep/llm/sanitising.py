"""Redact PII and the correlated terms that could re-identify it (Sanchez and Batet, 2016).

An entity ``c`` has information content ``-log P(c)``, and its pointwise mutual information (PMI) with a term ``t`` is
``log P(c | t) / P(c)``. The term's *disclosure risk* is PMI divided by information content: 0 for a term independent
of the entity, and 1 for one that only occurs with it, such as a rare name next to its address. All probabilities are
document frequencies relative to the corpus size.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.expressions import (
    let,
    or_empty,
    cumulative_max,
    cumulative_sum,
    extract_substrings,
)
from lockstep.llm.personal_data import (
    DEFAULT_DETECTORS,
    WORD_CHARACTERS,
    EntityDetector,
    extract_context_words,
    whole_word_pattern,
)
from lockstep.sources.folders import CheckpointManager, checkpoint_to_shared_dir

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)
REDACTION_MARKER = "[REDACTED]"
# Language-independent word shape patterns, most specific first.
WORD_SHAPES = {
    "[YEAR]": "(?:19|20)[0-9]{2}",
    "[NUMBER]": r"\p{N}++",
    "[CODE]": rf"[\p{{L}}\p{{M}}]*+\p{{N}}[{WORD_CHARACTERS}]*+",
    "[NAME]": r"\p{Lu}[\p{L}\p{M}]*+",
}


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for entity detection and term redaction.

    A term co-occurs with an entity if both appear in the same document, at any distance, and is risky if its
    disclosure risk is at least ``threshold``. Any word that appears only once in the corpus would pass that test, so
    the pair must also co-occur in ``support`` distinct texts, or appear within ``reach`` words of each other in one.

    ``categories`` maps a generic label to the lowercase words it can replace, most specific category first.
    ``shapes`` maps a label to a pattern matched against each whole word in its original case, like ``WORD_SHAPES``.
    """

    detectors: Sequence[EntityDetector] = DEFAULT_DETECTORS
    threshold: float = 0.9
    reach: int = 5
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)
    shapes: Mapping[str, str] = field(default_factory=dict)
    support: int = 2

    def may_apply(self, text: Column) -> Column:
        hints = dict.fromkeys(detector.hint for detector in self.detectors)
        return reduce(operator.or_, map(text.rlike, hints))

    def mentions(self, text: Column) -> Column:
        return F.concat(*(detector.mentions(text) for detector in self.detectors))

    def entities(self, text: Column) -> Column:
        """Return each mention's ``entity`` key and its ``context``, the words within ``reach`` of it."""

        def build_entity(mention: Column, context: Column) -> Column:
            entity_key = F.concat_ws(":", mention["kind"], mention["entity"])
            return F.struct(entity_key.alias("entity"), context.alias("context"))

        def add_context(mentions: Column) -> Column:
            return F.zip_with(
                mentions,
                extract_context_words(text, mentions, self.reach),
                build_entity,
            )

        return F.concat(
            *(let(detector.mentions(text), add_context) for detector in self.detectors)
        )

    def terms(self, text: Column) -> Column:
        """Return the distinct lowercase words of a text, plus their categories and shapes."""
        words = F.array_remove(
            F.array_distinct(F.split(F.lower(text), f"[^{WORD_CHARACTERS}]+")), ""
        )
        if self.categories:
            words = let(
                words, lambda tokens: F.array_union(tokens, self.categories_of(tokens))
            )
        return F.array_union(words, self.shapes_in(text)) if self.shapes else words

    def categories_of(self, words: Column) -> Column:
        return _matching_names(
            {
                name: F.arrays_overlap(words, F.lit(list(members)))
                for name, members in self.categories.items()
            }
        )

    def shapes_in(self, text: Column) -> Column:
        return _matching_names(
            {
                name: text.rlike(whole_word_pattern(pattern))
                for name, pattern in self.shapes.items()
            }
        )


def sanitise(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Replace each protected entity with its kind, and generalise or redact the terms that disclose it.

    A risky term is replaced throughout each document in which it co-occurs with its entity, so documents without
    protected entities are never modified. The replacement is the term's first category, or else its first shape, that
    is not itself risky in that document. The fallback is ``REDACTION_MARKER``.

    Returns the input rows with a ``pii`` struct, overwriting any column of that name. It contains ``spans`` (kind,
    code point offsets and replacement; ordered by detector and then start, with risky terms last under kind ``term``)
    and ``clean_text``. Overlapping spans share the replacement of the earliest one, with ties going to the longest.
    A word fully contained in an entity gets no span of its own.

    Null or empty texts have no spans and are returned unchanged as ``clean_text``. Long texts are not truncated. IDs
    are ignored, and duplicate rows count as separate documents. Empty input produces no rows.
    """
    text = or_empty(F.col("row.text").cast("string"))
    rows = documents.select(F.struct("*").alias("row"))
    with CheckpointManager() as checkpoints:
        replacement_maps = checkpoint_to_shared_dir(
            _build_replacement_maps(
                _find_risky_terms(rows.select(text.alias("text")), policy, checkpoints),
                policy,
            )
        )

    def build_finding(mention: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return F.struct(mention["kind"], mention["start"], mention["end"], label)

    def build_result(spans: Column, clean_text: Column) -> Column:
        return F.struct(spans.alias("spans"), clean_text.alias("clean_text"))

    entity_spans = F.transform(policy.mentions(text), build_finding).cast(
        FINDINGS_SCHEMA
    )
    term_spans = _find_risky_term_spans(text, F.col("risky"), policy)
    combined_spans = let(
        entity_spans,
        lambda findings: F.concat(
            findings, _exclude_entity_spans(term_spans, findings)
        ),
    )
    spans = F.when(F.col("risky").isNull(), entity_spans).otherwise(combined_spans)
    candidates = rows.filter(policy.may_apply(text)).join(
        replacement_maps, _text_digest(text) == F.col("digest"), "left"
    )
    redacted = candidates.select(
        "row",
        let(
            spans,
            lambda findings: build_result(
                findings, _apply_replacements(text, findings)
            ),
        ).alias("pii"),
    )
    # Most documents match no detector hint, so they bypass the join and are never shuffled.
    unchanged_result = build_result(
        F.array().cast(FINDINGS_SCHEMA), F.col("row.text").cast("string")
    )
    all_rows = redacted.union(
        rows.filter(~policy.may_apply(text)).select("row", unchanged_result)
    )
    return all_rows.select(
        F.col("row").withField("pii", F.col("pii")).alias("row")
    ).select("row.*")


def _matching_names(conditions: Mapping[str, Column]) -> Column:
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names).cast("array<string>"), "")


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 224))


def _find_risky_terms(
    texts: DataFrame, policy: PrivacyPolicy, checkpoints: CheckpointManager
) -> DataFrame:
    """Return every ``term`` that is risky for an entity in the same text, keyed by the text's ``digest``."""
    entity_texts = checkpoints.write(_extract_entities_and_terms(texts, policy))
    mentions = checkpoints.write(
        _with_document_set_hash(
            entity_texts.select("digest", "copies", F.inline("entities")), checkpoints
        )
    )
    corpus_terms = texts.select(F.explode(policy.terms(F.col("text"))).alias("term"))
    # Spark can split a skewed term or entity in a join only if neither side comes directly from an aggregate.
    term_counts = checkpoints.write(
        corpus_terms.groupBy("term").agg(F.count("*").alias("with_term"))
    )
    information_content = -F.log(F.col("with_entity") / max(1, texts.count()))

    def meets_risk_threshold(cooccurrence_count: Column) -> Column:
        return (
            1
            + F.try_divide(
                F.log(cooccurrence_count / F.col("with_term")), information_content
            )
            >= policy.threshold
        )

    entity_groups = mentions.select(
        "digest", "copies", "circle", "with_entity"
    ).distinct()
    terms = entity_texts.select("digest", F.explode("terms").alias("term")).join(
        term_counts, "term"
    )
    # The co-occurrence count cannot exceed either individual count, which prunes most pairs before aggregation.
    pairs = checkpoints.write(
        terms.join(entity_groups, "digest").filter(
            meets_risk_threshold(F.least("with_entity", "with_term"))
        )
    )
    grouped_pairs = pairs.groupBy("circle", "term", "with_entity", "with_term")
    scored = grouped_pairs.agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("support")
    )
    context_terms = mentions.select(
        "circle",
        F.explode(policy.terms(F.col("context"))).alias("term"),
        F.lit(True).alias("near"),
    )
    scored = scored.filter(meets_risk_threshold(F.col("with_both"))).join(
        context_terms.distinct(), ["circle", "term"], "left"
    )
    risky_pairs = scored.filter(
        F.col("near") | (F.col("support") >= policy.support)
    ).select("circle", "term")
    return pairs.join(checkpoints.write(risky_pairs), ["circle", "term"])


def _extract_entities_and_terms(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return ``digest``, ``copies``, ``entities`` and ``terms`` for each distinct text that contains an entity."""
    text = F.col("text")

    def build_record_if_nonempty(entities: Column) -> Column:
        record = F.struct(entities.alias("entities"), policy.terms(text).alias("terms"))
        return F.when(F.size(entities) > 0, F.array(record))

    candidates = (
        texts.filter(policy.may_apply(text))
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    return candidates.select(
        _text_digest(text).alias("digest"),
        "copies",
        F.inline(let(policy.entities(text), build_record_if_nonempty)),
    )


def _with_document_set_hash(
    mentions: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Add each entity's document count (``with_entity``) and a 128-bit hash of its document set (``circle``).

    Entities that occur in the same documents have identical disclosure risks. Scoring them as one group avoids
    pairing every term in a long address list with every address.
    """
    document_set_hash = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "digest")).alias(half)
            for half in ("upper", "lower")
        )
    )
    per_entity = (
        mentions.select("entity", "digest", "copies").distinct().groupBy("entity")
    )
    entity_stats = per_entity.agg(
        F.sum("copies").alias("with_entity"), document_set_hash.alias("circle")
    )
    return mentions.join(checkpoints.write(entity_stats), "entity").drop("entity")


def _build_replacement_maps(risky_terms: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Build a ``risky`` map per text, from each risky term to its first safe category or ``REDACTION_MARKER``."""
    terms = F.col("terms")

    def choose_replacement(term: Column) -> Column:
        safe_categories = F.filter(
            policy.categories_of(F.array(term)),
            lambda category: ~F.array_contains(terms, category),
        )
        return F.coalesce(F.get(safe_categories, 0), F.lit(REDACTION_MARKER))

    per_text = risky_terms.groupBy("digest").agg(F.collect_set("term").alias("terms"))
    return per_text.select(
        "digest",
        F.map_from_arrays(terms, F.transform(terms, choose_replacement)).alias("risky"),
    )


def _find_risky_term_spans(
    text: Column, replacement_map: Column, policy: PrivacyPolicy
) -> Column:
    """Return a span for each word in ``replacement_map``. Shapes are matched per occurrence, as casing can vary."""

    def choose_replacement(word: Column) -> Column:
        safe_shape = F.get(
            F.filter(
                policy.shapes_in(word),
                lambda shape: F.try_element_at(replacement_map, shape).isNull(),
            ),
            0,
        )
        category_label = F.try_element_at(replacement_map, F.lower(word))
        return let(
            category_label,
            lambda label: F.coalesce(
                F.when(label == REDACTION_MARKER, safe_shape), label
            ),
        )

    def build_spans(words: Column, separators: Column) -> Column:
        def build_finding(word: Column, end: Column) -> Column:
            return F.struct(
                F.lit("term"), end - F.length(word), end, choose_replacement(word)
            )

        ends = cumulative_sum(
            F.transform(
                words, lambda word, index: F.length(separators[index]) + F.length(word)
            )
        )
        return F.filter(
            F.zip_with(words, ends, build_finding).cast(FINDINGS_SCHEMA),
            lambda span: span["replacement"].isNotNull(),
        )

    word_pattern = f"[{WORD_CHARACTERS}]+"
    words_and_separators = F.array(
        F.regexp_extract_all(text, F.lit(word_pattern), 0), F.split(text, word_pattern)
    )
    return let(words_and_separators, lambda pair: build_spans(pair[0], pair[1]))


def _exclude_entity_spans(term_spans: Column, entity_spans: Column) -> Column:
    """Return the term spans that are not contained in an entity span."""

    def add_sort_keys(spans: Column, is_term: bool) -> Column:
        flag = F.lit(is_term).alias("is_term")
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"), flag, span.alias("span")
            ),
        )

    def drop_covered(sorted_spans: Column) -> Column:
        def filter_terms(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda entry, index: entry["is_term"]
                & (entry["span"]["end"] > max_ends[index]),
            )

        return let(
            cumulative_max(F.array_prepend(sorted_spans["span"]["end"], 0)),
            filter_terms,
        )

    return let(
        F.sort_array(
            F.concat(
                add_sort_keys(entity_spans, False), add_sort_keys(term_spans, True)
            )
        ),
        drop_covered,
    )["span"]


def _apply_replacements(text: Column, spans: Column) -> Column:
    def add_sort_keys(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longer_first"),
            span.alias("span"),
        )

    def rewrite(sorted_spans: Column) -> Column:
        def join_segments(max_ends: Column) -> Column:
            starts = F.array_append(sorted_spans["start"], F.length(text).cast("long"))
            gaps = F.zip_with(
                max_ends,
                starts,
                lambda start, end: F.struct(start.alias("start"), end.alias("end")),
            )
            labels = F.transform(
                sorted_spans,
                lambda span, index: F.when(
                    span["start"] >= max_ends[index], span["replacement"]
                ),
            )
            return F.array_join(
                F.zip_with(
                    extract_substrings(text, gaps),
                    labels,
                    lambda segment, label: F.concat_ws("", segment, label),
                ),
                "",
            )

        return let(
            cumulative_max(F.array_prepend(sorted_spans["end"], 0)), join_segments
        )

    sorted_spans = F.sort_array(F.transform(spans, add_sort_keys))["span"]
    return F.when(F.size(spans) == 0, text).otherwise(let(sorted_spans, rewrite))

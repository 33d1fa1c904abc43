"""Allow or block URLs by longest matching rule, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.expressions import let, or_empty
from lockstep.llm.url_rules import ALLOW, BLOCK, Rules, normalize_host, with_rule_match
from lockstep.sources.folders import CheckpointManager, checkpoint_to_shared_dir
from lockstep.sources.small import broadcast_if_small

NUM_FOLDS = 5
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 20
EXAMPLES_PER_TASK = 25_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SUFFIX_KINDS = ("top_level", "domain", "extension")


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier (None if all labels were the same) with ``urls`` and ``blocked`` counts for each suffix."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    def score(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``p_block`` to a DataFrame with ``url``, ``host`` and ``path`` columns."""
        if self.trees is None:
            return parsed_df.withColumn("p_block", F.lit(self.blocked_share))
        scored_df = self.trees.transform(
            _with_features(parsed_df, self.suffixes, self.blocked_share)
        )
        return scored_df.select(
            *parsed_df.columns, vector_to_array("probability")[1].alias("p_block")
        )


def train_url_model(
    labelled_df: DataFrame,
    most_examples: int = 100_000,
    trees: int = 16,
    depth: int = 4,
) -> UrlModel:
    """Train a model on a DataFrame with ``url`` and ``blocked`` columns.

    Suffix statistics are computed from all rows, and the trees are trained on a hash-based sample of at most
    ``most_examples`` rows. Training examples use out-of-fold statistics to prevent target leakage.

    Rows containing nulls are ignored. URLs are deduplicated and count as blocked if any duplicate is blocked. With no
    labels the model blocks nothing, and with a single class it always predicts that class.
    """
    deduped_df = (
        labelled_df.select(
            F.col("url").cast("string"), F.col("blocked").cast("boolean")
        )
        .dropna()
        .groupBy("url")
    )
    deduped_df = deduped_df.agg(F.max("blocked").cast("double").alias("label"))
    with CheckpointManager() as checkpoints:
        urls = checkpoints.write(
            _parse_urls(deduped_df).withColumn("fold", F.pmod(F.hash("url"), NUM_FOLDS))
        )
        n_urls, blocked_share = urls.agg(
            F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
        ).first()
        counts = urls.select(
            "fold",
            "label",
            F.explode(F.array(*map(_suffix_hash, _SUFFIX_KINDS))).alias("suffix"),
        )
        counts = counts.groupBy("suffix", "fold").agg(
            F.count("*").alias("urls"), F.sum("label").alias("blocked")
        )
        counts, sum_exprs = checkpoints.write(counts), (
            F.sum("urls").alias("urls"),
            F.sum("blocked").alias("blocked"),
        )
        other_folds = F.explode(
            F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
        )
        out_of_fold_stats = (
            counts.withColumn("fold", other_folds)
            .groupBy("suffix", "fold")
            .agg(*sum_exprs)
        )

        sample_df = _with_features(
            urls.orderBy(F.xxhash64("url")).limit(most_examples),
            out_of_fold_stats,
            blocked_share,
        )
        n_partitions = 1 + min(n_urls, most_examples) // EXAMPLES_PER_TASK
        partitioned_df = sample_df.repartitionById(
            n_partitions, F.pmod(F.hash("url"), n_partitions)
        ).sortWithinPartitions("url")
        examples = checkpoints.write(partitioned_df.select("features", "label"))
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=2, seed=1
        )
        gbt_model = (
            estimator.fit(examples)
            if 0 < (examples.agg(F.avg("label")).first()[0] or 0) < 1
            else None
        )
        return UrlModel(
            gbt_model,
            checkpoint_to_shared_dir(counts.groupBy("suffix").agg(*sum_exprs)),
            blocked_share,
        )


def filter_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, cutoff: float = 0.5
) -> DataFrame:
    """Classify each ``url``. ``rules`` maps a host plus path prefix, such as ``example.net/en/``, to a verdict.

    For a large blocklist, pass a DataFrame with ``rule`` and ``verdict`` columns instead; its rows containing nulls
    are ignored. A rule matches its host and all subdomains. The longest match wins, with ties broken by the longer host
    and then in favour of ``block``. If no rule matches, the URL is blocked when ``p_block`` exceeds ``cutoff``.

    Returns the input with a ``screening`` struct column, replacing any existing column of that name. Its fields are
    ``host`` (ASCII-lowercased), ``path``, ``rule`` (nullable), ``verdict`` and ``p_block``. A URL that is null or has
    no ``://`` gets an empty host and path and falls back to the model. Rows are classified independently on the full
    URL, so ids and duplicate rows have no effect. Empty input returns an empty DataFrame.
    """
    parsed_df = _parse_urls(
        pages.select(F.struct("*").alias("row"), or_empty("url").alias("url"))
    )
    model_verdict = F.when(F.col("p_block") > cutoff, BLOCK).otherwise(ALLOW)
    rule = F.col("ruling.rule").alias("rule")
    verdict = F.coalesce("ruling.verdict", model_verdict).alias("verdict")
    output_row = F.col("row").withField(
        "screening", F.struct("host", "path", rule, verdict, "p_block")
    )
    return (
        model.score(with_rule_match(parsed_df, rules))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return urls.withColumns({"host": normalize_host(host), "path": path})


def _suffix_hash(kind: str) -> Column:
    file_name = F.substring_index("path", "/", -1)
    value = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.when(
            file_name.contains("."), F.substring_index(file_name, ".", -1)
        ),
    }[kind]
    return F.xxhash64(F.lit(kind), value)


def _with_features(
    parsed_df: DataFrame, suffix_stats: DataFrame, blocked_share: float
) -> DataFrame:
    """Add ``features``, joining ``suffix_stats`` once per suffix kind with its non-count columns as the join keys."""
    join_keys = suffix_stats.drop("urls", "blocked").columns
    lookup_df = broadcast_if_small(suffix_stats)
    url_count, blocked_count = (
        F.coalesce(name, F.lit(0.0)) for name in ("urls", "blocked")
    )
    suffix_features = F.array(
        F.log1p(url_count),
        (blocked_count + PRIOR_URLS * blocked_share) / (url_count + PRIOR_URLS),
    )
    df = parsed_df
    for kind in _SUFFIX_KINDS:
        df = df.withColumn("suffix", _suffix_hash(kind)).join(
            lookup_df, join_keys, "left"
        )
        df = df.withColumn(kind, suffix_features).drop("suffix", "urls", "blocked")
    return df.select(
        *parsed_df.columns,
        array_to_vector(F.concat(_lexical_features(), *_SUFFIX_KINDS)).alias(
            "features"
        ),
    )


def _lexical_features() -> Column:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    lengths = [F.length(part) for part in (url, host, path, query)]
    depths = [count_matches(host, "[^.]+"), count_matches(path, "[^/]+")]
    digit_ratios = [
        count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
        for part in (url, host)
    ]
    param_counts = [count_matches(query, "[^&]+"), count_matches(query, "=[^&]")]
    special_char_counts = [
        count_matches(host, "-"),
        count_matches(url, "[^A-Za-z0-9./:]"),
    ]
    features = F.array(
        *lengths,
        *depths,
        *digit_ratios,
        _entropy(url),
        _entropy(host),
        *param_counts,
        *special_char_counts,
    )
    return features.cast("array<double>")


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's character distribution, in bits per character."""

    def compute_entropy(value: Column) -> Column:
        distinct_chars = F.array_remove(F.array_distinct(F.split(value, "")), "")
        probabilities = F.transform(
            distinct_chars,
            lambda char: 1 - F.length(F.replace(value, char)) / F.length(value),
        )
        return F.aggregate(
            probabilities,
            F.lit(0.0),
            lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0)),
        )

    return let(text, compute_entropy)

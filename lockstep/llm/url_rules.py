"""Find the longest matching rule for each URL, from a few hand-written rules or a blocklist of millions.

A rule is a host plus a path prefix, such as ``example.net/en/``. It matches that host and all its subdomains. Ties
between rules of equal length go to the longer host, and a rule listed with both verdicts resolves to ``block``.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.sources.folders import CheckpointManager, checkpoint_to_shared_dir

ALLOW, BLOCK = "allow", "block"
Rules = Mapping[str, str] | DataFrame

_RULE_MATCH_SCHEMA = "struct<verdict: string, rule: string>"
_INVALID_RULE_MESSAGE = (
    f"a rule starts with a host, and its verdict is {ALLOW!r} or {BLOCK!r}"
)


def with_rule_match(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``ruling`` struct of ``verdict`` and ``rule`` (null if no match) to rows with ``host`` and ``path``.

    A rule-to-verdict mapping is compiled into one expression, which avoids a shuffle but tests every rule on every row.
    A DataFrame of ``rule`` and ``verdict`` is joined and can be any size; its rows containing nulls are ignored.
    """
    if isinstance(rules, DataFrame):
        return urls.join(
            _join_rule_table(urls.select("host", "path"), rules),
            ["host", "path"],
            "left",
        )
    return urls.withColumn("ruling", _first_matching_rule(rules))


def normalize_host(host: Column) -> Column:
    """Lowercase the ASCII letters in a host name."""
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _first_matching_rule(rules: Mapping[str, str]) -> Column:
    if any(
        verdict not in (ALLOW, BLOCK) or not rule.partition("/")[0]
        for rule, verdict in rules.items()
    ):
        raise ValueError(_INVALID_RULE_MESSAGE)

    def precedence_key(rule: str) -> tuple:
        return len(rule), len(rule.partition("/")[0]), rules[rule] == BLOCK, rule

    def build_match_expr(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(
            normalize_host(F.lit(f".{host}"))
        )
        is_match = in_domain & F.col("path").startswith(slash + path)
        return F.when(
            is_match, F.struct(F.lit(rules[rule]), F.lit(rule)).cast(_RULE_MATCH_SCHEMA)
        )

    return F.coalesce(
        *map(build_match_expr, sorted(rules, key=precedence_key, reverse=True)),
        F.lit(None).cast(_RULE_MATCH_SCHEMA),
    )


def _join_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``ruling`` for each distinct host and path that matches a rule.

    Each URL is looked up once per distinct path prefix length in its domains' rules, so the cost depends on the number
    of lengths rather than the number of rules. The rules are checkpointed first, which lets Spark split skewed domains
    in both joins.
    """
    with CheckpointManager() as checkpoints:
        keyed_rules = checkpoints.write(_group_rules_by_domain_and_prefix(rules))
        prefix_lengths = checkpoints.write(
            keyed_rules.select("domain", F.length("prefix").alias("length")).distinct()
        )
        max_labels = (
            prefix_lengths.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
        )
        depths = F.sequence(
            F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))
        )
        domains = F.transform(
            depths,
            lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
        )
        candidates = urls.withColumn("domain", F.explode(domains)).join(
            prefix_lengths, "domain"
        )
        candidates = candidates.filter(F.col("length") <= F.length("path")).withColumn(
            "prefix", F.left("path", "length")
        )
        longest_match = F.max_by(
            "ruling", F.array(F.length("ruling.rule"), F.length("domain"))
        ).alias("ruling")
        return checkpoint_to_shared_dir(
            candidates.join(keyed_rules, ["domain", "prefix"])
            .groupBy("host", "path")
            .agg(longest_match)
        )


def _group_rules_by_domain_and_prefix(rules: DataFrame) -> DataFrame:
    non_null_rules = rules.select(
        F.col("rule").cast("string"), F.col("verdict").cast("string")
    ).dropna()
    domain = normalize_host(F.substring_index("rule", "/", 1))
    if not non_null_rules.filter(
        (domain == "") | ~F.col("verdict").isin(ALLOW, BLOCK)
    ).isEmpty():
        raise ValueError(_INVALID_RULE_MESSAGE)
    strictest_rule = F.max_by(
        F.struct("verdict", "rule"), F.struct(F.col("verdict") == BLOCK, "rule")
    ).alias("ruling")
    return non_null_rules.groupBy(
        domain.alias("domain"), F.substr("rule", F.length(domain) + 1).alias("prefix")
    ).agg(strictest_rule)


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1

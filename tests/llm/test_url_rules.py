"""All hosts and rules in this module are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from lockstep.llm.url_rules import ALLOW, BLOCK, with_rule_match
from lockstep.sources.small import create_small_df
from tests.llm.corpora import assert_same_rows

RULES_SCHEMA = "rule string, verdict string"
URLS_SCHEMA = "host string, path string"


def find_longest_matching_rule(host, path, rules):
    matches = []
    for rule, verdict in rules:
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".encode().endswith(
            f".{domain}".encode().lower()
        ) and path.startswith(slash + path_prefix):
            matches.append((len(rule), len(domain), verdict, rule))
    return max(matches)[2:] if matches else (None, None)


def collect_rule_matches(spark, urls, rules):
    return (
        with_rule_match(create_small_df(spark, urls, URLS_SCHEMA), rules)
        .select("host", "path", "ruling.*")
        .collect()
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_rule_lookup_matches_brute_force(spark, as_table):
    rng = random.Random(0)

    def make_host_and_path(labels, min_labels, max_size):
        path = (
            "/" + "".join(rng.choices("xX/🙂", k=rng.randrange(max_size)))
            if rng.random() < 0.9
            else ""
        )
        return ".".join(rng.choices(labels, k=rng.randint(min_labels, max_size))), path

    rules = {
        "".join(make_host_and_path(["a", "A", "ba", "É"], 1, 3)): rng.choice(
            [ALLOW, BLOCK]
        )
        for _ in range(60)
    }
    urls = [
        *(make_host_and_path(["a", "ba", "é", "É", ""], 0, 5) for _ in range(2_000)),
        ("a." * 100_000 + "a", "/x" * 100_000),
    ]
    actual = collect_rule_matches(
        spark,
        urls,
        create_small_df(spark, rules.items(), RULES_SCHEMA) if as_table else rules,
    )
    assert {row.verdict for row in actual} == {ALLOW, BLOCK, None}
    assert_same_rows(
        actual,
        [(*url, *find_longest_matching_rule(*url, rules.items())) for url in urls],
    )


def test_handles_skewed_domain_with_many_rules_and_urls(spark):
    id_str = F.col("id").cast("string")
    rules_df = spark.range(0, 400_000, 2).select(
        F.format_string("big.example/%s/", id_str), F.lit(BLOCK)
    )
    urls_df = spark.range(200_000).select(
        F.lit("www.big.example"), F.format_string("/%s/page", id_str)
    )
    result_df = with_rule_match(
        urls_df.toDF("host", "path"), rules_df.toDF("rule", "verdict")
    )
    assert dict(result_df.groupBy("ruling.verdict").count().collect()) == {
        BLOCK: 100_000,
        None: 100_000,
    }


def test_handles_null_duplicate_and_conflicting_rule_rows(spark):
    rules = [
        ("a.test/", ALLOW),
        ("a.test/", BLOCK),
        ("a.test/", ALLOW),
        (None, ALLOW),
        ("a.test/x", None),
    ]
    actual = collect_rule_matches(
        spark,
        [("a.test", "/x")],
        create_small_df(spark, rules, RULES_SCHEMA).withColumn("host", F.lit("extra")),
    )
    assert actual == [("a.test", "/x", BLOCK, "a.test/")]


def test_handles_empty_rules(spark):
    for rules in ({}, create_small_df(spark, [], RULES_SCHEMA)):
        assert collect_rule_matches(spark, [("a.test", "/")], rules) == [
            ("a.test", "/", None, None)
        ]


@pytest.mark.parametrize("rules", [{"/path": BLOCK}, {"a.test/": "maybe"}])
def test_rejects_invalid_rules(spark, rules):
    for rules_input in (rules, create_small_df(spark, rules.items(), RULES_SCHEMA)):
        with pytest.raises(ValueError, match="a rule starts with a host"):
            collect_rule_matches(spark, [], rules_input)

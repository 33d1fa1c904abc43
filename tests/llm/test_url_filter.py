"""All URLs in this module are synthetic test data."""

import random

import pytest

from lockstep.llm.url_filter import filter_urls, train_url_model
from lockstep.llm.url_rules import ALLOW, BLOCK
from lockstep.sources.small import create_small_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = {
    "test/": BLOCK,
    "good.test/en/": ALLOW,
    "a.example/": ALLOW,
    "example/ab": BLOCK,
}
EDGE_CASE_URLS = {
    "https://WWW.Good.TEST/en/x?a=/b#c": (
        "www.good.test",
        "/en/x",
        "good.test/en/",
        ALLOW,
    ),
    "https://good.test/EN/": ("good.test", "/EN/", "test/", BLOCK),
    "https://nogood.test/en/": ("nogood.test", "/en/", "test/", BLOCK),
    "x://a.example/abc": ("a.example", "/abc", "a.example/", ALLOW),
    "http://test/" + "é\n" * 100_000: ("test", "/" + "é\n" * 100_000, "test/", BLOCK),
    "http://contest/?u=http://test/": ("contest", "/", None),
    "http://É.test#/": ("É.test", "", None),
    "good.test/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def generate_urls(rng, count):
    def make_spam_url():
        name = "-".join(f"{rng.getrandbits(24):x}" for _ in range(rng.randint(1, 3)))
        return f"http://{name}.{rng.choice(['example', 'invalid'])}/go?{'&'.join(['id=7'] * rng.randint(0, 5))}"

    def make_regular_url(tld):
        name = rng.choice(["news", "my-library", "shop24"])
        return (
            f"https://{name}.{tld}/{'topic/' * rng.randint(0, 3)}{rng.randrange(999)}"
        )

    factories = [
        lambda: (make_spam_url(), True),
        lambda: (make_regular_url("invalid"), True),
        *[lambda: (make_regular_url("example"), False)] * 3,
    ]
    return [rng.choice(factories)() for _ in range(count)]


def collect_screening_results(spark, urls, rules, model):
    schema = "url string, host string, row string, features string, suffix string, screening string"
    pages_df = create_small_df(spark, [(url, *["extra"] * 5) for url in urls], schema)
    results = filter_urls(pages_df, rules, model).collect()
    assert len(results) == len(urls) and all(
        row[1:5] == ("extra",) * 4 for row in results
    )
    return {row.url: row.screening for row in results}


@pytest.fixture(scope="module")
def model(spark):
    labelled_urls = [
        *generate_urls(random.Random(0), 1500),
        (None, True),
        ("http://x.example/", None),
        ("", False),
    ]
    return train_url_model(
        create_small_df(spark, labelled_urls, LABELLED_URLS_SCHEMA),
        most_examples=1000,
        trees=6,
    )


def test_classifies_held_out_urls_by_lexical_features_and_tld(spark, model):
    held_out = dict(generate_urls(random.Random(1), 500))
    results = collect_screening_results(spark, held_out, {}, model)
    assert sum(
        (results[url].verdict == BLOCK) == blocked for url, blocked in held_out.items()
    ) >= 0.98 * len(held_out)


@pytest.mark.parametrize("as_table", [False, True])
def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model, as_table):
    rules = (
        create_small_df(spark, RULES.items(), "rule string, verdict string")
        if as_table
        else RULES
    )
    for url, screening in collect_screening_results(
        spark, [*EDGE_CASE_URLS, *EDGE_CASE_URLS], rules, model
    ).items():
        assert (
            screening[:4]
            == (*EDGE_CASE_URLS[url], BLOCK if screening.p_block > 0.5 else ALLOW)[:4]
        )


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], ALLOW), ([("a", True), ("a", False)], BLOCK)]
)
def test_handles_empty_or_conflicting_labels(spark, labelled, verdict):
    model = train_url_model(create_small_df(spark, labelled, LABELLED_URLS_SCHEMA))
    assert (
        collect_screening_results(spark, ["http://b.example/"], RULES, model)[
            "http://b.example/"
        ].verdict
        == verdict
    )


def test_handles_empty_input(spark, model):
    assert collect_screening_results(spark, [], RULES, model) == {}

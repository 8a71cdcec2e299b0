"""Compare URL verdicts from the Bloom filter cascade with brute-force rule matching."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from equipoise.llm import queries
from equipoise.llm.bloom_cascade import BloomCascade
from equipoise.llm.url_filter import evaluate_urls
from tests.llm.support import run_sql_definition, with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows

PAGES = "page_id bigint, url string"
RULES = "action string, host string, path string"
EXPECTED_RESULTS_BY_URL = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "HTTP://A.Example.ORG/es/x?/en/1#top": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "x://com/de/\n"
    + "é" * 50_000: ("com", "/de/\n" + "é" * 50_000, "com/de/", "block"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "http://a.net?next=http://example.org/es/": ("a.net", "", None, "allow"),
    "http://www.spam.com/en/": ("www.spam.com", "/en/", None, "block"),
    "http://www.spam.com/fr/": ("www.spam.com", "/fr/", "com/fr/", "allow"),
    "http://spam.com:8080/": ("spam.com:8080", "/", None, "block"),
    "http://a.net@spam.com./": ("a.net@spam.com.", "/", None, "block"),
    "http://spam.com@a.net/": ("spam.com@a.net", "/", None, "allow"),
    "http://tie.net": ("tie.net", "", "tie.net", "block"),
}


def test_cascade_is_exact_despite_first_level_false_positives(spark):
    universe = spark.range(20_000).select("id", col("id").cast("string").alias("key"))
    is_listed = col("id") % 7 == 0
    cascade = BloomCascade.of(universe.filter(is_listed), universe.union(universe))
    assert len(cascade.levels) > 2
    assert 64 * sum(len(level.words) for level in cascade.levels) < 12 * 20_000 / 7
    assert not universe.filter(
        cascade.levels[0].passes(col("key")) != is_listed
    ).isEmpty()
    assert universe.filter(cascade.contains(col("key")) != is_listed).isEmpty()


def test_crawl_verdicts_match_reference_sql_without_join(spark, large_market, capsys):
    verdicts = queries.url_verdicts(spark, large_market)
    verdicts.explain()
    assert not re.search("Join|Exchange|Python", capsys.readouterr().out)
    assert_same_rows(
        verdicts.toArrow(), run_sql_definition(large_market, "url_verdicts")
    )


@pytest.mark.parametrize("keys_per_cascade", [100, 5])
def test_edge_case_urls_and_rules_return_expected_verdicts(spark, keys_per_cascade):
    pages = with_conflicting_columns(
        frame(spark, [(None, url) for url in EXPECTED_RESULTS_BY_URL] * 2, PAGES)
    )
    edge_case_rules = [
        ("allow", "tie.net", ""),
        ("block", "TIE.net", None),
        ("block", None, "/"),
    ]
    rules = frame(spark, queries.URL_RULES + edge_case_rules, RULES)
    blocked_hosts = frame(spark, [("Spam.com",), ("",), (None,)], "host string")
    results = evaluate_urls(pages, rules, blocked_hosts, keys_per_cascade).collect()
    assert len(results) == 2 * len(EXPECTED_RESULTS_BY_URL)
    for row in results:
        assert (row.host, row.path, row.rule, row.verdict) == EXPECTED_RESULTS_BY_URL[
            row.url
        ]
        assert row.fits == "extra"


def test_accepts_empty_tables_and_rejects_unknown_action(spark):
    pages = frame(spark, [(1, "http://example.org/es/")], PAGES)
    assert collect_sorted_rows(
        evaluate_urls(pages, frame(spark, [], RULES)), "verdict"
    ) == [("allow",)]
    assert evaluate_urls(
        frame(spark, [], PAGES), frame(spark, queries.URL_RULES, RULES)
    ).isEmpty()
    with pytest.raises(PySparkException, match="allow or block"):
        evaluate_urls(pages, frame(spark, [("deny", "org", "/")], RULES))

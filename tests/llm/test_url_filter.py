"""Tests for URL filtering. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapledger.llm.bloom import BlockedBloomFilter
from tapledger.llm.queries import URL_RULES, url_report
from tapledger.llm.url_filter import ALLOW, BLOCK, Rule, canonicalize_url, classify_urls
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_in_order, values


def make_pages_df(spark, urls):
    return table(spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string())


def test_canonicalizes_url_variants(spark):
    expected = {
        " HTTPS://me@WWW.Example.COM.:443//a/B/?z=1&utm_source=feed&a=2#top\n": "example.com/a/B?a=2&z=1",
        "http://example.com/?ref=x": "example.com",
        "http://example.com:8080/a?referee=x": "example.com:8080/a?referee=x",
        "http://example.com#a?b": "example.com",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    assert (
        dict(
            make_pages_df(spark, expected)
            .select("url", canonicalize_url(F.col("url")))
            .collect()
        )
        == expected
    )


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/")]
    rules += [Rule(ALLOW, "tie.example.net"), Rule(BLOCK, "tie.example.net")]
    expected = {
        "http://M.Example.org/es/1": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
        "http://example.org/listed": ("example.org", "/listed", "org/", ALLOW),
        "http://example.org?to=http://a/es/": ("example.org", "", None, ALLOW),
        "https://www.example.com/listed/#top": (
            "www.example.com",
            "/listed/",
            None,
            BLOCK,
        ),
        "http://tie.example.net": ("tie.example.net", "", "tie.example.net", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = make_pages_df(
        spark,
        ["http://example.org/listed", "http://example.com/listed", None, "", "no url"]
        * 2,
    )
    result_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, expected), "host", "verdict"),
        blocklist_df,
        rules,
    )
    assert collect_in_order(
        result_df.orderBy("page_id"), "host", "path", "rule", "verdict"
    ) == list(expected.values())


@pytest.mark.parametrize(
    "max_filter_bytes", [64, 10**6], ids=["saturated_filter", "roomy_filter"]
)
def test_blocklist_matches_are_exact_despite_bloom_false_positives(
    spark, as_if_large, max_filter_bytes
):
    urls = [f"http://example.com/{n}" for n in range(900)] + [
        "http://example.com/" + "x" * 500_000
    ]
    page_urls = urls + [urls[0]] * 450
    result_df = classify_urls(
        make_pages_df(spark, page_urls),
        make_pages_df(spark, urls[::3]),
        max_filter_bytes=max_filter_bytes,
    )
    assert values(result_df, "page_id", "listed") == [
        (n, url in urls[::3]) for n, url in enumerate(page_urls)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = (
        BlockedBloomFilter(spark.range(20_000))
        .probe(spark.range(120_000), "id", "possible")
        .filter("possible")
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000)
    ).first()
    assert true_positives == 20_000
    assert false_positives < 300


def test_empty_tables(spark):
    single_page_df = make_pages_df(spark, ["http://example.com/"])
    empty_df = make_pages_df(spark, [])
    assert classify_urls(empty_df, single_page_df).collect() == []
    assert values(classify_urls(single_page_df, empty_df), "verdict") == [ALLOW]


def test_url_report_matches_brute_force_rule_evaluation(spark):
    hosts = [
        "example.org",
        "A.Example.ORG",
        "notexample.org",
        "shop.com",
        "telecom",
        "net",
    ]
    paths = ["", "/", "/es/a", "/en/12?x=/de/", "/en/2", "/fr/#top", "/de/b", "?/de/"]
    urls = [
        None,
        "example.org/es/",
        *(f"http://{host}{path}" for host in hosts for path in paths),
    ]
    blocklist = [url for url in urls if url and url.endswith(("/en/2", "/de/b"))]
    expected = []
    for page_id, url in enumerate(urls):
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host_rules = [
            rule for rule in URL_RULES if f".{host.lower()}".endswith(f".{rule.host}")
        ]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        best_match = max(
            matches,
            key=lambda rule: len(rule[0]),
            default=(None, BLOCK if url in blocklist else ALLOW),
        )
        expected.append((page_id, host.lower(), path, *best_match, url in blocklist))
    assert (
        values(url_report(make_pages_df(spark, urls), make_pages_df(spark, blocklist)))
        == expected
    )

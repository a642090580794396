"""All hosts in this file are synthetic test data."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tapeline.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from tapeline.llm.urls import UrlRule, host_reputation, classify_urls
from tests.llm.brute_force import lower_ascii

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://A.EXAMPLE.ORG/es/x",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://com/de/#x",
    "http://É.com/DE/",
    "http://xorg/",
    "x?u=http://a.com/fr/b://c",
    "http://example.org/en/12",
    "http://a\n.com/de/\nb",
    "http://a.org/" + "x" * 100_000,
]


def expected_rule_match(url):
    _, _, after_scheme = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", after_scheme).groups()
    host = lower_ascii(host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def assert_matches_url_rules(row, url):
    host, path, rule, verdict = expected_rule_match(url)
    reputation_verdict = "block" if (row.lower_bound or 0) > 0.25 else "allow"
    assert (row.host, row.path, row.rule, row.verdict) == (
        host,
        path,
        rule,
        verdict or reputation_verdict,
    )


def make_pages_df(spark, host_counts):
    """Build a pages DataFrame from (host, good count, bad count, unlabelled count) tuples."""
    rows = [
        (f"https://{host}/", label)
        for host, *counts in host_counts
        for label, count in zip([False, True, None], counts)
        for _ in range(count)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_report_applies_url_rules_without_python_udfs(spark, data_root, sample):
    report = url_verdicts(spark, f"{data_root}/{sample}")
    urls = dict(
        read_corpus_table(spark, f"{data_root}/{sample}", "pages")
        .select("page_id", "url")
        .collect()
    )
    rows = report.collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert_matches_url_rules(row, urls[row.page_id])
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop",
        report._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_urls_duplicates_and_empty_input(spark):
    input_rows = [(url, "mine", "mine") for url in EDGE_CASE_URLS * 2]
    pages = spark.createDataFrame(input_rows, "url string, host string, page string")
    rows = classify_urls(pages, host_reputation(pages, lit(True)), URL_RULES).collect()
    assert len(rows) == 2 * len(EDGE_CASE_URLS) and {row.page for row in rows} == {
        "mine"
    }
    for row in rows:
        assert_matches_url_rules(row, row.url)
    assert {row.verdict for row in rows if not row.host} == {"allow"}
    assert (
        classify_urls(
            pages.limit(0), host_reputation(pages.limit(0), lit(None))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages, pages, [UrlRule("deny", "org")])


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    host_counts = [
        (f"h{n}.good{d}.co.uk", 19, 1, 0) for d in range(6) for n in range(5)
    ]
    host_counts += [(f"h{n}.farm.co.uk", 1, 19, 0) for n in range(30)]
    cases = [
        ("new.farm.co.uk", 0, 0, 1),
        ("slip.good0.co.uk", 0, 1, 0),
        ("rogue.good1.co.uk", 0, 40, 0),
    ]
    cases += [("user@new.farm.co.uk:8080", 0, 0, 1), ("10.0.0.1", 0, 0, 1)]
    reputation = host_reputation(make_pages_df(spark, host_counts + cases), col("bad"))
    verdicts = dict(
        classify_urls(make_pages_df(spark, cases), reputation)
        .select("host", "verdict")
        .collect()
    )
    assert [verdicts[host] for host, *_ in cases] == [
        "block",
        "allow",
        "block",
        "block",
        "allow",
    ]


def test_shrinkage_reduces_mse_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 400)
    bad_counts = rng.binomial(8, true_rates)
    pages = make_pages_df(
        spark,
        [
            (f"h{n:03}.site.com", 8 - count, count, 0)
            for n, count in enumerate(bad_counts.tolist())
        ],
    )
    rows = sorted(host_reputation(pages, col("bad")).collect())
    assert np.mean((true_rates - [row.bad_rate for row in rows]) ** 2) < 0.6 * np.mean(
        (true_rates - bad_counts / 8) ** 2
    )
    assert 0.9 < np.mean(true_rates > [row.lower_bound for row in rows]) < 0.99

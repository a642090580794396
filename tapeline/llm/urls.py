"""URL filtering by rules and empirical Bayes host reputation, using only DataFrame expressions.

Bad-page rates have hierarchical beta priors: a host's is centred on its registered domain's rate, a domain's on its
public suffix's rate, and a suffix's on the corpus rate. The prior strength at each level is estimated from the
between-group variance. A host with few labels is shrunk towards its domain, while one with many keeps close to its
observed rate. Pages are pre-aggregated to per-host counts before the shuffle.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from tapeline.llm.frames import workspace
from tapeline.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ["suffix", "domain", "host"]

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)
# Keywords that indicate gambling, pharma spam, adult and advertising pages.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

# Bounds on prior strength, as pseudo-counts of pages. The minimum is used when the strength cannot be estimated.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if missing."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def mentions_spam(html: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return whether the text outside HTML tags contains any of the words. A cheap, noisy label for unlabelled pages."""
    visible_text = regexp_replace(html, "<[^<>]*>", " ")
    return visible_text.rlike(
        r"(?i)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"
    )


def host_reputation(
    pages: DataFrame,
    is_bad: Column,
    *,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one reputation row per ``host`` in the page URLs. ``is_bad`` is each page's label, or null if unlabelled.

    Each row has the ``domain``, the ``suffix``, the ``labelled`` and ``bad`` page counts, the posterior mean
    ``bad_rate`` and an approximate ``lower_bound`` on the true rate at the given ``confidence``. A host with no labels
    falls back to its prior. Pages are not deduplicated, and URLs without a host are grouped under the empty string.
    """
    labels = pages.select(
        extract_host(col("url")).alias("host"), is_bad.cast("boolean").alias("bad")
    )
    counts = labels.groupBy("host").agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    with workspace(pages.sparkSession) as keep:
        hosts = materialize(
            counts.withColumns(_extract_domain_and_suffix(col("host"), suffixes))
        )
        corpus_rate = hosts.select(
            coalesce((F.sum("bad") + 0.5) / (F.sum("labelled") + 1), lit(0.5))
        ).first()[0]
        posteriors = None
        for depth in range(1, len(LEVELS) + 1):
            groups = hosts.groupBy(*LEVELS[:depth]).agg(
                F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
            )
            if posteriors is None:
                groups = groups.withColumn("prior", lit(corpus_rate)).withColumn(
                    "has_siblings", lit(True)
                )
            else:
                parents = posteriors.select(
                    *LEVELS[: depth - 1], "labelled", "bad_rate"
                )
                groups = groups.join(
                    parents.toDF(*LEVELS[: depth - 1], "family", "prior"),
                    LEVELS[: depth - 1],
                )
                groups = groups.withColumn(
                    "has_siblings", col("family") > col("labelled")
                )
            posteriors = _with_posterior(materialize(groups))
        bound = _beta_lower_bound(
            col("bad_rate"), col("evidence"), NormalDist().inv_cdf(confidence)
        )
        return keep(
            posteriors.select(
                *reversed(LEVELS),
                "labelled",
                "bad",
                "bad_rate",
                bound.alias("lower_bound"),
            )
        )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.25,
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when its
    host's lower bound in ``reputation`` exceeds ``max_bad_rate``. Otherwise it is allowed, including when the host is
    not in ``reputation`` or the URL is null or has no host. All rows are returned, including duplicates.
    """
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}: {invalid_rules[0]}")
    with_host = pages.select(
        struct("*").alias("page"), extract_host(col("url")).alias("host")
    )
    host_rates = reputation.filter(col("host") != "").select(
        "host", "bad_rate", "lower_bound"
    )
    with_rates = with_host.join(host_rates, "host", "left").withColumn(
        "path", extract_path(col("page.url"))
    )
    with_rule = with_rates.withColumn(
        "ruling", _match_rule(rules, col("host"), col("path"))
    )
    fallback_verdict = when(col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    classified = with_rule.withColumns(
        {
            "rule": col("ruling.rule"),
            "verdict": coalesce("ruling.verdict", fallback_verdict),
        }
    )
    page = col("page")
    for name in ("host", "path", "rule", "verdict", "bad_rate", "lower_bound"):
        page = page.withField(name, col(name))
    return classified.select(page.alias("page")).select("page.*")


def _match_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path).alias("rule")
        verdict = lit(rule.verdict).alias("verdict")
        cases.append(when(is_match, struct(name, verdict)))
    return coalesce(*cases, lit(None).cast("struct<rule string, verdict string>"))


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Return a host's registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    last_label, last_two, last_three = (
        substring_index(hostname, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    return {
        "domain": when(is_ip_address, hostname)
        .when(last_two.isin(*suffixes), last_three)
        .otherwise(last_two),
        "suffix": when(is_ip_address, "")
        .when(last_two.isin(*suffixes), last_two)
        .otherwise(last_label),
    }


def _with_posterior(groups: DataFrame) -> DataFrame:
    """Add the beta posterior's mean as ``bad_rate`` and its concentration (alpha + beta) as ``evidence``.

    The prior strength ``s`` is estimated by the method of moments. A beta-binomial count over ``n`` trials has variance
    ``n p (1 - p) (1 + (n - 1) / (s + 1))``. Groups with no labelled siblings equal their parent by construction, so
    they are excluded from the estimate.
    """
    n = col("labelled")
    bad = col("bad")
    prior = col("prior")
    variance = prior * (1 - prior)
    overdispersion = try_divide(
        F.sum((bad - n * prior) ** 2 / n - variance), F.sum((n - 1) * variance)
    )
    correlation = (
        groups.filter(col("has_siblings") & (n > 1))
        .select(F.round(overdispersion, 9))
        .first()[0]
    )
    if correlation is None:
        strength = WEAKEST_PRIOR
    else:
        strength = max(
            1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR
        )
    return groups.withColumns(
        {
            "bad_rate": (bad + strength * prior) / (n + strength),
            "evidence": n + strength,
        }
    )


def _beta_lower_bound(mean: Column, concentration: Column, z: float) -> Column:
    """Approximate a lower quantile of a beta distribution with the Wilson score bound, which stays within [0, 1]."""
    correction = z * z / (concentration + 1)
    return (
        mean
        + correction / 2
        - sqrt(correction * mean * (1 - mean) + correction * correction / 4)
    ) / (1 + correction)

"""A URL filter that learns host reputations from labelled pages using empirical Bayes.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's
prior is centred on its public suffix's rate, and the suffix's on the global rate. Each level's prior
strength is estimated from the variance between siblings. Hosts with few labels therefore shrink
towards their parent, and are blocked only if the posterior lower bound exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.llm.corpus import ascii_lower, null_to_empty, read_corpus
from coinstrata.llm.suffixes import COMMON_SUFFIXES, with_domains
from coinstrata.operators.skew import join_salted
from coinstrata.runtime import materialize

MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95


class UrlRule(NamedTuple):
    """A manual verdict for a host and its subdomains, applied to paths starting with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Prior strength as a pseudo-count of pages. The default applies when no siblings can be compared.
_MIN_STRENGTH = 2.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 1000.0
_LEVELS = ("suffix", "domain", "site")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "struct<name string, verdict string>"
_TITLE_LENGTH = 60


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``; both are empty without ``://``."""
    host, path = (
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial concentration by the method of moments over all sibling groups."""
    n = F.col("n_labelled").cast("double")
    bad = F.col("n_bad").cast("double")
    sibling_groups = children.filter(n > 0).groupBy(*parent_keys)
    variance = F.sum(bad) / F.sum(n) * (1 - F.sum(bad) / F.sum(n))
    dof = F.count("*") - 1
    moments = sibling_groups.agg(
        (F.sum(bad * bad / n) - F.sum(bad) ** 2 / F.sum(n) - variance * dof).alias(
            "excess"
        ),
        (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("possible"),
    )
    excess_variance, max_excess_variance = moments.agg(
        F.sum("excess"), F.sum("possible")
    ).first()
    if not max_excess_variance or max_excess_variance < 1e-9:
        return _DEFAULT_STRENGTH
    strength = (
        max_excess_variance / excess_variance - 1
        if excess_variance > 0
        else _MAX_STRENGTH
    )
    return min(max(strength, _MIN_STRENGTH), _MAX_STRENGTH)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound with Paulson's cube-root formula.

    The bound is underestimated by about 0.01 for the flattest posteriors; the error is smaller
    for all others.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    u, v = 1 / (9 * alpha), 1 / (9 * beta)
    quadratic = (1 - v) ** 2 - z * z * v
    linear = (1 - u) * (1 - v)
    constant = (1 - u) ** 2 - z * z * u
    ratio = (constant / (linear + F.sqrt(linear**2 - quadratic * constant))) ** 3
    return F.when(
        (u < 1) & (constant > 0), alpha * ratio / (alpha * ratio + beta)
    ).otherwise(0.0)


def compute_host_reputations(
    page_labels: DataFrame,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return one row per ``host`` in ``page_labels``, where ``bad`` is null for unlabelled pages.

    ``n_labelled`` and ``n_bad`` are label counts for the host's site, ``bad_share`` is the
    posterior mean of the bad-page rate, and ``bad_share_low`` is the posterior lower bound.
    """
    label_counts = F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")
    hosts = materialize(
        with_domains(page_labels.groupBy("host").agg(*label_counts), suffixes)
    )
    totals = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    n_labelled, n_bad = (total or 0 for total in hosts.agg(*totals).first())

    priors = None
    for depth in range(len(_LEVELS)):
        parent_keys = _LEVELS[:depth]
        level_keys = _LEVELS[: depth + 1]
        level_stats = hosts.groupBy(*level_keys).agg(*totals)
        strength = _prior_strength(level_stats, parent_keys)
        if priors is None:
            level_stats = level_stats.withColumn(
                "prior", F.lit((n_bad + 0.5) / (n_labelled + 1))
            )
        else:
            level_stats = join_salted(level_stats, priors, parent_keys)
        alpha = F.col("n_bad") + strength * F.col("prior")
        concentration = F.col("n_labelled") + strength
        priors = level_stats.select(*level_keys, (alpha / concentration).alias("prior"))

    sites = level_stats.select(
        "site",
        "n_labelled",
        "n_bad",
        (alpha / concentration).alias("bad_share"),
        beta_lower_bound(alpha, concentration - alpha, confidence).alias(
            "bad_share_low"
        ),
    )
    return join_salted(hosts.select("host", "site"), sites, ["site"]).drop("site")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``; ties go to the longer host."""
    host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    matches = (
        F.when(
            host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(
                _RULE_SCHEMA
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast(_RULE_SCHEMA))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = RULES,
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url`` and the nullable label ``bad``).

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the ``verdict`` and the
    columns of ``compute_host_reputations``. Rules override reputation. Null and malformed URLs are
    grouped under the empty host. If there are no labels, only rules can block a page. Rows are not
    deduplicated, and other columns are ignored.
    """
    parsed = materialize(pages.select("page_id", *split_url("url"), "bad"))
    scored = join_salted(
        parsed.drop("bad"),
        compute_host_reputations(parsed, confidence, suffixes),
        ["host"],
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, "block"
    ).otherwise("allow")
    return scored.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
        "n_labelled",
        "n_bad",
        "bad_share",
        "bad_share_low",
    )


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``bad``: whether the page's document is toxic or low quality.

    Pages and documents share no id, so the join matches a page's title to a document's text prefix.
    Each page gets the majority label of its matching documents. The label is null if none of them
    is labelled or the vote is tied.
    """

    def build_join_key(text: Column) -> Column:
        normalized = F.regexp_replace(text, r"&#?\w+;|[^\p{L}\p{N}]", "")
        return F.when(normalized != "", F.xxhash64(normalized)).alias("opening")

    is_bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    document_keys = documents.select(
        "doc_id", build_join_key(F.substring("text", 1, _TITLE_LENGTH))
    )
    labels_by_key = document_keys.join(
        labels.select("doc_id", is_bad), "doc_id"
    ).groupBy("opening")
    vote_margin = 2 * F.count_if("bad") - F.count("bad")
    majority_labels = labels_by_key.agg(
        F.when(vote_margin != 0, vote_margin > 0).alias("bad")
    )
    title_key = build_join_key(F.regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1))
    # Give pages without a title distinct join keys to avoid skew on the null key.
    join_key = F.coalesce(title_key, F.xxhash64("page_id")).alias("opening")
    keyed_pages = materialize(pages.select("page_id", "url", join_key))
    return join_salted(keyed_pages, majority_labels, ["opening"], "left").select(
        "page_id", "url", "bad"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to host reputation."""
    tables = (
        read_corpus(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(label_pages(*tables))

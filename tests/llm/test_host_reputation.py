"""Test URL rules against reference SQL and host reputation on known labels. Hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinstrata.llm.host_reputation import (
    beta_lower_bound,
    compute_host_reputations,
    classify_urls,
    label_pages,
    url_verdicts,
)
from coinstrata.llm.suffixes import read_suffixes, with_domains
from tests.comparing import assert_same_table
from tests.llm.texts import make_documents_df, run_sql
from tests.tables import values

URL_CASES = {
    None: ("", "", None),
    "example.org/es/": ("", "", None),
    "://": ("", "", None),
    "http://ORG": ("org", "", None),
    "http://org/": ("org", "/", "org/"),
    "http://borg/": ("borg", "/", None),
    "http://É.Example.ORG/es/x?y#z": ("É.example.org", "/es/x", "example.org/es/"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://a.com?next=http://b.org/": ("a.com", "", None),
    "a\nb://a.com/de/\n#/fr/": ("a.com", "/de/\n", "com/de/"),
    f"http://a.com/fr/{'x' * 100_000}": ("a.com", f"/fr/{'x' * 100_000}", "com/fr/"),
}


def pages(spark, label_counts):
    """Build a pages DataFrame from the (bad, good, unlabelled) page counts for each URL."""
    rows = [
        (url, label)
        for url, counts in label_counts.items()
        for label, count in zip((True, False, None), counts)
        for _ in range(count)
    ]
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    df = spark.createDataFrame(rows_with_ids, "page_id long, url string, bad boolean")
    return df.withColumns(
        {name: F.lit(name) for name in ("host", "rule", "verdict", "site")}
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    result_df = classify_urls(pages(spark, dict.fromkeys(URL_CASES, (0, 0, 1))))
    block_rules = ("example.org/es/", "example.org/en/1", "com/de/")
    assert values(result_df, "page_id", "host", "path", "rule", "verdict") == [
        (page_id, *parts, "block" if parts[2] in block_rules else "allow")
        for page_id, parts in enumerate(URL_CASES.values())
    ]


def test_sample_pages_match_reference_sql(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    rule_verdicts_df = result_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_same_table(rule_verdicts_df.toArrow(), run_sql("url_rules", sample_dir))
    assert values(result_df, "n_labelled")[-1] > 0


def test_verdicts_use_labels_from_host_and_related_hosts(spread_out):
    label_counts = {f"http://www.good{i}.net/": (2, 38) for i in range(8)}
    label_counts |= {f"http://{name}.spam.net/": (38, 2) for name in "abc"}
    label_counts |= {
        "http://new.spam.net/": (0, 0, 1),
        "http://user@A.spam.net.:8080/": (0, 0, 1),
        "http://unlucky.good0.net/": (1, 0),
        "http://once.net/": (1, 0),
        "http://spam.co.uk/": (60, 0),
        "http://good.co.uk/": (0, 60),
        "http://new.co.uk/": (0, 0, 1),
        "http://10.0.0.1/": (60, 0),
        "http://11.0.0.1/": (0, 60),
        "http://spam.org/": (60, 0),
    }
    result_df = classify_urls(pages(spread_out, label_counts))
    assert result_df.count() == sum(map(sum, label_counts.values()))
    assert set(values(result_df.filter("verdict = 'block'"), "host")) == {
        *(f"{name}.spam.net" for name in ("a", "b", "c", "new")),
        "user@a.spam.net.:8080",
        "spam.co.uk",
        "10.0.0.1",
    }


def test_suffix_list_supports_wildcards_exceptions_and_idns(spark, tmp_path):
    suffix_file = tmp_path / "suffixes.dat"
    rules = "// comment\n\nus\nak.us\nk12.ak.us  remark\n*.ck\n!www.ck\n公司.cn\n"
    suffix_file.write_text(rules, encoding="utf-8")
    expected = [
        ("", "", ""),
        ("a.b.ak.us", "b.ak.us", "ak.us"),
        ("a.b.c.ck", "b.c.ck", "c.ck"),
        ("a.b.k12.ak.us", "b.k12.ak.us", "k12.ak.us"),
        ("a.b.unlisted", "b.unlisted", "unlisted"),
        ("a.b.xn--55qx5d.cn", "b.xn--55qx5d.cn", "xn--55qx5d.cn"),
        ("a.b.公司.cn", "b.公司.cn", "公司.cn"),
        ("a.www.ck", "www.ck", "ck"),
        ("ak.us", "ak.us", "ak.us"),
    ]
    hosts_df = spark.createDataFrame([row[:1] for row in expected], "host string")
    result_df = with_domains(hosts_df, read_suffixes(str(suffix_file)))
    assert values(result_df, "host", "domain", "suffix") == expected


def test_prior_is_recovered_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 1500)
    bad_counts = rng.binomial(10, true_rates)
    host_counts = enumerate(bad_counts.tolist())
    rows = [
        (f"h{host:04d}.one.net", page < n)
        for host, n in host_counts
        for page in range(10)
    ]
    result_df = compute_host_reputations(
        spark.createDataFrame(rows, "host string, bad boolean")
    )
    _, means, lower_bounds = map(
        np.array, zip(*values(result_df, "host", "bad_share", "bad_share_low"))
    )
    assert means == pytest.approx((bad_counts + 2) / 20, abs=0.04)
    assert np.mean((means - true_rates) ** 2) < 0.6 * np.mean(
        (bad_counts / 10 - true_rates) ** 2
    )
    assert np.mean(true_rates > lower_bounds) == pytest.approx(0.95, abs=0.025)


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (0.01, 5.0),
        (0.5, 0.5),
        (1.0, 1.0),
        (2.0, 8.0),
        (9.0, 1.0),
        (300.0, 200.0),
    ]
    bound = beta_lower_bound(F.col("alpha"), F.col("beta"), 0.95)
    actual = values(
        spark.createDataFrame(shapes, "alpha double, beta double"), "alpha", bound
    )
    quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    errors = np.array([lower_bound for _, lower_bound in actual]) - quantiles
    assert -0.012 < errors.min() and errors.max() < 0.003


def test_pages_inherit_label_from_matching_document(spark):
    texts = [
        "Fish & chips.\nAre good",
        "Rude",
        "Disputed",
        "Disputed",
        "Unlabelled",
        None,
    ]
    labels = [(0, 1, 0), (1, None, 1), (2, 0, 0), (3, 1, 0), (4, None, None), (5, 0, 1)]
    titles = ["Fish &amp; chips. Are good", "Rude", "Disputed", "Unlabelled", ""]
    rows = [
        (page_id, "", f"<TITLE>{title}</TITLE>") for page_id, title in enumerate(titles)
    ]
    rows.append((5, "", None))
    labelled_df = label_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert [bad for _, bad in values(labelled_df, "page_id", "bad")] == [
        False,
        True,
        *[None] * 4,
    ]


def test_duplicate_documents_use_majority_label(spark):
    texts = ["Mostly good"] * 13 + ["Mostly bad"] * 13
    toxic_flags = [1, *[0] * 12, 0, 1, 1, *[None] * 10]
    labels = [(doc_id, 1, flag) for doc_id, flag in enumerate(toxic_flags)]
    rows = [(0, "", "<title>Mostly good</title>"), (1, "", "<title>Mostly bad</title>")]
    labelled_df = label_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert values(labelled_df, "page_id", "bad") == [(0, False), (1, True)]


def test_empty_input(spark):
    assert classify_urls(pages(spark, {}), rules=[]).isEmpty()

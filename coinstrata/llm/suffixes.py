"""Extract public suffixes and registered domains using rules in Public Suffix List format.

A rule is an exact suffix (``co.uk``), a single-label wildcard (``*.ck``), or a wildcard exception
(``!www.ck``). Exceptions take precedence, then the longest match. If no rule matches, the suffix is
the host's last label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common two-label public suffixes, used when the full list is not provided.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "ne.jp",
    "net.au",
    "org.au",
    "org.uk",
)


def _to_punycode(rule: str) -> str:
    name = rule.removeprefix("!")
    labels = (
        label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
        for label in name.split(".")
    )
    return rule.removesuffix(name) + ".".join(labels)


def read_suffixes(path: str) -> list[str]:
    """Read suffix rules from a file, adding Punycode (``xn--``) forms of non-ASCII names."""
    lines = map(str.split, Path(path).read_text(encoding="utf-8").splitlines())
    rules = {fields[0] for fields in lines if fields and not fields[0].startswith("//")}
    return sorted(rules | set(map(_to_punycode, rules)))


def _count_suffix_labels(site: Column, suffixes: Sequence[str]) -> Column:
    """Count the labels in a site's public suffix, using one set lookup per rule shape."""
    tails_by_shape = defaultdict(list)
    for rule in suffixes:
        is_exception = rule.startswith("!")
        tail = rule.removeprefix("!").removeprefix("*.")
        num_labels = rule.count(".") + 1 - is_exception
        tails_by_shape[is_exception, num_labels, tail.count(".") + 1].append(tail)
    match_exprs = (
        F.when(F.substring_index(site, ".", -num_tail_labels).isin(tails), num_labels)
        for (_, num_labels, num_tail_labels), tails in sorted(
            tails_by_shape.items(), reverse=True
        )
    )
    return F.coalesce(*match_exprs, F.lit(1))


def with_domains(
    hosts: DataFrame, suffixes: Sequence[str] = COMMON_SUFFIXES
) -> DataFrame:
    """Add ``site`` (``host`` without userinfo, port or trailing dot), ``domain`` and ``suffix``.

    An IP address is its own domain and has an empty suffix. A host that is itself a public suffix
    is used as both the domain and the suffix.
    """
    site = F.col("site")
    is_ip = site.rlike(r"^(\[.*\]|[0-9.]+)$")
    num_labels = _count_suffix_labels(site, suffixes)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -count)

    return hosts.withColumn(
        "site", F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip, site).otherwise(take_last_labels(num_labels + 1)),
            "suffix": F.when(is_ip, "").otherwise(take_last_labels(num_labels)),
        }
    )

"""Allowing and blocking pages by URL, without joining them to the rules or the blocklist.

Each URL expands to a few candidate keys: its host and each parent domain, alone and with prefixes
of its path. Rules and blocked domains use the same key format. A Bloom filter cascade over all
pages' keys gives exact membership, so pages are classified without a shuffle, despite host skew.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import as_strings, make_text_udf
from duebook.llm.bloom import build_cascade
from duebook.llm.frames import with_fields

ALLOW, BLOCK = "allow", "block"
# Keys have the format "<kind> <host><path>". A rule's kind is its verdict.
_DOMAIN = "domain"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased.

    Any port or user name is included. The host is empty if the URL is null or has no ``://``.
    """
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    **cascade_options: int,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    A row of ``rules`` (host, path, verdict) matches its host and all subdomains if its path is a
    prefix of the URL's. The longest matching rule wins, and ``rule`` is its host and path. Ties go
    to the longer host, and then to a block. If no rule matches, a page is blocked if its host or a
    parent domain is in ``blocked_domains`` (host), and allowed otherwise.

    Entries with no host, an unknown verdict, or a path that does not start with ``/`` are ignored;
    a null or empty path matches every path. Duplicate entries have no effect. A page without a host
    is allowed. All rows and columns are preserved, except that the four output columns overwrite
    any of the same name. ``pages`` is read twice and must return the same URLs both times.
    ``cascade_options`` are passed to ``build_cascade``.
    """
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict", "host", "path"
    )
    entries = (
        rules.union(blocked_domains.select(F.lit(_DOMAIN), "host", F.lit("")))
        .fillna("", "path")
        .withColumn("host", _ascii_lower("host"))
        .filter(
            (F.col("host") != "")
            & ~F.col("host").contains("/")
            & F.col("path").rlike("^(/|$)")
        )
    )
    max_labels, path_lengths = entries.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    keys = _candidate_keys(max_labels or 1, path_lengths)
    entry_keys = entries.select(F.concat("verdict", F.lit(" "), "host", "path"))
    cascade = build_cascade(entry_keys, parsed.select(keys), **cascade_options)
    with_matches = parsed.withColumn("rule", cascade.members(keys))
    return with_fields(
        with_matches, _resolve_verdict(F.col("rule")), ["rule", "verdict"]
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _candidate_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Generate the keys for a row's ``host`` and ``path`` that could match a list entry.

    Longer hosts come first, and blocks before allows.
    """

    def generate_keys(host: str, path: str) -> Iterator[str]:
        labels = host.rsplit(".", max_labels)[-max_labels:]
        prefixes = [path[:length] for length in path_lengths if length <= len(path)]
        for start in range(len(labels)):
            domain = ".".join(labels[start:])
            yield from (
                f"{kind} {domain}{prefix}"
                for kind in (BLOCK, ALLOW)
                for prefix in prefixes
            )
            yield f"{_DOMAIN} {domain}"

    def url_keys(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys = [
            list(generate_keys(*url))
            for url in zip(as_strings(hosts), as_strings(paths))
        ]
        return pa.array(keys, pa.list_(pa.string()))

    return make_text_udf(url_keys, "array<string>")("host", "path")


def _resolve_verdict(matched_keys: Column) -> Column:
    def rank_match(key: Column, position: Column) -> Column:
        kind, host_path = (F.split(key, " ", 2)[i] for i in (0, 1))
        rule = F.when(kind != _DOMAIN, host_path)
        return F.struct(
            F.length(rule).alias("reach"),
            (-position).alias("precedence"),
            rule.alias("rule"),
            kind.alias("kind"),
        )

    best_match = F.array_max(F.transform(matched_keys, rank_match))
    verdict = F.when(best_match["kind"].isin(BLOCK, _DOMAIN), BLOCK).otherwise(ALLOW)
    return F.struct(best_match["rule"].alias("rule"), verdict.alias("verdict"))

"""Tests for URL filtering against a reference matcher. All hosts and lists are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from duebook.llm.bloom import build_cascade
from duebook.llm.urls import ALLOW, BLOCK, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

RULES = [
    ("test", "/", BLOCK),
    ("a.test", "/en/", ALLOW),
    ("b.a.test", "/e", BLOCK),
    ("b.example", "/de/", ALLOW),
    ("b.example", "/de/", BLOCK),
    ("c.example", "", ALLOW),
]


def collect_verdicts(spark, urls, rules, blocklist, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, enumerate(urls), "page_id long, url string")
    )
    rules = create_df(spark, rules, "host string, path string, verdict string")
    blocklist = create_df(spark, zip(blocklist), "host string")
    result_df = apply_url_rules(
        pages_df.selectExpr("*", "1 AS rule"), rules, blocklist, **options
    )
    assert set(result_df.columns) == {
        *pages_df.columns,
        "host",
        "path",
        "rule",
        "verdict",
    }
    return collect_rows(result_df, "page_id", "host", "path", "rule", "verdict")


def reference_verdict(url, blocklist):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
    *_, verdict, rule = max(
        matching_rules, default=(BLOCK if is_blocklisted else ALLOW, None)
    )
    return host, path, rule, verdict


def test_cascade_of_undersized_bloom_filters_is_exact_on_known_keys(spark):
    keys_df = spark.range(3000).selectExpr("CAST(id AS string) AS key")
    members_df = keys_df.filter("CAST(key AS int) % 7 = 0")
    cascade = build_cascade(
        members_df, keys_df.selectExpr("array(key, '0')"), bits_per_key=4
    )
    assert len(cascade.levels) > 2
    is_member = cascade.contains(pa.array(map(str, range(3000))))
    assert is_member.tolist() == [key % 7 == 0 for key in range(3000)]
    with pytest.raises(ValueError, match="does not fit"):
        build_cascade(members_df, keys_df.selectExpr("array(key)"), max_bytes=100)


def test_verdicts_match_reference_implementation(spark):
    rng = random.Random(1)
    labels = ["a", "b", "B", "c", "xa", "É", "", *map(str, range(9))]
    suffixes = ["test", "TEST", "example", "example:80", "contest"]
    paths = [
        "",
        "/",
        "/e",
        "/en",
        "/en/x y",
        "/EN/",
        "/de/?q=/en/",
        "?=://b.test/",
        "#/de/",
        "/\n",
    ]
    urls = [
        f"x://{'.'.join([*rng.choices(labels, k=rng.randint(0, 3)), rng.choice(suffixes)])}{path}"
        for path in rng.choices(paths, k=3000)
    ]
    urls += [
        None,
        "",
        "a.test/",
        "://",
        "x:///",
        "x://b.a.test/en/",
        "x://b.example/de/",
    ] * 2
    urls.append(f"x://{'a.' * 100_000}test/en/{'p' * 100_000}")
    blocklist = ["c.example", "a.example", *(f"{n}.{n + 1}.example" for n in range(8))]
    ignored_rules = [
        (None, "/", BLOCK),
        ("example", "/", None),
        ("example", "de", BLOCK),
    ]
    rules = [*RULES[:-1], ("C.Example", None, ALLOW), RULES[0], *ignored_rules]

    actual = collect_verdicts(
        spark, urls, rules, [*blocklist, *blocklist, None, ""], bits_per_key=5
    )
    assert_same_rows(
        actual, [(n, *reference_verdict(url, blocklist)) for n, url in enumerate(urls)]
    )
    assert len({row[3:] for row in actual}) == 7


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    assert collect_verdicts(spark, ["x://a.test/p"], [], []) == [
        (0, "a.test", "/p", None, ALLOW)
    ]
    assert collect_verdicts(spark, [], RULES, ["a.example"]) == []

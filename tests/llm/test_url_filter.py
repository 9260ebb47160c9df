"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from claimtide.llm.recipe import URL_RULES
from claimtide.llm.url_filter import apply_url_rules
from claimtide.sources.tables import create_local_table
from tests.llm.support import sorted_rows, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
LONG_PATH = "/es/" + "x" * 1_000_000

CASES = {
    "http://example.com/en/1?x=/#y": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "HTTP://A.WWW.Example.COM/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example-shop.com/en/": ("example-shop.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "http://Éa.net/fr/é": ("Éa.net", "/fr/é", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "x://a.org/http://b.net/es/": ("a.org", "/http://b.net/es/", None, "allow"),
    f"http://net{LONG_PATH}": ("net", LONG_PATH, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, urls):
    return create_local_table(spark, [(url,) for url in urls], "url string")


def test_handles_edge_case_urls_and_invalid_rules(spark):
    pages = with_conflicting_columns(make_pages(spark, [*CASES, *CASES])).withColumn(
        "host", F.lit(1)
    )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "org", "/"),
        ("maybe", "org", "/"),
    ]
    result_df = apply_url_rules(
        pages, create_local_table(spark, [*URL_RULES, *invalid_rules], RULES_SCHEMA)
    )
    assert result_df.columns == [*pages.columns, "path", "rule", "verdict"]
    assert sorted_rows(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == sorted_rows((url, *expected) for url, expected in [*CASES.items()] * 2)


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages = make_pages(spark, ["http://a.org/"])
    empty_rules = create_local_table(spark, [], RULES_SCHEMA)
    assert (
        apply_url_rules(pages, empty_rules, default="block").first().verdict == "block"
    )
    with pytest.raises(ValueError):
        apply_url_rules(pages, empty_rules, default="maybe")


def test_nested_rules_with_skewed_host_match_brute_force(spark, configure):
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(2)

    def sample_host_and_path():
        labels = rng.choices(["a", "b", "a-b", "ab", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/ab"], k=rng.randint(0, 3))
        )

    def find_longest_match(host, path):
        matches = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, 0, "allow", None))[2:]

    rules = [
        (rng.choice(["allow", "block"]), *sample_host_and_path()) for _ in range(150)
    ]
    host_paths = [
        sample_host_and_path() if i % 2 else ("a.b", f"/a/{i}") for i in range(3000)
    ]
    pages = make_pages(spark, [f"http://{host}{path}" for host, path in host_paths])
    result_df = apply_url_rules(pages, create_local_table(spark, rules, RULES_SCHEMA))
    assert sorted_rows(
        result_df.select("host", "path", "verdict", "rule")
    ) == sorted_rows(
        (*host_path, *find_longest_match(*host_path)) for host_path in host_paths
    )
    partition_counts = result_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < len(host_paths) / 6

"""All hostnames in these tests are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, physical_plan
from tillroll.llm import bloom_cascade, url_filter
from tillroll.llm.queries import URL_RULES

PAGES_SCHEMA = "page_id long, url string"


def test_bloom_cascade_is_exact_over_key_universe(spark):
    keys = spark.range(20_000).selectExpr("id % 10 = 0 as listed", "string(id) as key")
    member_keys = keys.filter("listed").select("key")
    cascade = bloom_cascade.build(member_keys, keys.select("key"), 20_000)
    assert len(cascade.levels) > 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 2000
    assert keys.filter(cascade.contains(col("key")) == col("listed")).count() == 20_000
    with pytest.raises(ValueError, match="bytes"):
        bloom_cascade.build(member_keys, keys.select("key"), 20_000, max_bytes=100)


def test_classifies_edge_case_urls_without_join_or_python_udf(spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        (
            "http://WWW.Example.NET/en/1?x#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("x://É.org/fr/\n://a.net/", "É.org", "/fr/\n://a.net/", "org/fr/", "allow"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_conflicting_columns(
        table(spark, ((None, case[0]) for case in cases), PAGES_SCHEMA)
    )
    result = url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), cases)
    assert not re.search("Join|Exchange|Python|Arrow", physical_plan(result))


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def random_host_and_path(max_parts):
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy", k=rng.randrange(max_parts)))

    rules = [
        (*random_host_and_path(4), rng.choice(("allow", "block"))) for _ in range(60)
    ]
    rules += [("a.b", "/", "allow"), ("a.b", "/", "block"), ("b", "/xx", "allow")]
    pages = [random_host_and_path(6) for _ in range(800)]

    def reference_verdict(host, path):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, "block")

    rule_rows = [(host.upper() + path, verdict) for host, path, verdict in rules]
    rule_rows += [(None, "block"), ("/", "block"), ("c/", None)]
    result = url_filter.apply_url_rules(
        table(
            spark,
            enumerate(f"http://{host}{path}" for host, path in pages),
            PAGES_SCHEMA,
        ),
        table(spark, rule_rows, "rule string, verdict string"),
        default="block",
    )
    expected = (
        (page_id, *reference_verdict(*page)) for page_id, page in enumerate(pages)
    )
    assert_same_rows(result.select("page_id", "rule", "verdict"), expected)


def test_handles_empty_pages_or_rules(spark):
    rules = url_filter.create_rule_table(spark, URL_RULES)
    assert not url_filter.apply_url_rules(
        table(spark, [], PAGES_SCHEMA), rules
    ).collect()
    pages = table(spark, [(1, "http://a.net/")], PAGES_SCHEMA)
    result = url_filter.apply_url_rules(pages, url_filter.create_rule_table(spark, []))
    assert_same_rows(result.select("rule", "verdict"), [(None, "allow")])

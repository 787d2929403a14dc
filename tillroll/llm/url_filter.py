"""Allow or block pages by host and path rules, without joining the pages to the rules.

A rule's *key* is its host followed by its path, and its *shape* is its host label count and path
length. A page has one candidate key per shape: the host suffix and path prefix of those sizes.
The candidate keys of all pages form the universe of a Bloom filter cascade, which determines
exactly which of them are rules. A second cascade, over the rules alone, identifies the blocking
rules. Only built-in Spark functions are used.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tillroll.llm import bloom_cascade
from tillroll.storage.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (``rule``, ``verdict``) pairs; read long lists from files."""
    entries = array(*(struct(lit(rule), lit(verdict)) for rule, verdict in rules))
    typed_entries = entries.cast("array<struct<rule: string, verdict: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_bytes: int = bloom_cascade.MAX_BYTES,
) -> DataFrame:
    """Add ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and ``verdict``.

    ``rules`` has a ``rule`` like ``example.net/en/`` and a ``verdict``, allow or block; other rows
    are ignored. A rule matches its host and all subdomains by path prefix. The longest matching
    rule wins, with ties broken by the longer host; a rule listed with both verdicts blocks.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and
    the path continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    ``pages`` is read twice and must return the same URLs each time. Duplicate pages are each
    evaluated, empty input gives empty output, and existing columns with an output column's name
    are overwritten.
    """
    rules = _normalise_rules(rules)
    shapes = rules.select("labels", "path_length").distinct().collect()
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    keys = _keys(col("host"), col("path"), shapes)

    rule_keys = rules.select("key")
    universe = parsed_pages.select(explode(keys).alias("key"))
    max_keys = pages.count() * len(shapes)
    rule_filter = bloom_cascade.build(rule_keys, universe, max_keys, max_filter_bytes)
    block_filter = bloom_cascade.build(
        rules.filter("blocks").select("key"), rule_keys, rules.count(), max_filter_bytes
    )

    def precedence(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    rule = array_max(transform(F.filter(keys, rule_filter.contains), precedence))["key"]
    verdict = when(isnull("rule"), default).when(
        block_filter.contains(col("rule")), BLOCK
    )
    return parsed_pages.withColumn("rule", rule).withColumn(
        "verdict", verdict.otherwise(ALLOW)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules and return each one's ``key``, shape and ``blocks`` flag."""
    host, path = (regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2))
    valid_rules = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
    grouped_rules = valid_rules.groupBy(
        concat(_lower_ascii(host), path).alias("key"),
        array_size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )
    return checkpoint(
        grouped_rules.agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _keys(host: Column, path: Column, shapes: Iterable[tuple[int, int]]) -> Column:
    """Return a page's candidate key for each rule shape (host label count, path length)."""

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape[0])
        return concat(domain, left(path, shape[1]))

    return transform(
        lit(sorted(map(list, shapes))).cast("array<array<int>>"), build_key
    )

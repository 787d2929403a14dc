"""Small test corpora. All texts, names and numbers are synthetic."""

import random

from pyspark.sql.functions import create_map, lit

from tillroll.storage.workspace import checkpoint

DOCUMENTS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ly", "sh"),
    "de": ("sch", "ung", "keit", "ä", "ß", "pf"),
    "ru": ("ст", "ов", "ый", "щ", "ж", "ли"),
}

# Names the operators use for output or temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "SCORE",
    "row",
    "hash",
    "digest",
    "label",
    "serial",
    "whole",
    "spans",
    "rule",
    "shard",
)
CONFLICTING_COLUMNS += (
    "_results",
    "_digest",
    "_row",
    "_added",
    "_findings",
    "_salt",
    "_block",
    "a.`b",
)


def table(spark, records, schema=DOCUMENTS_SCHEMA):
    return checkpoint(spark.createDataFrame(list(records), schema).coalesce(3))


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: create_map(lit(1), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def generate_text(seed, num_words=60, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def edge_case_documents():
    """Return rows covering nulls, empty and very long texts, extreme ids and duplicate rows/ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, generate_text(1)),
        (None, None),
        (4, generate_text(2)),
        (4, generate_text(2)),
        (4, generate_text(3)),
        (-(2**63), "\0 😀 e\u0301 \u00a0 日本語"),
        (2**63 - 1, generate_text(4, 70_000)),
        (5, "x" * 200_000),
    ]

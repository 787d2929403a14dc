"""All addresses, numbers and identifiers in these tests are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_documents, table
from tests.support.compare import assert_same_rows, rows
from tillroll.llm import personal_data
from tillroll.llm.recognizers import find_pii_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+-( é0٣",
    "a@b.c",
    "@x.y",
    "1.2",
    ".0255",
    ".256",
    "+1 555",
    "4242 4242",
    "0000",
]


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = re.sub("[^0-9]", "", candidate)
        luhn = "".join(
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(map(int, luhn)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_pii_spans_match_reference_regexes(text):
    assert find_pii_spans(text) == reference_spans(text)


def test_detects_and_validates_each_pii_kind():
    text = "😀 a@b.io 10.0.0.255, 1.2.3.256, 4242-4242-4242-4242, 4242424242424241, "
    text += "+1 (555) 555-0100"
    assert find_pii_spans(text) == [
        ("email", 2, 8),
        ("ip", 9, 19),
        ("card", 32, 51),
        ("phone", 71, 88),
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@a", "+1", "a-", "a@b.c "])
def test_candidate_scan_is_not_quadratic_on_repetitive_input(unit):
    start_time = time.process_time()
    list(personal_data._iter_candidate_spans(unit * 100_000))
    assert time.process_time() - start_time < 5


@pytest.fixture(scope="module")
def chained(spark):
    """Build a corpus that needs two bootstrapping rounds.

    Seed matches support one context pattern, and the identifiers it discovers support a
    second. A third pattern matches too few seeds to be accepted.
    """
    texts = [f"Please reach me at user{n}@example.com today" for n in range(30)]
    texts += [
        f"{prefix} @handle_{n} today"
        for n in range(6)
        for prefix in ("Or me at", "My alias:")
    ]
    texts += [
        "My alias: QX-99812.",
        "Ask QX-99812 or me at noon",
        "See part a@example.com",
    ]
    texts += [f"See part AB-{n}000 here" for n in range(20)]
    texts += ["Copied from one@example.com", "Copied from ZZ-123456"] * 30
    return table(spark, enumerate(texts))


def get_discovered_identifiers(spans_df):
    return {
        row.text[start:end]
        for row in spans_df.collect()
        for kind, start, end in row.spans
        if kind == personal_data.DISCOVERED_KIND
    }


def test_each_bootstrap_round_propagates_confidence_one_hop(chained):
    handles = {f"@handle_{n}" for n in range(6)}
    options = {"min_confidence": 0.5}
    assert (
        get_discovered_identifiers(personal_data.find(chained, rounds=1, **options))
        == handles
    )
    assert get_discovered_identifiers(
        personal_data.find(chained, **options)
    ) == handles | {"QX-99812"}
    patterns, _ = personal_data.bootstrap_patterns(
        personal_data.extract_mentions(chained), rounds=1
    )
    confidence = {row.pattern: float(row.confidence) for row in patterns.collect()}
    assert confidence == pytest.approx(
        dict.fromkeys(["at _", "me at _", "at _ today"], 30 / 37)
    )


def test_redacts_seed_and_discovered_spans_without_broadcast(
    spark, chained, large_data
):
    docs = chained.union(
        table(spark, [(None, "Call +4242 4242 4242 now"), (None, None)])
    )
    texts = {
        row.text for row in personal_data.redact(docs, min_confidence=0.5).collect()
    }
    assert texts >= {
        "Please reach me at [EMAIL] today",
        "Ask [IDENTIFIER] or me at noon",
        "Copied from ZZ-123456",
        "Call [PHONE] now",
        None,
    }


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs):
    assert rows(personal_data.find(odd_docs).select("spans")) == [([],)] * 11
    redacted = personal_data.redact(odd_docs)
    assert redacted.columns == odd_docs.columns
    assert_same_rows(redacted.select("doc_id", "text"), edge_case_documents())
    assert not personal_data.find(no_docs).collect()

import random
import re
from itertools import combinations
from unittest.mock import patch

import pandas as pd
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import edge_case_documents, generate_text, table
from tests.support.compare import assert_same_rows, physical_plan, rows
from tillroll.llm import queries, simhash


def plain_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def within(values, radius):
    return [
        (a, b) for a, b in combinations(set(values), 2) if (a ^ b).bit_count() <= radius
    ]


def reference_cluster_ids(hashes):
    components = connected_components(hashes.values(), within(hashes.values(), 3))
    return {
        n: min(m for m in hashes if hashes[m] in components[h])
        for n, h in hashes.items()
    }


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "one\x0bTWO", "a b c d", "É\u00a0b c\x1cd e", "a b " * 40_000],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_ball_search_matches_brute_force_components(spark, radius):
    rng = random.Random(radius)

    def flip_bits(centre, flips, bits=64):
        return centre ^ sum(1 << bit for bit in rng.sample(range(bits), flips))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values = {
        flip_bits(centre, flips)
        for centre in centres
        for flips in (0, radius, radius + 1)
    }
    values |= {flip_bits(centres[-1], rng.randint(1, 7), bits=20) for _ in range(200)}
    df = table(
        spark, ((to_signed_int64(value),) for value in values), "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(simhash.find_near_duplicate_edges(df, radius))
    ]
    assert all(0 < (a ^ b).bit_count() <= radius for a, b in edges)
    assert connected_components(values, edges) == connected_components(
        values, within(values, radius)
    )


def test_finds_all_edges_with_multiple_buckets_per_task(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_VARIANTS_AT_ONCE", 2_000)
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for centre in centres
    ]
    df = table(
        spark,
        ((to_signed_int64(value),) for value in centres + neighbours),
        "fingerprint long",
    )
    edges = simhash.find_near_duplicate_edges(df, max_tasks=4)
    assert "Sort [bucket" in physical_plan(edges)
    actual_pairs = {frozenset((a % 2**64, b % 2**64)) for a, b in rows(edges)}
    assert actual_pairs == set(map(frozenset, zip(centres, neighbours)))


def test_components_use_min_doc_id_without_broadcast(spark, large_data):
    documents = [
        (900 - n, f"{generate_text(n % 4, 200)} {generate_text(n, n % 9)}")
        for n in range(120)
    ]
    documents += [(n, "hot copy") for n in range(60)] + [(-1, None), (-2, "")]
    hashes = {doc_id: plain_fingerprint(text) for doc_id, text in documents}
    cluster_ids = reference_cluster_ids(hashes)
    assert len(set(cluster_ids.values())) < len(set(hashes.values())) - 10
    assert_same_rows(
        simhash.find_near_duplicate_groups(table(spark, documents)),
        (
            (n, to_signed_int64(hashes[n]), cluster_ids[n], cluster_ids[n] == n)
            for n in hashes
        ),
    )


def test_near_duplicates_job_matches_brute_force_on_sample_corpus(spark, data_root):
    documents = pd.read_parquet(data_root / "sf0.001" / "documents.parquet")
    hashes = dict(zip(documents.doc_id, map(plain_fingerprint, documents.text)))
    cluster_ids = reference_cluster_ids(hashes)
    assert_same_rows(
        queries.near_duplicates(spark, str(data_root / "sf0.001")),
        ((n, f"{hashes[n]:016x}", cluster_ids[n], cluster_ids[n] == n) for n in hashes),
    )


def test_deduplication_keeps_one_full_row_per_component(odd_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    expected = {
        doc for doc in edge_case_documents() if doc[0] == 1 or (doc[1] or "").strip()
    }
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_corpus_has_no_components(no_docs):
    assert not simhash.find_near_duplicate_groups(no_docs).collect()


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("aBé \n\x0b\x1c\x85", max_size=40), st.integers(1, 9))
def test_fingerprint_is_independent_of_chunk_size(text, chunk_size):
    with patch("tillroll.llm.words.STRETCH_BYTES", chunk_size):
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)

import json
import random
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import edge_case_documents, generate_text, table
from tillroll.llm import packing, tokenizing

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x7f\x85\u00a0\u2003\u3000aZé9.,!?'日😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizing.default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.Encoder(tokenizer.to_str())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, tokenizer, texts):
    result = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert result == [reference_token_ids(tokenizer, text) for text in texts]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + [" "] * 6)).map("".join)
        | st.text()
    )
)
def test_cached_token_ids_match_tokenizer(encoder, tokenizer, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + [" "] * 6)).map("".join)),
    st.integers(1, 9),
)
def test_token_ids_are_independent_of_segment_boundaries(
    encoder, tokenizer, texts, size
):
    with patch("tillroll.llm.words.STRETCH_BYTES", size):
        assert_matches_tokenizer(encoder, tokenizer, texts)


def test_token_ids_are_correct_after_cache_overflow(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 50)
    for seed in range(4):
        assert_matches_tokenizer(encoder, tokenizer, [generate_text(seed, 300), ""])


def test_bpe_merges_match_tokenizer_for_concatenated_tokens(encoder, tokenizer):
    rng = random.Random(0)
    tokens = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    alpha_tokens = [token.strip() for token in tokens if token.strip().isalpha()]
    compounds = [
        "".join(rng.choices(alpha_tokens, k=rng.randint(2, 4))) for _ in range(20_000)
    ]
    assert encoder._ranks
    assert_matches_tokenizer(
        encoder, tokenizer, [" ".join(alpha_tokens + compounds), "\n".join(compounds)]
    )


def test_encoding_matches_tokenizer_for_every_bmp_character_in_a_word(
    encoder, tokenizer
):
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    assert_matches_tokenizer(
        encoder, tokenizer, [" ".join(f"a{char}s" for char in chars)]
    )


@pytest.mark.parametrize(
    ("merges", "tokens"),
    [
        (["b c", "a b"], ["ab", "bc"]),
        (["b c", "a b", "ab c"], ["bc", "ab", "abc"]),
    ],
    ids=["ids out of order", "a token that its own text never reaches"],
)
def test_token_ids_are_correct_for_rank_incompatible_vocabulary(
    tokenizer, merges, tokens
):
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    base_tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: token_id for token_id, token in enumerate(base_tokens + tokens)
    }
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    config_json = json.dumps(config)
    assert_matches_tokenizer(
        tokenizing.Encoder(config_json), Tokenizer.from_str(config_json), ["abc cabc"]
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(tokenizing.default_tokenizer_path()).with_name("word_bpe_49k.json")
    word_bpe = Tokenizer.from_file(str(path))
    assert_matches_tokenizer(
        tokenizing.Encoder(word_bpe.to_str()), word_bpe, ["It's  A Test.", ""]
    )


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    windows = packing.OpenWindows(20, max_padding=1)
    fill_levels = Counter()

    def sum_of_squares(levels):
        return sum(n * n for level, n in Counter(levels.values()).items() if level < 20)

    for size in (rng.randint(1, 20) for _ in range(400)):
        candidates = [
            window for window, fill in fill_levels.items() if fill + size <= 20
        ] + ["new"]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({window: size}))
            for window in candidates
        )
        window, offset, num_placed = windows.place(size)
        assert (offset, num_placed) == (fill_levels[window], size)
        fill_levels[window] += size
        assert sum_of_squares(fill_levels) == min_cost


def test_padding_stays_low_even_if_no_two_documents_fit_together():
    windows = packing.OpenWindows(100, max_padding=0.05)
    for _ in range(2000):
        remaining = 55
        while remaining:
            remaining -= windows.place(remaining)[2]
    assert (
        windows.filled == 2000 * 55 and windows.filled / (100 * windows.opened) > 0.94
    )


@pytest.mark.parametrize("max_padding", [0, 0.05])
def test_padding_is_bounded_for_small_inputs(spark, max_padding):
    docs = table(spark, ((n, " a" * 54) for n in range(30))).coalesce(1)
    pieces = packing.pack(docs, window=100, max_padding=max_padding).collect()
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) == 30 * 55
    assert num_sequences - 30 * 55 / 100 <= max_padding * num_sequences + 1


def test_pieces_reconstruct_documents_and_fill_sequences_contiguously(spark, tokenizer):
    texts = dict(
        enumerate(
            [
                None,
                "",
                generate_text(0, 900),
                *(generate_text(n, n % 37) for n in range(600)),
            ]
        )
    )
    pieces = packing.pack(table(spark, texts.items()), window=64).coalesce(1)
    sequences = {
        row.sequence_id: row
        for row in packing.build_sequences(pieces, window=64).collect()
    }
    tokens_by_doc = defaultdict(list)
    used_offsets = defaultdict(list)
    for piece in sorted(pieces.collect()):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
        used_offsets[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    assert tokens_by_doc == {
        doc_id: reference_token_ids(tokenizer, text) + [1]
        for doc_id, text in texts.items()
    }
    for sequence_id, row in sequences.items():
        assert (
            sorted(used_offsets[sequence_id]) == list(range(row.length))
            and row.length <= 64
        )
        assert len(row.ids) == 4 * (row.length if row.length.bit_count() == 1 else 64)
        assert not any(row.ids[4 * row.length :])
    assert sum(map(len, tokens_by_doc.values())) > 0.94 * 64 * len(sequences)


def test_packs_all_edge_case_documents(odd_docs, no_docs, tokenizer):
    pieces = packing.pack(odd_docs).collect()
    expected = [
        (doc_id, len(reference_token_ids(tokenizer, text)) + 1)
        for doc_id, text in edge_case_documents()
    ]
    assert Counter((p.doc_id, p.doc_tokens) for p in pieces if not p.start) == Counter(
        expected
    )
    assert sum(piece.length for piece in pieces) == sum(size for _, size in expected)
    assert not packing.build_sequences(packing.pack(no_docs)).collect()

"""Turn texts into token ids inside a task."""

import json
import os
import re
import string
from functools import cached_property
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm.words import chunks, distinct, split_long_text, to_utf8_bytes

_CACHED_WORDS = 100_000
_CACHED_BYTES = 16 * 2**20
_WORDS_PER_CALL = 4000
_SENTENCE_MARKS = ".,:;!?"
_SPACE_AFTER_VISIBLE = re.compile(rb"(?<=[!-~])[ \t\n\r]")
# Latin, Greek, Cyrillic, kana, Han and Hangul signs that all versions of Unicode count as letters.
_SETTLED_LETTERS = "À-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁぁ-ゖァ-ヺ一-龥가-힣"
_PLAIN_WORD = f"^[ \n]?[!-~{_SETTLED_LETTERS}]+$"
# The pieces into which byte-level tokenizers cut plain words; a null character parts two words.
_PLAIN_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?[0-9]+| ?[[:punct:]]+|\n"
# Merging by rank takes quadratic time, so longer words are left to the tokenizer itself.
_PLAIN_WORD_BYTES = 200


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Gives exactly the ids of a ``tokenizers`` definition, adding no special tokens.

    A plain byte-level tokenizer never merges across the start of a word. Its texts are therefore
    cut into words, and a word is only tokenised if a bounded cache doesn't hold it yet. New words
    of common characters are merged by ``tiktoken``, which is about three times as fast, provided
    that the vocabulary is one for which both libraries must agree.

    The definition is examined when an encoder is made, so make one and send it to the tasks.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._definition = definition
        self._by_words = _respects_word_boundaries(parsed)
        self._ranks = _build_merge_ranks(parsed, tokenizer) if self._by_words else None
        self._added = "|".join(
            re.escape(token["content"]) for token in parsed["added_tokens"]
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_PLAIN_PIECE,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if not self._by_words:
            return [self._encode(text) for text in texts.to_pylist()]
        by_text = [
            list(split_long_text(text, _SPACE_AFTER_VISIBLE))
            for text in to_utf8_bytes(texts)
        ]
        parts = list(chain.from_iterable(by_text))
        runs = (parts[run] for run in chunks(pa.array(parts, pa.binary())))
        encoded = chain.from_iterable(map(self._encode_by_words, runs))
        return [np.concatenate(list(islice(encoded, len(own)))) for own in by_text]

    def _encode_by_words(self, texts: list[bytes]) -> list[np.ndarray]:
        words, text_ends = _split_into_words(texts)
        known, places = distinct(pa.concat_arrays([self._words, words]))
        places = places[len(self._words) :]
        new = known[len(self._words) :]
        calls = (
            new[at : at + _WORDS_PER_CALL] for at in range(0, len(new), _WORDS_PER_CALL)
        )
        self._words, self._ids = known, pa.concat_arrays(
            [self._ids, *map(self._word_ids, calls)]
        )
        ids = self._ids.take(places)
        if len(known) > _CACHED_WORDS or known.nbytes > _CACHED_BYTES:
            frequent = np.flatnonzero(np.bincount(places) > 1)
            self._words, self._ids = self._words.take(frequent), self._ids.take(
                frequent
            )
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_ends])[
            :-1
        ]

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """A list of ids for each word."""
        if self._ranks is None:
            return self._tokenised(words)
        short = pc.less_equal(pc.binary_length(words), _PLAIN_WORD_BYTES)
        plain = pc.and_(short, pc.match_substring_regex(words, _PLAIN_WORD)).to_numpy(
            False
        )
        if self._added:
            plain &= ~pc.match_substring_regex(words, self._added).to_numpy(False)
        both = [
            self._tokenised(words.filter(~plain)),
            self._merged(words.filter(plain)),
        ]
        return pa.concat_arrays(both).take(
            plain.argsort(stable=True).argsort(stable=True)
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        joined = "\0".join(words.to_numpy(zero_copy_only=False))
        return self._share_out(self._merger.encode_to_numpy(joined), words)

    def _tokenised(self, words: pa.Array) -> pa.Array:
        [encoding] = self._tokenizer.encode_batch_fast(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        return self._share_out(np.array(encoding.ids, np.uint32), words)

    def _share_out(self, ids: np.ndarray, words: pa.Array) -> pa.Array:
        """Give the ids of consecutive words to each, by the bytes that they stand for."""
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        return pa.ListArray.from_arrays(np.append(0, ends), ids)


def _build_merge_ranks(
    definition: dict, tokenizer: Tokenizer
) -> dict[bytes, int] | None:
    """The id of each token's bytes, or None if merging by lowest id could give other ids.

    The tokenizer joins only listed pairs, in their order; merging by rank joins any two neighbours
    that spell a token, lowest id first. If every token is tokenised as itself, the only neighbours
    that ever spell it are its listed pair. If ids also rise with the list, both merge alike.
    """
    model = definition["model"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if (
        model.get("ignore_merges")
        or any(earlier >= later for earlier, later in pairwise(ids))
        or any(len(tokenizer.model.tokenize(token)) > 1 for token in merged)
    ):
        return None
    # A visible byte is spelt by its own Latin-1 sign, and the others by the signs from 256 on.
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    as_bytes = dict(enumerate(hidden, 256))
    tokens = chain((token for token in model["vocab"] if len(token) == 1), merged)
    return {
        token.translate(as_bytes).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _respects_word_boundaries(definition: dict) -> bool:
    """Whether the tokenizer is byte-level BPE with no step that looks across white space."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all(
                "!" <= sign <= "~" and sign not in _SENTENCE_MARKS
                for sign in token["content"]
            )
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _build_boundary_table() -> np.ndarray:
    """For each pair of bytes: 1 if no token spans the pair, 2 if one starts at it, otherwise 0."""
    first, second = np.indices((256, 256))
    after_visible = (first > 0x20) & (first < 0x7F) & np.isin(second, list(b" \t\n\r"))
    after_letter = np.isin(first, list(string.ascii_letters.encode()))
    at_mark = after_letter & np.isin(second, list(_SENTENCE_MARKS.encode()))
    # A space belongs to the word after it. 0xC2 and 0xE1 to 0xE3 may start more white space.
    at_space = (
        (first == 0x20) & (second > 0x20) & ~np.isin(second, (0xC2, 0xE1, 0xE2, 0xE3))
    )
    return ((after_visible | at_mark) + 2 * at_space).astype(np.uint8).ravel()


_SAFE_CUTS = _build_boundary_table()


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at all safe places, and how many of these words end with each text."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    pairs = _SAFE_CUTS.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = pairs == 2
    cut[ends - 1] = False
    cut[1:-1] |= pairs == 1
    cut[ends] = True
    offsets = np.flatnonzero(cut).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, ends[1:])

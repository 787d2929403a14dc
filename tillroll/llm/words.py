"""Cut texts into words and character n-grams inside a task, many texts at a time."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20
STRETCH_BYTES = 2**16

_WHITE_SPACE = re.compile(rb"\s")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts, each of at most ``size`` bytes beyond its first text.

    Working a chunk at a time bounds a task's memory by the chunk and the longest single text.
    """
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    yield from (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))
    release_memory()


def release_memory() -> None:
    """Hand Arrow's free pages back, which a worker would otherwise carry into its next tasks."""
    pa.default_memory_pool().release_unused()


def split_long_text(
    text: bytes, cut_before: re.Pattern = _WHITE_SPACE
) -> Iterator[bytes]:
    """A text in one or more parts, each ending at the first cut past ``STRETCH_BYTES``.

    Words take many times the memory of their text, so a long text is taken apart bit by bit.
    """
    start = 0
    while cut := cut_before.search(text, start + STRETCH_BYTES):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """A chunk's texts in parts of bounded total size: the number of each part's text, the parts.

    Unless one of them is longer than a chunk, the texts are a single portion as they are.
    """
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= CHUNK_BYTES:
        yield np.arange(len(texts)), texts
        return
    parts = [list(split_long_text(text)) for text in to_utf8_bytes(texts)]
    source = np.repeat(np.arange(len(texts)), list(map(len, parts)))
    parts = pa.array(chain.from_iterable(parts), pa.string())
    for run in chunks(parts, CHUNK_BYTES):
        yield source[run], parts[run]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text."""
    return texts.cast(pa.binary()).to_pylist()


def split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All runs between ASCII white space, in order: the number of each one's text, and the runs."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)
    return pc.list_parent_indices(lists).filter(filled).to_numpy(), words.filter(filled)


def split_letter_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Like :func:`split`, for the lower-cased runs of letters and their marks in any script."""
    return split(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\s]+", " "))


def distinct(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words, and the place of each given word among them."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = values * _ODD
    values ^= values >> np.uint64(32)
    values *= _ODD
    values ^= values >> np.uint64(29)
    return values


class SubwordHasher:
    """Hashes of words and of their character n-grams, with a space before and after each word."""

    def __init__(self, words: pa.Array):
        padded = "".join([f" {word} " for word in words.to_numpy(zero_copy_only=False)])
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        self._codes = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self._starts = np.cumsum(lengths) - lengths
        self._word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)

    def whole(self) -> np.ndarray:
        """A hash of each word."""
        places = (np.arange(len(self._codes)) - self._starts[self._word]).astype(
            np.uint64
        )
        return np.add.reduceat(
            mix_hash64(places << np.uint64(32) | self._codes), self._starts
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Every n-gram of ``length`` characters but a lone space: its word's number, its hash."""
        count = max(len(self._codes) - length + 1, 0)
        hashes = np.full(count, length, np.uint64)
        for step in range(length):
            hashes *= _ODD
            hashes += self._codes[step : step + count]
        word = self._word[:count]
        inside = (
            word == self._word[length - 1 :] if length > 1 else self._codes != ord(" ")
        )
        return word[inside], mix_hash64(hashes[inside])

"""Word-level tokenization cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlight.llm.batches import flatten, iter_slices, to_binary

# Byte-level BPE pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SLICE_BYTES = 8 << 20
MAX_CACHE_BYTES = 40 << 20


class WordCache:
    """Encodes texts, caching the packed token ids that ``encode_words`` returns for each word.

    Texts are split only where ``SPLIT_PATTERN`` would split them regardless of context, so the ids
    match those from encoding the whole text. The cache is cleared when it exceeds
    ``MAX_CACHE_BYTES``.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], pa.Array]):
        self._encode_words = encode_words
        self._is_cut = _build_boundary_table()
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text in a binary column."""
        data, offsets = flatten(texts)
        chunks = [pa.array([], pa.binary())]
        for start, stop in iter_slices(offsets, SLICE_BYTES):
            bounds = offsets[start : stop + 1]
            chunks.append(
                self._encode_slice(data[bounds[0] : bounds[-1]], bounds - bounds[0])
            )
        return pa.concat_arrays(chunks)

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten(self._look_up(words.dictionary).take(words.indices))
        return to_binary(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        # Arrow rehashes the value set on every call, so use the small input for it, not the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        encoded = self._encode_words(
            cache_misses.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_indices)


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a word boundary between them.

    A boundary occurs before ASCII whitespace, unless the preceding byte could also end a whitespace
    character, and between an ASCII letter and a following ASCII non-letter.
    """
    characters = [chr(code) for code in range(ord("\N{IDEOGRAPHIC SPACE}") + 1)]
    byte = np.arange(256)
    ends_space = np.isin(
        byte, [char.encode()[-1] for char in characters if char.isspace()]
    )
    is_space = np.isin(byte, list(b" \t\n\v\f\r"))
    is_letter = np.array(
        [char.isascii() and char.isalpha() for char in characters[:256]]
    )
    is_boundary = np.outer(~ends_space, is_space) | np.outer(
        is_letter, (byte < 128) & ~is_letter
    )
    return is_boundary.ravel()

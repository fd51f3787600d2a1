"""Byte-level BPE encoding (longest match with backtracking) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. The encoder therefore never runs merges over the text. It takes the longest token
that a pyahocorasick automaton matches at the current position and that is compatible with the
previous token, and backtracks if there is none. Only one such sequence reaches any position, so no
position is entered twice and the running time is linear in the length of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    get,
    lit,
    raise_error,
    split,
    transform,
    when,
)

from cartlight.llm.batches import flatten, cache_per_worker, temp_column_name, to_binary
from cartlight.llm.corpus import text_bytes
from cartlight.llm.word_cache import SPLIT_PATTERN, WordCache
from cartlight.session import set_defaults

MAX_CACHED_PAIRS = 400_000
NO_MERGE = 1 << 62

_BEYOND_LATIN_1 = chr(256)


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec in which a token's id is its merge rank. Lower ranks merge first."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column without a shuffle. Null or empty text gives an empty array.

        Each match of ``SPLIT_PATTERN`` is encoded separately, and there are no special tokens.
        """
        spark, ranks = docs.sparkSession, self.ranks
        set_defaults(spark)
        cache = cache_per_worker(
            spark, lambda: WordCache(BacktrackingEncoder(ranks).encode_words)
        )

        def encode_batch(texts: pa.Array) -> pa.Array:
            data, offsets = flatten(cache().encode(texts))
            return pa.ListArray.from_arrays(
                (offsets // 4).astype(np.int32), data.view("<i4")
            )

        # Marked nondeterministic only so the optimizer does not rerun it for each use of the ids.
        encode_udf = arrow_udf(encode_batch, "array<int>").asNondeterministic()
        return docs.withColumn("token_ids", encode_udf(text_bytes()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column.

        Null decodes to empty bytes, and an unknown id raises an error. No Python UDF is needed
        because the vocabulary is a constant array of Latin-1 strings.
        """
        by_id = {rank: token.decode("latin-1") for token, rank in self.ranks.items()}
        joined = _BEYOND_LATIN_1.join(
            by_id.get(rank, "") for rank in range(max(by_id) + 1)
        )
        vocab = split(lit(joined), _BEYOND_LATIN_1)
        tokens = transform(coalesce("token_ids", array()), lambda idx: get(vocab, idx))
        tmp = temp_column_name()
        error = raise_error("token_ids holds an id that has no token")
        text = when(~array_contains(tmp, ""), array_join(tmp, "")).otherwise(error)
        decoded_df = df.withColumn(tmp, tokens).withColumn(
            "decoded", F.encode(text, "ISO-8859-1")
        )
        return decoded_df.drop(tmp)


class BacktrackingEncoder:
    """BPE encoder for strings. Bytes are stored as Latin-1 so that the automaton can match them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._survive_merging)
        self._reach = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # Map each trie path to the longest token it starts with. Sorting visits prefixes first.
        self._longest = {"": ""}
        for token in sorted(self._ranks):
            prefix_len = (
                self._automaton.longest_prefix(token) if len(self._automaton) else 0
            )
            for end in range(prefix_len + 1, len(token)):
                self._longest[token[:end]] = self._longest[token[:prefix_len]]
            self._longest[token] = token
            self._automaton.add_word(token)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. A piece found in the vocabulary becomes a single token."""
        tokens = []
        for match in self._pieces(text):
            piece = match.encode().decode("latin-1")
            tokens += [piece] if piece in self._ranks else self._tokens(piece)
        return list(map(self._ranks.__getitem__, tokens))

    def encode_words(self, words: list[bytes]) -> pa.Array:
        """Return each word's token ids, packed as little-endian 32-bit integers."""
        encoded = (self.encode(word.decode(errors="replace")) for word in words)
        token_ids = pa.array(encoded, pa.list_(pa.int32()))
        return to_binary(token_ids.values.to_numpy(), token_ids.offsets.to_numpy())

    def _tokens(self, piece: str) -> list[str]:
        longest_token = self._longest
        match_length = self._automaton.longest_prefix
        tokens, pos = [""], 0
        while window := piece[pos : pos + self._reach]:
            token = longest_token[window[: match_length(window)]]
            while not self._compatible(tokens[-1], token):
                while not (token := longest_token[token[:-1]]):
                    token = tokens.pop()
                    pos -= len(token)
            tokens.append(token)
            pos += len(token)
        return tokens[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as these two tokens. ``left`` may be empty."""
        parts = list(left + right)
        boundary = len(left)
        get_rank = self._ranks.get
        ranks = [
            get_rank(first + second, NO_MERGE) for first, second in pairwise(parts)
        ]
        while (min_rank := min(ranks, default=NO_MERGE)) != NO_MERGE:
            merge_idx = ranks.index(min_rank)
            if merge_idx + 1 == boundary:
                return False
            boundary -= merge_idx < boundary
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                ranks[i] = get_rank(parts[i] + parts[i + 1], NO_MERGE)
        return len(parts) == 1 + bool(left)

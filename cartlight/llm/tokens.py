"""Tokenise a corpus into a single stream of token ids, in document order."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id, xxhash64

from cartlight.llm.batches import BLOCK_BYTES, flatten, cache_per_worker, to_binary
from cartlight.llm.corpus import stage_to_scratch, text_bytes
from cartlight.llm.word_cache import SPLIT_PATTERN, WordCache
from cartlight.operators.ordering import sum_preceding_ranges
from cartlight.operators.sharding import task_count
from cartlight.session import set_defaults

# Delimiters between the words in one encoder call, and between the pieces of an oversized word.
# They cannot occur inside a word, because words are split after a letter.
_WORD_END, _PIECE_END = "Z\0", "Z\1"
# The encoder's regex engine cannot look ahead over a very long run of whitespace. No lookahead is
# needed when the run is at the end of a piece.
_PIECE_PATTERN = rf"\s++$|{SPLIT_PATTERN}"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with ids in merge order, plus the EOS token id."""

    ids: dict[bytes, int]
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(cls, path: str, end_id: int) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. The file does not need to be available on executors.

        Token ids match that library's output, except that special tokens in the input are encoded
        as ordinary text. Merges are applied by ``tiktoken``, which is several times faster.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        splitter = config["pre_tokenizer"] or {}
        special_tokens = {
            token["content"] for token in config["added_tokens"] if token["special"]
        }
        is_plain = splitter.get("use_regex", True) and not splitter.get(
            "add_prefix_space"
        )
        if config["normalizer"] or splitter.get("type") != "ByteLevel" or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids) or len(special_tokens) < len(
            config["added_tokens"]
        ):
            raise ValueError(
                f"the ids of {path} do not follow from the order of its merges"
            )
        unicode_to_byte = _build_byte_unicode_map()
        ids = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        return cls(
            ids,
            end_id,
            np.dtype("<u2" if max(end_id, *ids.values()) < 1 << 16 else "<u4"),
        )

    def word_encoder(self) -> Callable[[list[bytes]], pa.Array]:
        """Return a function that encodes each word in a list as packed token ids."""
        word_end_id = max(self.ids.values()) + 1
        delimiters = {_WORD_END: word_end_id, _PIECE_END: word_end_id + 1}
        encoding = tiktoken.Encoding(
            "words",
            pat_str=_PIECE_PATTERN,
            mergeable_ranks=self.ids,
            special_tokens=delimiters,
        )

        def encode_words(words: list[bytes]) -> pa.Array:
            words = [
                word if len(word) < BLOCK_BYTES else _pretokenise_word(word)
                for word in words
            ]
            joined = (
                _WORD_END.encode().join([b"", *words, b""]).decode(errors="replace")
            )
            ids = encoding.encode_to_numpy(joined, allowed_special="all")
            offsets = np.cumsum(ids < word_end_id)[ids == word_end_id]
            return to_binary(ids[ids < word_end_id].astype(self.id_type), offsets)

        return encode_words


@dataclass(frozen=True)
class TokenStream:
    """Tokenised documents concatenated into a stream of ``n_tokens`` tokens.

    ``documents`` has ``doc_id``, ``position`` (the document's token offset in the stream),
    ``doc_tokens`` and ``ids``, packed as the vocabulary's ``id_type``.
    """

    documents: DataFrame
    n_tokens: int
    vocabulary: Vocabulary


def tokenise(docs: DataFrame, vocabulary: Vocabulary) -> TokenStream:
    """Tokenise each document once, append the EOS token, and compute its offset in the stream.

    Documents are ordered by ``doc_id`` (nulls first), then by text hash, so the order does not
    depend on input partitioning. An empty or null text yields only the EOS token. Each range
    partition counts its own tokens, and only one total per partition is collected.
    """
    set_defaults(docs.sparkSession)
    bytes_per_token = vocabulary.id_type.itemsize
    word_encoder = cache_per_worker(docs.sparkSession, vocabulary.word_encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(word_encoder())
        running_total = 0
        for batch in batches:
            ids = cache.encode(batch["text"])
            counts = np.diff(flatten(ids)[1]) // bytes_per_token + 1
            offsets = running_total + np.cumsum(counts) - counts
            running_total += counts.sum()
            columns = [batch["doc_id"], batch["_range"], offsets, counts, ids]
            yield pa.record_batch(
                columns, ["doc_id", "_range", "before", "doc_tokens", "ids"]
            )

    sort_keys = "doc_id", xxhash64("text")
    eos_token = lit(np.array([vocabulary.end_id], vocabulary.id_type).tobytes())
    schema = "doc_id bigint, _range int, before bigint, doc_tokens bigint, ids binary"
    encoded = stage_to_scratch(
        docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
        .repartitionByRange(task_count(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_range", spark_partition_id())
        .mapInArrow(encode_partition, schema)
        .withColumn("ids", concat("ids", eos_token))
    )
    partition_totals = (
        encoded.groupBy("_range").agg(F.sum("doc_tokens").alias("tokens")).collect()
    )
    position = sum_preceding_ranges(partition_totals, "tokens") + col("before")
    documents = encoded.select(
        "doc_id", position.alias("position"), "doc_tokens", "ids"
    )
    return TokenStream(
        documents, sum(row["tokens"] for row in partition_totals), vocabulary
    )


def _pretokenise_word(word: bytes) -> bytes:
    return _PIECE_END.join(
        regex.findall(SPLIT_PATTERN, word.decode(errors="replace"))
    ).encode()


def _build_byte_unicode_map() -> dict[int, int]:
    """Map the substitute code points in tokenizer files back to bytes.

    The files store visible Latin-1 bytes unchanged and number the rest sequentially from U+0100.
    """
    remapped = (
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped, start=256))

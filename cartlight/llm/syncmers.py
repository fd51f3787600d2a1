"""Document fingerprints from closed syncmers.

A k-mer (here, a string of k bytes) is a closed syncmer if its minimum-hash s-mer is its first or
last. This depends only on the k-mer, so two texts that share a passage select the same anchors in
it regardless of context. At least one of any ``k - s`` consecutive k-mers is selected, so no shared
passage of ``2k - s - 1`` bytes is missed.

A fingerprint is the Base64-encoded list of a text's anchors, each stored as a one-byte offset delta
and a four-byte hash. Similarity and shared passages can be computed from fingerprints alone.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh32_intdigest

from cartlight.llm.batches import iter_overlapping_blocks, with_fields
from cartlight.llm.corpus import text_bytes
from cartlight.llm.grams import run_start_mask, hash_ngrams, sliding_min

PASSAGES_SCHEMA = "array<struct<start: bigint, other_start: bigint, length: bigint>>"

_ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection scheme. About ``2 / (k - s + 1)`` of a text's k-mers are anchors."""

    k: int = 32
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError(
                f"need 0 < s < k <= s + 255, not k = {self.k} and s = {self.s}"
            )

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets and 32-bit hashes of a text's closed syncmers."""
        offsets = [np.empty(0, int)]
        hashes = [np.empty(0, np.uint64)]
        span = self.k - self.s
        for block_offset, block in iter_overlapping_blocks(text, self.k):
            smers = hash_ngrams(block, self.s)
            min_hashes = sliding_min(smers, span + 1)
            closed = np.flatnonzero(
                (min_hashes == smers[:-span]) | (min_hashes == smers[span:])
            )
            offsets.append(block_offset + closed)
            hashes.append(hash_ngrams(block, self.k)[closed] >> 32)
        return np.concatenate(offsets), np.concatenate(hashes)

    def fingerprint(self, text: bytes) -> str:
        """Fingerprint a text. A text too short to have a syncmer is hashed as a single anchor."""
        offsets, hashes = self.anchors(text)
        if not len(offsets):
            offsets = np.zeros(1, int)
            hashes = xxh32_intdigest(text)
        anchors = np.empty(len(offsets), _ANCHOR_DTYPE)
        anchors["gap"], anchors["hash"] = np.diff(offsets, prepend=0), hashes
        return base64.b64encode(anchors.tobytes()).decode()

    def match(self, left: str, right: str) -> tuple[float, list[tuple[int, int, int]]]:
        """Return the similarity of two fingerprints and their shared passages.

        The n-th occurrence of an anchor matches its n-th occurrence in the other text. Similarity
        is the Jaccard index of the anchors. Overlapping matches with the same relative offset are
        merged into a passage: (left start, right start, length), in bytes. The single anchor of a
        very short text counts as k bytes.
        """
        (keys, offsets), (right_keys, right_offsets) = _index_anchors(
            left
        ), _index_anchors(right)
        right_idx = np.searchsorted(right_keys, keys).clip(max=len(right_keys) - 1)
        matched = np.flatnonzero(right_keys[right_idx] == keys)
        if not len(matched):
            return 0.0, []
        matched = matched[np.argsort(offsets[matched])]
        pos = offsets[matched]
        right_pos = right_offsets[right_idx[matched]]
        is_start = run_start_mask(right_pos - pos)
        is_start[1:] |= pos[1:] - pos[:-1] > self.k
        lengths = pos[np.append(is_start[1:], True)] + self.k - pos[is_start]
        passages = zip(
            pos[is_start].tolist(),
            right_pos[is_start].tolist(),
            lengths.tolist(),
            strict=True,
        )
        return len(matched) / (len(keys) + len(right_keys) - len(matched)), list(
            passages
        )


def with_fingerprint(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle. Equal texts have equal fingerprints."""
    return with_fields(
        docs,
        "fingerprint string",
        lambda text: (scheme.fingerprint(text),),
        text_bytes(),
    )


def compare_fingerprints(
    df: DataFrame, left_col: str, right_col: str, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Compare two fingerprint columns, adding ``likeness`` (Jaccard similarity) and ``passages``.

    Both are null if either fingerprint is null.
    """

    def compare(left: str | None, right: str | None) -> tuple:
        return scheme.match(left, right) if left and right else (None, None)

    schema = f"likeness double, passages {PASSAGES_SCHEMA}"
    return with_fields(df, schema, compare, col(left_col), col(right_col))


def compare_versions(
    docs: DataFrame, versions: Sequence[str], scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Fingerprint ``text`` and compare it with each text column in ``versions`` in a single pass.

    Adds ``fingerprint`` and, per version, ``<version>_fingerprint``, ``<version>_likeness`` and
    ``<version>_passages``. Equal texts, including empty and null ones, have similarity 1.
    """

    def compare(text: bytes, *version_texts: bytes) -> tuple:
        fields = [base_fingerprint := scheme.fingerprint(text)]
        for version_fingerprint in map(scheme.fingerprint, version_texts):
            fields += [
                version_fingerprint,
                *scheme.match(base_fingerprint, version_fingerprint),
            ]
        return tuple(fields)

    schema = "fingerprint string" + "".join(
        f", `{name}_fingerprint` string, `{name}_likeness` double, `{name}_passages` {PASSAGES_SCHEMA}"
        for name in versions
    )
    return with_fields(docs, schema, compare, text_bytes(), *map(text_bytes, versions))


def _index_anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into sorted (hash, occurrence number) anchor keys and their offsets."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
    offsets = np.cumsum(anchors["gap"], dtype=np.int64)
    packed = np.sort(anchors["hash"].astype(np.int64) << 31 | offsets)
    offsets = packed & 0x7FFFFFFF
    hashes = packed - offsets
    return hashes + np.arange(len(hashes)) - np.searchsorted(hashes, hashes), offsets

"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and another on bad texts. Text that resembles the
good class compresses better with that dictionary. The byte savings are normalised by text length
and converted to a probability by logistic calibration on out-of-fold texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from cartlight.llm.batches import with_fields
from cartlight.llm.corpus import text_bytes
from cartlight.llm.linear import fit_logistic, sigmoid, soft_targets
from cartlight.llm.samples import SampleLimits, sample_training_data

QUALITY_THRESHOLD = 0.3

DICTIONARY_BYTES = 110 << 10
COMPRESSION_LEVEL = 3
# Compress frame by frame; otherwise back-references within a long text outweigh the dictionary.
FRAME_BYTES = 1_024
# Smoothing term for short texts, which carry little signal. Savings are halved at this length.
SHORT_BYTES = 128
FOLDS = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for the bad and good quality classes."""

    bad: bytes
    good: bytes

    @classmethod
    def build(cls, texts: list[bytes], is_good: np.ndarray) -> CompressionDictionaries:
        """Train both dictionaries to the same size to avoid bias from class imbalance."""
        class_frames = [], []
        for text, label in zip(texts, is_good.tolist(), strict=True):
            class_frames[label].extend(_split_frames(text))
        size = min(
            DICTIONARY_BYTES, *(sum(map(len, frames)) for frames in class_frames)
        )
        try:
            trained = [
                zstandard.train_dictionary(size, frames, k=200, d=8)
                for frames in class_frames
            ]
        except zstandard.ZstdError:
            # Too few frames to train on; fall back to raw-content dictionaries.
            return cls(*(b"".join(frames)[:size] for frames in class_frames))
        return cls(*(dictionary.as_bytes() for dictionary in trained))

    def evidence(self, text: bytes) -> tuple[float, float, float]:
        """Return the good dictionary's percent savings, a shortness term and the compression ratio.

        The last two features account for very short or highly compressible texts, which always
        have small savings. Savings are asinh-scaled so outliers do not flatten the calibration.
        """
        frames = _split_frames(text)
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, frames)))
            for compressor in self._compressors
        )
        length = len(text) + SHORT_BYTES
        return (
            math.asinh(100 * (bad_size - good_size) / length),
            SHORT_BYTES / length,
            good_size / length,
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        zstd_dicts = map(zstandard.ZstdCompressionDict, (self.bad, self.good))
        return [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)
            for zstd_dict in zstd_dicts
        ]

    def __reduce__(self) -> tuple:
        return type(self), (self.bad, self.good)


@dataclass(frozen=True)
class QualityModel:
    """Per-class compression dictionaries and a logistic model fitted on their features."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
    ) -> QualityModel:
        """Train on a bounded sample using the binary ``label_col`` of ``labels`` (1 = good).

        With only one class, scores are close to that label. With no labelled text, they are 0.5.
        """
        texts, sampled_labels = sample_training_data(docs, labels, [label_col], limits)
        is_good = sampled_labels[label_col] > 0
        fold_ids = np.arange(len(texts)) % FOLDS
        features = np.zeros((len(texts), 3))
        for holdout_fold in range(FOLDS):
            train_rows = np.flatnonzero(fold_ids != holdout_fold)
            fold_dicts = CompressionDictionaries.build(
                [texts[row] for row in train_rows], is_good[train_rows]
            )
            for row in np.flatnonzero(fold_ids == holdout_fold):
                features[row] = fold_dicts.evidence(texts[row])
        weights, bias = fit_logistic(features, soft_targets(is_good))
        return cls(CompressionDictionaries.build(texts, is_good), weights, bias)

    def probability(self, text: bytes) -> float:
        """Return the probability that ``text`` is good quality."""
        if not text:
            return 0.0
        return float(
            sigmoid(self.weights @ self.dictionaries.evidence(text) + self.bias)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, from 0 to 1, without a shuffle. Empty and null texts score 0."""
        return with_fields(
            docs,
            "quality_score double",
            lambda text: (self.probability(text),),
            text_bytes(),
        )


def _split_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + FRAME_BYTES] for start in range(0, len(text), FRAME_BYTES)
    ]

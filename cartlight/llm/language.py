"""Language identification from averaged subword embeddings.

Each text is represented by the mean of its hashed subword embeddings and classified by a linear
softmax layer. Both are trained with stochastic gradient descent (SGD) on full texts and short
snippets. A held-out calibration set then determines the softmax temperature and the confidence
threshold below which predictions are rejected.

Embeddings are zero-initialised and the softmax has no bias, so subwords unseen in training push the
prediction towards a uniform distribution. Text in an unknown script is therefore rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from cartlight.llm.batches import iter_text_chunks, with_fields
from cartlight.llm.corpus import text_bytes
from cartlight.llm.samples import SampleLimits, sample_training_data

UNDETERMINED = "und"

BUCKET_BITS = 18
DIMENSIONS = 16
LONGEST_SUBWORD = 4
# Each SGD step estimates a text's mean embedding from up to this many randomly sampled subwords.
STEP_SUBWORDS = 192
STEPS = 12_000
LEARNING_RATE = 0.3
SNIPPET_BYTES_RANGE = (8, 256)
CALIBRATION_SHARE = 5
MAX_FALSE_REJECTION_RATE = 0.005
TEMPERATURES = np.geomspace(0.25, 8, 31)

# Knuth's multiplier for 32-bit hashing.
_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    The output layer is linear, so averaging logits is equivalent to averaging embeddings first.
    ``bucket_logits`` stores the precomputed, temperature-scaled logits for each hash bucket.
    """

    languages: tuple[str, ...]
    bucket_logits: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "lang",
        target_precision: float = 0.99,
        limits: SampleLimits = SampleLimits(max_rows=3_000),
    ) -> LanguageModel:
        """Train on a bounded, class-balanced sample of rows with a non-null ``label_col``.

        The threshold is the lowest confidence, at least 0.5, at which accepted predictions reach
        ``target_precision`` on the calibration set. Label noise can make that unattainable, so the
        threshold is capped to accept nearly all correctly classified full texts.
        """
        texts, labels = sample_training_data(
            docs, docs, [label_col], limits, balanced=True
        )
        languages, targets = np.unique(
            labels[label_col].astype(str), return_inverse=True
        )
        rng = np.random.default_rng(limits.seed)
        training = []
        calibration = []
        class_counts = np.zeros(len(languages), int)
        for text, target in zip(texts, targets, strict=True):
            class_counts[target] += 1
            examples = (
                training if class_counts[target] % CALIBRATION_SHARE else calibration
            )
            examples += [(text, target), (_sample_snippet(text, rng), target)]
        logits = _train_sgd(training, len(languages), rng)
        temperature, threshold = _calibrate(logits, calibration, target_precision)
        model = cls(
            tuple(languages.tolist()), logits / np.float32(temperature), threshold
        )
        results = (
            (model.identify(text), languages[target])
            for text, target in calibration[::2]
        )
        correct_scores = [
            score for (predicted, score, _), actual in results if predicted == actual
        ]
        max_threshold = np.quantile(correct_scores or [0.0], MAX_FALSE_REJECTION_RATE)
        return replace(model, threshold=max(0.5, min(threshold, float(max_threshold))))

    def identify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the most likely language, its probability and whether it exceeds the threshold."""
        logits = _mean_logits(self.bucket_logits, text)
        if logits is None or not self.languages:
            return UNDETERMINED, 0.0, False
        confidence = float(_softmax(logits).max())
        return self.languages[logits.argmax()], confidence, confidence > self.threshold

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` columns without a shuffle.

        Null texts and texts with no letters are labelled 'und', scored 0 and rejected. The same
        applies to all texts if the training set was empty.
        """
        schema = "lang_pred string, lang_score double, lang_accepted boolean"
        return with_fields(docs, schema, self.identify, text_bytes())


def hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield subword hash buckets for the lowercased words, each padded with boundary markers."""
    for chunk in iter_text_chunks(text):
        padded = f" {chunk.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
        hashes = code_points * _MULTIPLIER
        in_word = is_letter
        subword_hashes = [hashes[in_word]]
        for length in range(2, LONGEST_SUBWORD + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _MULTIPLIER
            prev_is_letter = is_letter[length - 2 : -1]
            in_word = (
                prev_is_letter | is_letter[1:]
                if length == 2
                else in_word[:-1] & prev_is_letter
            )
            subword_hashes.append(hashes[in_word])
        yield np.concatenate(subword_hashes) >> (32 - BUCKET_BITS)


def _mean_logits(bucket_logits: np.ndarray, text: bytes) -> np.ndarray | None:
    total, count = np.zeros(bucket_logits.shape[1]), 0
    for buckets in hash_subwords(text):
        total += np.ones(len(buckets), np.float32) @ bucket_logits.take(buckets, axis=0)
        count += len(buckets)
    return total / count if count else None


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_snippet(text: bytes, rng: np.random.Generator) -> bytes:
    length = int(np.exp(rng.uniform(*np.log(SNIPPET_BYTES_RANGE))))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _train_sgd(
    examples: list[tuple[bytes, int]], n_languages: int, rng: np.random.Generator
) -> np.ndarray:
    """Train embeddings and output weights with per-example SGD and return their product."""
    steps = []
    for text, target in examples:
        buckets = np.concatenate(list(hash_subwords(text)))
        if len(buckets):
            shape = -(-STEPS // len(examples)), min(len(buckets), STEP_SUBWORDS)
            steps += [(sample, target) for sample in rng.choice(buckets, shape)]

    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, n_languages)).astype(np.float32)
    for iteration, index in enumerate(rng.permutation(len(steps))):
        (buckets, target), lr = steps[index], LEARNING_RATE * (
            1 - iteration / len(steps)
        )
        subword_embeddings = embeddings.take(buckets, axis=0)
        mean = subword_embeddings.mean(axis=0)
        error = _softmax(mean @ weights)
        error[target] -= 1
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        embeddings[unique_buckets] -= np.outer(
            counts * (lr / len(buckets)), weights @ error
        )
        weights -= lr * np.outer(mean, error)
    return embeddings @ weights


def _calibrate(
    bucket_logits: np.ndarray,
    examples: list[tuple[bytes, int]],
    target_precision: float,
) -> tuple[float, float]:
    """Return the temperature minimising log loss on ``examples``, and the rejection threshold."""
    scored = [(_mean_logits(bucket_logits, text), target) for text, target in examples]
    scored = [(logits, target) for logits, target in scored if logits is not None]
    if not scored:
        return 1.0, 0.5
    logits, targets = map(np.array, zip(*scored, strict=True))

    def log_loss(temperature: float) -> float:
        target_probs = _softmax(logits / temperature)[np.arange(len(targets)), targets]
        return -np.log(target_probs + 1e-12).sum()

    temperature = min(TEMPERATURES, key=log_loss)
    confidence = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-confidence, kind="stable")
    cum_correct = np.cumsum((logits.argmax(axis=1) == targets)[order])
    valid_cutoffs = np.flatnonzero(
        cum_correct >= target_precision * np.arange(1, len(order) + 1)
    )
    rejected = order[valid_cutoffs.max(initial=-1) + 1 :]
    return temperature, float(confidence[rejected].max(initial=0.5))

"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted sequentially. Each link in the chain is a sparse logistic regression over
word presence features and the probabilities predicted by earlier links. Links are trained on
out-of-fold probabilities, which are as uncertain as those seen at inference time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlight.llm.batches import iter_text_chunks, with_fields
from cartlight.llm.corpus import text_bytes
from cartlight.llm.linear import fit_logistic, sigmoid
from cartlight.llm.samples import SampleLimits, sample_training_data

FOLDS = 4
# Maximum word features per link. The words most predictive of its category are selected.
LINK_WORDS = 256
PRIOR_NEGATIVES = 3
# The L2 penalty for a word with perfect precision, and how steeply it rises as precision drops.
RIDGE, RIDGE_POWER = 1e-3, 8

# Common abusive English words by category, used to split a single toxic label into categories.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain. Column c of the weights is the link for ``categories[c]``."""

    categories: tuple[str, ...]
    word_weights: dict[str, np.ndarray]
    chain_weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        seed_words: Mapping[str, Collection[str]] | None = None,
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityChain:
        """Fit the binary ``categories`` columns of ``labels``, in order, on a size-limited sample.

        Toxic texts are rare, so the sample is class-balanced. ``seed_words`` prepends weakly
        supervised categories: a text is positive for one if it has any positive label and contains
        one of that category's seed words. With no labelled texts, every predicted probability
        is 0.5.
        """
        texts, label_values = sample_training_data(
            docs, labels, categories, limits, balanced=True
        )
        sample = _DocumentTermMatrix.of(texts)
        targets = {name: values > 0 for name, values in label_values.items()}
        flagged = np.any(list(targets.values()), axis=0)
        weak_labels = {
            name: flagged & sample.has_any(seeds)
            for name, seeds in (seed_words or {}).items()
        }
        targets = weak_labels | targets

        n_links = len(targets)
        fold = np.arange(len(texts)) % FOLDS
        word_weights = {}
        chain_weights = np.zeros((n_links, n_links))
        biases = np.zeros(n_links)
        out_of_fold = np.zeros((len(texts), n_links))
        for link, target in enumerate(targets.values()):
            prev_probs = out_of_fold[:, :link]
            for holdout in range(FOLDS if link + 1 < n_links else 0):
                word_ids, weights, bias = _fit_link(
                    sample, prev_probs, target, fold != holdout
                )
                features = np.column_stack([prev_probs, sample.presence(word_ids)])[
                    fold == holdout
                ]
                out_of_fold[fold == holdout, link] = sigmoid(features @ weights + bias)
            word_ids, weights, biases[link] = _fit_link(
                sample, prev_probs, target, fold >= 0
            )
            chain_weights[:link, link] = weights[:link]
            for word, weight in zip(
                sample.spell(word_ids), weights[link:], strict=True
            ):
                word_weights.setdefault(word, np.zeros(n_links))[link] = weight
        return cls(tuple(targets), word_weights, chain_weights, biases)

    def probabilities(self, text: bytes) -> tuple[float, ...]:
        """Predict the probability of each category for one text."""
        matched_words = set()
        for words in _iter_word_lists(text):
            matched_words |= self.word_weights.keys() & words
        logits = sum(
            (self.word_weights[word] for word in sorted(matched_words)), self.biases
        )
        probs = np.zeros(len(logits))
        for link, logit in enumerate(logits):
            probs[link] = sigmoid(logit + probs @ self.chain_weights[:, link])
        return tuple(probs)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``p_<category>`` column for each category, without a shuffle.

        Texts with no in-vocabulary words, including empty and null ones, get the base rates.
        """
        schema = ", ".join(f"`p_{name}` double" for name in self.categories)
        return with_fields(docs, schema, self.probabilities, text_bytes())


@dataclass(frozen=True)
class _DocumentTermMatrix:
    """A sparse binary document-term matrix for ``size`` texts, in coordinate (COO) format."""

    size: int
    vocabulary: pa.Array
    text: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> _DocumentTermMatrix:
        terms = [
            pa.array(sorted(set().union(*_iter_word_lists(text))), pa.string())
            for text in texts
        ]
        encoded = (
            pa.chunked_array(terms, pa.string()).combine_chunks().dictionary_encode()
        )
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(row) for row in terms]
        )
        return cls(
            len(texts), encoded.dictionary, row_indices, encoded.indices.to_numpy()
        )

    def spell(self, word_ids: np.ndarray) -> list[str]:
        return self.vocabulary.take(word_ids).to_pylist()

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.word[text_mask[self.text]], minlength=len(self.vocabulary)
        )

    def presence(self, word_ids: np.ndarray) -> np.ndarray:
        word_to_column = np.full(len(self.vocabulary), -1, np.int32)
        word_to_column[word_ids] = np.arange(len(word_ids))
        entries = np.flatnonzero(word_to_column[self.word] >= 0)
        matrix = np.zeros((self.size, len(word_ids)))
        matrix[self.text[entries], word_to_column[self.word[entries]]] = 1
        return matrix

    def has_any(self, words: Collection[str]) -> np.ndarray:
        word_ids = np.array(
            [self.vocabulary.index(word).as_py() for word in words], int
        )
        return self.presence(word_ids[word_ids >= 0]).any(axis=1)


def _iter_word_lists(text: bytes) -> Iterator[list[str]]:
    return (
        _WORD.findall(chunk.decode(errors="replace").lower())
        for chunk in iter_text_chunks(text)
    )


def _fit_link(
    sample: _DocumentTermMatrix,
    earlier: np.ndarray,
    target: np.ndarray,
    used: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit one link on the ``used`` texts; return word ids, weights (earlier links first) and bias.

    Words are ranked by a conservative estimate of precision: the fraction of texts containing the
    word that are positive.
    """
    pos_counts = sample.counts(used & target)
    neg_counts = sample.counts(used & ~target)
    precision = (pos_counts - 1) / (pos_counts + neg_counts + PRIOR_NEGATIVES)
    word_ids = np.flatnonzero(precision > 0)
    word_ids = word_ids[np.argsort(-precision[word_ids], kind="stable")[:LINK_WORDS]]
    features = np.column_stack([earlier, sample.presence(word_ids)])
    ridge = RIDGE / np.r_[np.ones(earlier.shape[1]), precision[word_ids]] ** RIDGE_POWER
    return word_ids, *fit_logistic(features[used], target[used].astype(float), ridge)

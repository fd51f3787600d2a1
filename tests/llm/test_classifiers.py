"""Test toxicity, language and quality classifiers for holdout accuracy, edge cases and leakage."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cartlight.llm import jobs, toxicity
from cartlight.llm.corpus import in_fold, read_table
from cartlight.llm.language import LanguageModel
from cartlight.llm.quality import QualityModel
from cartlight.llm.samples import SampleLimits, sample_training_data
from cartlight.llm.toxicity import ToxicityChain
from tests.brute_force import roc_auc
from tests.conftest import data_folder
from tests.llm.texts import documents, generate_text, read_rows
from tests.support import (
    assert_records_equal,
    create_dataframe,
    records,
    collect_sorted_tuples,
)

CLASSIFIERS = [jobs.score_toxicity, jobs.identify_languages, jobs.score_quality]


def held_out(spark, job, table):
    data_dir = data_folder("sf0.1")
    ground_truth = (
        read_table(spark, data_dir, table)
        .withColumnRenamed("toxic", "label")
        .drop("text")
    )
    return (
        job(spark, data_dir).where("held_out").join(ground_truth, "doc_id").toPandas()
    )


@pytest.mark.parametrize("job", CLASSIFIERS)
@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_every_row_gets_a_score(spark, request, job, name):
    data_dir = request.getfixturevalue(name)
    result = records(job(spark, data_dir))
    expected = [{"doc_id": row["doc_id"], "valid": True} for row in read_rows(data_dir)]
    scored = [
        {"doc_id": row["doc_id"], "valid": 0 <= row["score"] <= 1} for row in result
    ]
    assert_records_equal(scored, expected)


@pytest.mark.parametrize(
    "job, fold", [*zip(CLASSIFIERS, [(0, 5), (2, 4), (0, 5)], strict=True)]
)
def test_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, small, out, job, fold
):
    is_holdout = in_fold(*fold)
    docs, labels = (read_table(spark, small, name) for name in ("documents", "labels"))
    docs = docs.withColumn("lang", when(is_holdout, "xx").otherwise(col("lang")))
    flipped_labels = {
        name: F.abs(is_holdout.cast("int") - col(name)) for name in ("quality", "toxic")
    }
    docs.withColumn("source", lit("s")).repartition(3).write.parquet(
        f"{out}/documents.parquet"
    )
    labels.withColumns(flipped_labels).write.parquet(f"{out}/labels.parquet")
    result = records(job(spark, small))
    assert_records_equal(job(spark, out), result)
    for row in result:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % fold[1] == fold[0]
        )


def test_sample_respects_limits_and_includes_rare_class(spark):
    rows = [(n, generate_text(n, 20) if n % 2 else "a copy") for n in range(400)] + [
        (400, "x" * 5_000)
    ]
    docs = documents(spark, rows).withColumn("rare", col("doc_id") > 394)
    texts, labels = sample_training_data(
        docs, docs, ["rare"], SampleLimits(40, 4_000), balanced=True
    )
    assert len(set(zip(texts, labels["rare"], strict=True))) == len(texts) <= 40
    assert sum(map(len, texts)) <= 4_000 and labels["rare"].sum() == 4
    texts, _ = sample_training_data(docs, docs, ["rare"], SampleLimits(1_000, 1_000))
    assert 800 < sum(map(len, texts)) <= 1_000


def test_holdout_toxicity_has_high_recall_and_low_false_positive_rate(spark):
    predictions = held_out(spark, jobs.score_toxicity, "labels")
    assert predictions[predictions["label"] == 0]["toxic"].mean() < 0.01
    assert (
        predictions[(predictions["label"] == 1) & (predictions["quality"] == 1)][
            "toxic"
        ].mean()
        > 0.85
    )


def test_classifier_chain_trains_on_out_of_fold_probabilities(spark, monkeypatch):
    """The synthetic words 'grr' and 'bam' signal two categories; a third category is pure noise."""
    rng, rows, labels = random.Random(1), [], []
    for n in range(400):
        rude, violent, noise = (rng.random() < 0.2 for _ in range(3))
        rows.append((n, f"{generate_text(n, 40)} {'Grr!' * rude} {'bam' * violent}"))
        labels.append((n, int(noise), int(rude), int(violent), int(rude or violent)))
    labels = create_dataframe(
        spark, labels, "doc_id long, noise int, rude int, violent int, toxic int"
    )
    fit_calls, fit_link = [], toxicity._fit_link
    monkeypatch.setattr(
        toxicity, "_fit_link", lambda *args: fit_calls.append(args) or fit_link(*args)
    )
    chain = ToxicityChain.fit(documents(spark, rows), labels, labels.columns[1:])
    monkeypatch.undo()

    assert roc_auc(fit_calls[-1][1][:, 0], fit_calls[0][2].astype(int)) < 0.62
    category_weights = chain.chain_weights[1:3, 3]
    assert category_weights.min() > 0 and category_weights.sum() > 5
    assert not np.tril(chain.chain_weights).any()
    texts = [
        (1, "well, GRR"),
        (2, f"{generate_text(0, 30_000)} bam"),
        (3, "calm"),
        (4, None),
    ]
    scored = chain.score(documents(spark, texts).withColumn("p_toxic", lit("old")))
    flags = scored.select(
        "doc_id", *(F.round(f"p_{name}") for name in labels.columns[2:])
    )
    assert collect_sorted_tuples(flags) == [
        (1, 1, 0, 1),
        (2, 0, 1, 1),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]


def test_holdout_language_predictions_are_accurate_and_accepted(spark):
    predictions = held_out(spark, jobs.identify_languages, "documents")
    is_correct = predictions["lang_pred"] == predictions["lang"]
    assert is_correct.mean() > 0.995 and predictions["accepted"].mean() > 0.99
    assert predictions["score"].mean() == pytest.approx(is_correct.mean(), abs=0.01)


def test_language_model_rejects_unknown_scripts_and_non_letters_and_uses_full_text(
    spark, small
):
    model = LanguageModel.fit(read_table(spark, small, "documents"))
    english, german = (
        " ".join(row["text"] for row in read_rows(small) if row["lang"] == lang)
        for lang in ("en", "de")
    )
    texts = [
        None,
        "",
        "12 ½ ?!",
        "совсем другой язык 日本語",
        english[:100_000] + german * 9,
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn("lang_pred", lit(0))
    actual = collect_sorted_tuples(
        model.predict(docs).select("doc_id", "lang_pred", "lang_score", "lang_accepted")
    )
    assert actual[:3] == [(n, "und", 0.0, False) for n in range(3)]
    assert actual[3][1] in model.languages and not actual[3][3]
    assert actual[4][1::2] == ("de", True)


def test_language_acceptance_is_robust_to_label_noise(spark, medium):
    docs = read_table(spark, medium, "documents")
    mislabelled = docs.withColumn("lang", expr("if(doc_id % 20 = 0, 'en', lang)"))
    predictions = LanguageModel.fit(mislabelled).predict(docs)
    assert (
        predictions.where("lang_accepted and lang_pred = lang").count()
        > 0.97 * docs.count()
    )


def test_holdout_quality_scores_are_accurate_and_calibrated(spark):
    predictions = held_out(spark, jobs.score_quality, "labels")
    assert roc_auc(predictions["score"], predictions["quality"]) > 0.98
    assert (predictions["predicted"] == predictions["quality"]).mean() > 0.97
    assert (predictions["predicted"] == (predictions["score"] >= 0.3)).all()
    assert ((predictions["score"] - predictions["quality"]) ** 2).mean() < 0.02


def test_quality_model_uses_full_text_and_handles_single_class(spark, small):
    corpus, labels = (
        read_table(spark, small, name) for name in ("documents", "labels")
    )
    # Use holdout texts: one already in the dictionary would compress far better than unseen text.
    is_holdout = expr("quality = 1 and doc_id % 4 = 0")
    high_quality, labels = corpus.join(
        labels.where(is_holdout), "doc_id"
    ), labels.where(~is_holdout)
    high_quality = " ".join(row["text"] for row in records(high_quality))
    texts = [
        None,
        "",
        high_quality,
        high_quality + high_quality.replace(" ", "$$$ ") * 3,
    ]
    docs = documents(spark, list(enumerate(texts))).withColumn(
        "quality_score", lit("old")
    )

    def fit_and_predict(train_labels):
        scored = QualityModel.fit(corpus, train_labels).score(docs)
        return [
            row[1]
            for row in collect_sorted_tuples(
                scored.select("doc_id", F.round("quality_score"))
            )
        ]

    assert fit_and_predict(labels) == [0, 0, 1, 0]
    assert fit_and_predict(labels.where("quality = 1")) == [0, 0, 1, 1]

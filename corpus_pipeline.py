"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last preserve the input columns. Cheap filters run first to reduce the amount of text that later
stages shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from cartlight.llm.corpus import read_table, stage_to_scratch
from cartlight.llm.jobs import packing_vocabulary
from cartlight.llm.language import LanguageModel
from cartlight.llm.packing import pack
from cartlight.llm.quality import QUALITY_THRESHOLD, QualityModel
from cartlight.llm.repeats import remove_repeats
from cartlight.llm.simhash import drop_near_duplicates
from cartlight.llm.tokens import tokenise
from cartlight.sources.scratch import release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a compression classifier fitted on ``labels``."""
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    scored = model.score(_wrap_documents(docs))
    return scored.filter(col("quality_score") >= QUALITY_THRESHOLD).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language seen in ``lang``.

    ``lang`` is used only as a training label, so it may be null for any given document.
    """
    predicted = LanguageModel.fit(docs).predict(_wrap_documents(docs))
    return predicted.filter("lang_accepted").select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each group of SimHash near-duplicates and drop duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring and recompute ``n_chars`` for affected documents.

    Documents left empty by the removal are dropped. Documents without repeats are unchanged.
    """
    deduplicated = remove_repeats(_wrap_documents(docs), length=200)
    is_unchanged = size("repeats") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    retained = deduplicated.filter(is_unchanged | (col("text") != ""))
    return retained.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with one row per segment and its token IDs."""
    return pack(tokenise(docs, packing_vocabulary())).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs, previous_docs = stage_to_scratch(transform(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid column collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))

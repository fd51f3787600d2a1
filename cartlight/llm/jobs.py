"""Jobs that apply each text operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from cartlight.llm.byte_pairs import BytePairCodec
from cartlight.llm.corpus import in_fold, read_table, text_bytes, get_tokenizer_path
from cartlight.llm.language import LanguageModel
from cartlight.llm.packing import PackingSettings, pack
from cartlight.llm.quality import QUALITY_THRESHOLD, QualityModel
from cartlight.llm.repeats import mark_repeats
from cartlight.llm.simhash import find_near_duplicate_groups
from cartlight.llm.syncmers import Syncmers, with_fingerprint
from cartlight.llm.tokens import Vocabulary, tokenise
from cartlight.llm.top_k import exact_top_k, quantise
from cartlight.llm.toxicity import SEED_WORDS, ToxicityChain
from cartlight.llm.training_order import write_shards
from cartlight.sources.scratch import new_scratch_path

TRAINING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT_ID = 50_256
PACKING_END_ID = 1


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict insult and contempt probabilities per document, and derive a toxicity score.

    The classifier chain trains on ``labels.toxic``, excluding the 20% of ids flagged ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_holdout)
    chain = ToxicityChain.fit(docs, train_labels, ["toxic"], SEED_WORDS)
    return chain.score(docs).select(
        "doc_id",
        col("p_toxic").alias("score"),
        (col("p_toxic") > 0.5).alias("toxic"),
        *(f"p_{category}" for category in SEED_WORDS),
        is_holdout.alias("held_out"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and an acceptance flag.

    The model trains on ``lang``, excluding the 25% of ids flagged ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_accepted").alias("accepted"),
    )


def score_quality(
    spark: SparkSession, data_dir: str, keep_from: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality and predict 1 when the score is at least ``keep_from``.

    The model trains on ``labels.quality``, excluding the 20% of ids flagged ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(0, 5)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= keep_from).cast("int").alias("predicted"),
    )


def write_training_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "epoch-1",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards of 2,048-token sequences; return the index."""
    vocabulary = Vocabulary.load(
        get_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir), END_OF_TEXT_ID
    )
    stream = tokenise(read_table(spark, data_dir, "documents"), vocabulary)
    return write_shards(stream, out_dir or new_scratch_path(spark, "shards"), key)


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    settings: PackingSettings = PackingSettings(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences and return each piece with a CRC-32 of its token ids."""
    stream = tokenise(
        read_table(spark, data_dir, "documents"), packing_vocabulary(tokenizer_dir)
    )
    pieces = pack(stream, settings).withColumn("ids_crc32", crc32("ids"))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def fingerprint_documents(
    spark: SparkSession, data_dir: str, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Compute a fingerprint per document for matching it against later versions."""
    docs = read_table(spark, data_dir, "documents")
    return with_fingerprint(docs, scheme).select("doc_id", "fingerprint")


def report_repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 200
) -> DataFrame:
    """Report per-document statistics for removing all repeated ``length``-byte substrings."""
    n_bytes = F.length(text_bytes()).cast("bigint")
    return mark_repeats(read_table(spark, data_dir, "documents"), length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run an exact top-``k`` search over quantised embeddings for every ``query_every``-th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(col("embedding")).alias("vector"))
    return exact_top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def round_trip_byte_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document; return digests of its token ids and decoded bytes."""
    codec = BytePairCodec.load(get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir))
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return codec.decode(codec.encode(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used for sequence packing."""
    return Vocabulary.load(
        get_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir), PACKING_END_ID
    )

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cartlight.llm.byte_pairs import BacktrackingEncoder, BytePairCodec
from cartlight.llm.corpus import get_tokenizer_path
from cartlight.llm.jobs import MULTILINGUAL_RANKS, round_trip_byte_pairs
from cartlight.llm.word_cache import SPLIT_PATTERN
from tests.llm.texts import read_rows
from tests.support import assert_records_equal, create_dataframe, collect_sorted_tuples


def build_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def encoders(codec):
    return BacktrackingEncoder(codec.ranks).encode, build_tiktoken_encoder(codec.ranks)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, encoders):
    expected = []
    for row in read_rows(corpus):
        ids = encoders[1](row["text"] or "")
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_tokens": len(ids),
                "ids_sha256": hashlib.sha256(
                    ",".join(map(str, ids)).encode()
                ).hexdigest(),
                "decoded_sha256": hashlib.sha256(
                    (row["text"] or "").encode()
                ).hexdigest(),
            }
        )
    assert_records_equal(round_trip_byte_pairs(spark, corpus), expected)


@settings(deadline=None, max_examples=500)
@given(st.text("aeinrst '\n .1éßд日😀", max_size=80))
def test_encoding_matches_tiktoken_on_arbitrary_text(encoders, text):
    assert encoders[0](text) == encoders[1](text)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "日本", "0"])
def test_encoding_matches_tiktoken_on_long_repetitive_text(encoders, unit):
    assert encoders[0](unit * 20_001) == encoders[1](unit * 20_001)


@pytest.mark.parametrize("seed", range(20))
def test_vocabularies_with_unreachable_tokens_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)}
    )
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encode = BacktrackingEncoder(ranks).encode
    reference_encode = build_tiktoken_encoder(ranks)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randrange(30)))
        assert encode(text) == reference_encode(text)


def test_output_columns_overwrite_existing_columns(spark, codec):
    docs = create_dataframe(
        spark, [("héllo", 3, 4)], "text string, token_ids int, decoded int"
    )
    result = codec.decode(codec.encode(docs))
    assert result.columns == docs.columns
    assert collect_sorted_tuples(result.select("decoded")) == [("héllo".encode(),)]


def test_decoding_null_and_unknown_ids(spark, codec):
    token_ids_df = create_dataframe(spark, [(None,), ([],)], "token_ids array<int>")
    assert collect_sorted_tuples(codec.decode(token_ids_df).select("decoded")) == [
        (b"",),
        (b"",),
    ]
    with pytest.raises(SparkRuntimeException, match="no token"):
        codec.decode(
            create_dataframe(spark, [([10**6],)], "token_ids array<int>")
        ).collect()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec({b"a": 0})

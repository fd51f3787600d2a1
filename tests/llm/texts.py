"""Small synthetic corpora for testing the text operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, n_words, alphabet="abcdefghiklmnoprstu"):
    """Generate reproducible sentences of random words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, duplicates, varied whitespace and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "x"),
        (5, "12 345 !!! ½"),
        (
            6,
            "It's  they'RE  é  à\n\n  naïve<|endoftext|>日本語。次の文😀 \x00\x1c\x85 end  ",
        ),
        (7, generate_text(7, 120)),
        (7, generate_text(7, 120)),
        (8, generate_text(8, 90)),
        (8, generate_text(80, 90)),
        (None, generate_text(9, 100)),
        (None, None),
        (-3, "a" * 700),
        (2**62, "Ünï " * 300),
        (10, generate_text(10, 30_000)),
    ]


def documents(spark, rows, n_partitions=3):
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(n_partitions)


def read_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus(data_dir, rows, labels=(), embeddings=()):
    """Write the corpus tables as Parquet files and return the directory path.

    ``rows`` holds (doc_id, text, lang) tuples, ``labels`` holds (doc_id, quality, toxic)
    and ``embeddings`` holds (vec_id, embedding).
    """
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    rows = [(*row, None, None if row[1] is None else len(row[1])) for row in rows]
    tables = {
        "documents": (
            rows,
            dict(doc_id=int64, text=string, lang=string, source=string, n_chars=int64),
        ),
        "labels": (labels, dict(doc_id=int64, quality=int32, toxic=int32)),
        "embeddings": (
            embeddings,
            dict(vec_id=int64, embedding=pa.list_(pa.float32())),
        ),
    }
    for name, (table_rows, columns) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)

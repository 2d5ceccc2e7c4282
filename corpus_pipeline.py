"""Turns the raw documents into packed training sequences.

The stages run in order, and each works on all that the one before it kept: toxic documents go, of
exact copies and then of near copies one stays, secrets are blacked out, and what is left is cut and
packed.  Every stage is written as Parquet before the next reads it, so a stopped run loses one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crimescope.llm import exact_copies, ngram_join, packing, secret_ledger, toxicity
from crimescope.llm.byte_bpe import tokenizer_path
from crimescope.llm.tables import read_table, share_code
from crimescope.session import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier chain, fitted to the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_copies.drop_copies(docs, run_folder(spark, "copies"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts linked by similar word n-grams, keep one document."""
    share_code(spark)
    return ngram_join.drop_similar(docs)


def black_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secret_ledger.redact_secrets(docs, secret_ledger.standing_ledger(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of token ids with their sequence and their place in it."""
    share_code(spark)
    pieces = packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    documents, text_bytes = packing.measure_texts(docs)
    return packing.assign_sequences(pieces, documents, text_bytes=text_bytes)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("secrets", black_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; returns the packed pieces."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

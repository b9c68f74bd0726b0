"""Prepares a corpus for training: cleans, deduplicates, redacts, mixes and tokenizes the table `documents`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill.llm import bpe, mixing, secrets, simhash, toxicity
from rillbill.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, finds toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.TOXIC)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of each group of near-duplicate documents the one with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle_words=4, bits=4)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by the kind of secret."""
    return docs.withColumn("text", secrets.redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def in_mixed_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents into an order in which every stretch holds the sources in even proportions."""
    return mixing.in_mixed_order(docs, "source", "doc_id")


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, packed as little-endian 32-bit numbers in `ids`, with their `part` and `place` in the mix.

    `docs` is read from the files that the mix was written to: `part` is the number of a document's file and `place` its row
    there. Sort by both to read the documents as mixed. The mix isn't worked out again, and no text is shuffled. A null or
    empty text has no tokens.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    placed = docs.select(F.struct("doc_id", part.alias("part"), F.col("_metadata.row_index").alias("place")).alias("doc_id"), "text")
    return bpe.encode_texts(placed, vocabulary).select("doc_id.doc_id", "ids", "doc_id.part", "doc_id.place")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", in_mixed_order),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each to what the one before has written."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

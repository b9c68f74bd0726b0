"""The corpus operators applied to whole tables: one function of (spark, folder of the tables) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillbill.llm import (alignment, bpe, embedding_duplicates, importance, language, mixing, neighbours, secrets, sharding,
                          simhash, token_counts, toxicity, warc)
from rillbill.llm.storage import new_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the number written as text, modulo `divisor`: a split that never changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out third.

    Returns `doc_id`, `held_out`, `score` (0 to 1) and `predicted` (1 from a score of 0.7 on).
    """
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(_remainder("doc_id", 3) != 1))
    scores = documents.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scores.select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter that name theirs.

    Returns `doc_id`, `held_out`, `lang_pred` ("und" for a text without letters) and `score` (0 to 1).
    """
    documents = _table(spark, tables_dir, "documents")
    model = language.fit_language(documents.where(_remainder("doc_id", 4) != 2))
    return language.predict_language(documents, model).select(
        "doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document and the text they decode to, as digests.

    `vocabulary_path` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names. Returns `doc_id`,
    `n_tokens`, `ids_sha256` (of the tokens as little-endian 32-bit numbers) and `decoded_sha256`.
    """
    vocabulary = bpe.read_vocabulary(vocabulary_path or _tokenizer_file("byte_bpe_50k.json"))
    tokens = bpe.encode_texts(_table(spark, tables_dir, "documents"), vocabulary)
    return bpe.decode_tokens(tokens, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most four differing bits.

    Returns `doc_id`, `fingerprint` (16 hexadecimal digits) and `component_id`, the group's smallest `doc_id`.
    """
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    Returns `doc_id`, the numbers `n_assign`, `n_access` and `n_hex` of secrets that are clear on their own,
    `base_sha256` (digest of the list of those) and `spans`, the list of all, written kind:start:end and
    joined by commas.
    """
    found = secrets.secret_spans(_table(spark, tables_dir, "documents"))
    clear = F.filter("spans", lambda span: span["kind"].isin("assign", "access", "hex"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(clear), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to compressed web archives and reads them back.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-256), `record_type` (response or revisit),
    `refers_to` (the page that a revisit repeats) and `problem`, null for a sound record.
    """
    folder = new_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "problem")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shuffles all documents into training shards whose row counts differ by at most one.

    Returns `doc_id`, `size` (bytes of the text plus 1), `text_crc32`, `law` ("rows": how shards are kept
    equal), `shard`, `slot` (place in the shard) and `grown_shard`, null as shards move when one is added.
    """
    folder = new_folder(spark, "shards")
    size = "coalesce(octet_length(text), 0) + 1"
    written = sharding.write_shards(_table(spark, tables_dir, "documents"), folder, shards, "doc_id", size)
    text = F.coalesce("row.text", F.lit(""))
    return written.select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order in which all documents are mixed so that every stretch holds the sources in even proportions.

    Each source counts by the square root of its size. Returns `doc_id`, `source`, the `slot` of the document's
    block in the mix and its `place` in the block.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mixed(documents, "source", "doc_id").select("row.*", "slot", "place")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every embedding whose id is divisible by 20.

    Returns `query_id`, `rank`, `vec_id` and `score`.
    """
    embeddings = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), nearest=20)


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more.

    Returns `vec_id`, `n_links` (others linked directly), `component_id` (the group's smallest `vec_id`) and
    `kept`, true for that one.
    """
    return embedding_duplicates.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents of 20 words or more, drawn so that they resemble the benchmark's texts.

    Returns for every document `doc_id`, `n_features`, `weight`, `score` and `rank`, null if it isn't drawn.
    """
    return importance.resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
                                percent=25, least_words=20, seed=7)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None, limit: int = 512) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it has more tokens than `limit`.

    Returns `doc_id`, `n_bytes`, `n_tokens` and `over_limit`. `vocabulary_path` is as for `document_tokens`.
    """
    vocabulary = bpe.read_vocabulary(vocabulary_path or _tokenizer_file("byte_bpe_50k.json"))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def aligned_document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None,
                            piece_model_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE vocabulary and those of a SentencePiece model cover every document.

    The paths default to byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names. Returns what
    `alignment.align_texts` does.
    """
    vocabulary = bpe.read_vocabulary(vocabulary_path or _tokenizer_file("byte_bpe_50k.json"))
    with open(piece_model_path or _tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        tokenizers = alignment.Tokenizers(vocabulary, model.read())
    return alignment.align_texts(_table(spark, tables_dir, "documents"), tokenizers)

"""Corpus jobs over the landed tables: each takes a session and the folder of tables and returns its full result."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tickerlake.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    packing,
    phrases,
    pii,
    simhash,
    token_counts,
    toxicity,
    url_filters,
    whitening,
)
from tickerlake.llm.columns import add_columns
from tickerlake.sources.tables import table_path

#: Action, host and path prefix of the url rules in force.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
BYTE_BPE, WORD_BPE, PIECES = "byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"
#: Tokens above which a document does not fit the model's context.
CONTEXT = 2048
#: Tokens of one training sequence.
SEQUENCE = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, root: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table)).select(*columns)


def _held_out() -> Column:
    """A fifth of the documents, by their id, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _digest(parts: Column, separator: str = ",") -> Column:
    return F.sha2(F.array_join(parts, separator), 256)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by the url rules and its aliases."""
    pages = _read(spark, root, "pages", "page_id", "url", "html")
    rules = spark.createDataFrame(URL_RULES, url_filters.RULE_SCHEMA)
    return url_filters.judge_urls(pages, rules, url_filters.page_links(pages))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item."""
    found = decontamination.contamination(_read(spark, root, "documents", "doc_id", "text"), _read(spark, root, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_read(spark, root, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, root, "documents", "doc_id", "text", "lang")
    model = language_id.train(docs.where(~_held_out()), tokenizer_file(PIECES))
    return language_id.identify(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the exact patterns, and all spans."""
    found = pii.find_personal_data(_read(spark, root, "documents", "doc_id", "text")).drop("text")
    exact = F.filter("spans", lambda s: s.pattern)
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    kinds = F.transform(exact, lambda s: s.kind)
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, _digest(written(exact)).alias("base_sha256"), F.array_join(written(F.col("spans")), ",").alias("spans"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occur in an earlier one."""
    docs = _read(spark, root, "documents", "doc_id", "text")
    return line_dedup.remove_shared_passages(docs).withColumn("changed", F.col("lines_removed") > 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, root, "documents", "doc_id", "text")
    labels = _read(spark, root, "labels", "doc_id", "toxic").where(~_held_out() & F.col("toxic").isNotNull())
    model = toxicity.train(toxicity.training_rows(docs, labels))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", _held_out()), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and the digest of what they decode to."""
    ranks = tokenizer_file(BYTE_BPE)
    tokens = byte_bpe.encode(_read(spark, root, "documents", "doc_id", "text"), ranks).drop("text")
    decoded = byte_bpe.decode(tokens, ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _digest(F.col("token_ids").cast("array<string>"), " ").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    links = embedding_dedup.near_vectors(_read(spark, root, "embeddings", "vec_id", "embedding", "label"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and word-BPE tokens, and whether it exceeds the context."""
    docs = _read(spark, root, "documents", "doc_id", "text")
    counted = token_counts.count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")), tokenizer_file(WORD_BPE))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, with the checksum of each piece's ids."""
    pieces = packing.pack(_read(spark, root, "documents", "doc_id", "text"), tokenizer_file(WORD_BPE), SEQUENCE, end=1)

    def prepare():
        checksum = lambda ids: crc32(np.asarray(ids, "<u4").tobytes())
        return lambda column: [pa.array([checksum(ids.values) for ids in column], pa.int64())]

    summed = add_columns(pieces, "token_ids", [StructField("ids_crc32", LongType())], prepare)
    length = F.size("token_ids").cast("long").alias("length")
    return summed.select("doc_id", "piece", "start", length, "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every embedding, one row for each."""
    rows = whitening.whiten(_read(spark, root, "embeddings", "vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The firmest phrases of each language."""
    found = phrases.collocations(_read(spark, root, "documents", "text", "lang"))
    return found.withColumn("rank", F.col("rank").cast("long"))

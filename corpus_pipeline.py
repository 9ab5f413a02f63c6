"""Turn raw documents into token sequences: five stages, each written before the next one reads it.

Ids may be null or repeated: rows are judged one by one, by their text. Of rows
with the same text one stays, the one with the smallest id; a null id comes last.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import byte_bpe, decontamination, language_id, line_dedup, queries, simhash
from tickerlake.llm.staging import stage
from tickerlake.sources.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """Give every row a number of its own, ``_row``, that later reads find unchanged."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Keep documents whose predicted language is one of ``languages``, by default all that the labels name.

    Documents without a letter have no language and go.
    """
    model = language_id.train(docs, queries.tokenizer_file(queries.PIECES))
    judged = language_id.identify(docs.withColumnRenamed("lang", "_lang"), model)
    accepted = set(model.languages if languages is None else languages) - {"und"}
    return judged.where(F.col("lang_pred").isin(accepted)).withColumnRenamed("_lang", "lang").select(docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = line_dedup.remove_shared_passages(docs)
    left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group: that with the smallest id, null last."""
    rows = _numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), doc_id="place")
    return rows.join(groups.where("place._row = component_id._row").select("place._row"), "_row", "left_semi").select(docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no ten consecutive words of a benchmark item."""
    tests = spark.read.parquet(table_path(sf_dir, "benchmark")).select("item_id", "text")
    rows = _numbered(docs)
    hit = decontamination.contamination(rows.select("_row", "text"), tests, doc_id="_row").where("n_hit > 0").select("_row")
    return rows.join(hit, "_row", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every remaining text; keep the ids beside it, and the digest of what they decode to."""
    ranks = queries.tokenizer_file(queries.BYTE_BPE)
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_passages),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("byte-level BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; ``languages`` are those to keep, by default all."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, apply in STAGES:
        options = {"languages": languages} if apply is known_language else {}
        docs = stage(apply(spark, docs, sf_dir, **options), "corpus")
    return docs

"""The text operators applied to whole tables: each query takes ``(spark, tables_dir)``.

Operators return texts, ids, spans and files; these queries reduce them to counts and digests that
are small enough to keep and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import (
    bpe,
    collisions,
    cover_tree,
    language,
    packing,
    repeats,
    shards,
    simhash,
    token_spans,
    warc,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training windows."""
    return packing.pack_documents(_table(spark, tables_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from compressed web archives, without its payload."""
    return warc.archive_pages(spark, _table(spark, tables_dir, "pages")).drop("payload", "url")


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document's source tag and of each line of its text."""
    return token_spans.count_tokens(_table(spark, tables_dir, "documents"), ["source", "text"])


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).withColumn(
        "kept_sha256", F.sha2("kept", 256)).drop("kept")


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, on which language identification is tested."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = _table(spark, tables_dir, "documents")
    return language.predict_language(docs, language.language_samples(docs, ~held_out())).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_texts(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 randomly ordered shards of equal row counts."""
    records = shards.shuffle_into_shards(_table(spark, tables_dir, "documents"))
    text = F.coalesce("record.text", F.lit(""))
    return records.select(
        "record.doc_id", shards.record_size("record.text").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one."""
    return cover_tree.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five vectors near to every fiftieth one by cosine, found approximately."""
    return collisions.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)

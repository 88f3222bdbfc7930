"""From raw documents to training windows, stage by stage.

Documents whose language is not clear go, then all but one of each group of near duplicates, then
passages that other documents repeat; what is left is packed. Every stage is a function of
``(spark, docs, tables_dir)``. Its result is stored before the next one reads it, so a lost executor
or a stopped run costs one stage.

Document ids may be null or repeated. So the first stage gives every row an id of its own in a last
column, which is stored with its result; the next two tell rows apart by it, and the last of them
drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm import language, packing, repeats, simhash
from registry_lake.sources.lake import fresh_dir

ROW_ID = "corpus_row_id"


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in, with row ids."""
    kept = language.keep_identified(docs, language.language_samples(docs, F.lit(True)))
    name = ROW_ID
    while name in docs.columns:
        name += "_"
    return kept.withColumn(name, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, docs.columns[-1], first="doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the strings of 200 bytes that occur more than once."""
    return repeats.without_repeats(docs, docs.columns[-1]).drop(docs.columns[-1])


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, in windows of up to 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Shuffling a corpus of any size into shards of equal row counts, in two passes.

The first pass scatters records by a seeded hash of their key into buckets that fit in a task's
memory. The second puts each bucket in random order (Fisher-Yates, as Spark's ``shuffle`` does) and
writes it. Buckets one after another make a random order of all records; it is cut into shards
whose sizes differ by one row at most, so that a bucket goes to one or two shards and nothing is
moved a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from registry_lake.llm.columns import named, record_of
from registry_lake.sources.lake import fresh_dir
from registry_lake.sources.tables import bounded_dimension

BUCKET_BYTES = 32 * 1024 * 1024
MOST_TASKS = 50_000
# Buckets, of a few bytes each, whose counts go to every task.
MOST_BROADCAST = 4_000_000


def record_size(text: str = "text") -> Column:
    """Bytes a record takes in a shard: its text in UTF-8 and 16 bytes besides."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shuffle_into_shards(docs: DataFrame, path: str | None = None, shards: int = 40, seed: int = 42,
                        key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
                        ) -> DataFrame:
    """Write all rows of ``docs`` in random order to ``shards`` folders under ``path``; return them.

    The result has ``shard``, ``slot`` (the row's place there, from 0) and the whole row as
    ``record``, so column names never clash. Shards hold equal row counts, or one more. Rows with
    equal or null keys are spread by their text; only exact copies stay together. The same seed, rows and bucket size give the same
    order. ``path`` defaults to a new folder beside the session's checkpoints.
    """
    spark = docs.sparkSession
    path = path or fresh_dir(spark, "shards")
    total = docs.agg(F.sum(record_size(text))).first()[0] or 0
    # At least one bucket for each shard, so that small inputs use the cluster, too.
    buckets = max(shards, -(-total // bucket_bytes))
    # The text tells rows apart whose keys are null or repeated.
    scatter = F.xxhash64(F.lit(seed), named(key), named(text))
    bucket = F.pmod(scatter, F.lit(buckets)).cast("int")
    # Shuffling costs by the partition, so beyond a number of them each takes buckets in a row.
    tasks = min(buckets, MOST_TASKS)
    task = F.expr(f"CAST(bucket * {tasks}L div {buckets} AS int)")

    # One row for each bucket: the running count places its records among all.
    sizes = docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("bucket", F.expr("sum(n) OVER (ORDER BY bucket) - n AS before"),
                          F.expr("sum(n) OVER () AS total"))
    shuffled = (
        docs.select(bucket.alias("bucket"), scatter.alias("order"), record_of(docs.columns).alias("record"))
        .withColumn("task", task).repartitionById(tasks, F.col("task"))
        .sortWithinPartitions("task", "bucket", "order")
        .groupBy("task", "bucket").agg(F.collect_list("record").alias("records"))
        .join(bounded_dimension(before, MOST_BROADCAST), "bucket")
        .select("before", "total", F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "record"))
    )
    place = F.col("before") + F.col("place")
    shard = F.expr(f"place * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    shuffled.select(place.alias("place"), "total", "record").withColumn("shard", shard).select(
        F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"), "record"
    ).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    record = docs.select(record_of(docs.columns).alias("record")).schema["record"]
    schema = StructType([StructField("slot", LongType()), record, StructField("shard", IntegerType())])
    return spark.read.schema(schema).parquet(path).select("shard", "slot", "record")

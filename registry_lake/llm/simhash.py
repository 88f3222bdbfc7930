"""Near-duplicate documents by SimHash, found by ball hashing that meets in the middle.

Two fingerprints within a radius of r bits become equal if one has up to half of the differing
bits flipped and the other the rest. So each fingerprint emits its variants within half the
radius, and fingerprints that share a variant are linked.

For an odd radius the halves differ by one bit, and two observations save most of the variants.
Fingerprints at an odd distance differ in parity, so only those with an even number of ones need
the longer half. And of any r bits, more than half lie in one half of the word, so its flips need
not mix both.

A variant's group holds distinct fingerprints close to one value, so its size is bounded whatever
the data. All are linked to the member with the fewest flips, never to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.columns import named
from registry_lake.operators.graph import link_components
from registry_lake.sources.lake import checkpoint_root

BITS = 64
SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's shingles.

    Words are runs of bytes without ASCII white space, and A to Z count as lower case. A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3
                 ) -> DataFrame:
    """``key`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint long")


def flips(radius: int, bits: int = BITS) -> tuple[list[int], list[int]]:
    """Bit masks that values with an odd and with an even number of ones emit."""
    near, far = radius // 2, radius - radius // 2
    signed = lambda places: sum(1 << b for b in places) - ((1 << BITS) if BITS - 1 in places else 0)
    odd = [signed(c) for n in range(near + 1) for c in combinations(range(bits), n)]
    halves = (range(bits // 2), range(bits // 2, bits)) if far > near else ()
    return odd, odd + [signed(c) for half in halves for c in combinations(half, far)]


def _variants(values: DataFrame, radius: int, bits: int = BITS) -> DataFrame:
    """Every row once for each ``variant`` of its ``value``, with the number of bits ``flipped``."""
    odd, even = (F.lit(masks) for masks in flips(radius, bits))
    masks = F.when(F.bit_count("value") % 2 == 0, even).otherwise(odd)
    return values.withColumn("mask", F.explode(masks)).withColumns({
        "variant": F.col("value").bitwiseXOR(F.col("mask")), "flipped": F.bit_count("mask"),
    }).drop("value", "mask")


def not_alone(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """The ``nodes`` that may have a near one, at a fraction of the cost of finding it.

    One 32-bit half of two near fingerprints differs in half the radius at most, so the same
    hashing over halves tells which fingerprints are alone. Up to some hundred million
    fingerprints, that is nearly all that have no near duplicate.
    """
    half = F.explode(F.array(*(F.struct(F.lit(i).alias("half"), F.expr(
        f"shiftrightunsigned(fingerprint, {32 * i}) & 4294967295L").alias("value")) for i in (0, 1))))
    keys = _variants(nodes.select("node", half.alias("half")).select("node", "half.*"), radius // 2, BITS // 2)
    group = Window.partitionBy("half", "variant").orderBy("node")
    met = keys.select("node", (F.lag("node").over(group).isNotNull() | F.lead("node").over(group).isNotNull()
                               ).alias("met")).where("met").select("node").distinct()
    return nodes.join(met, "node", "left_semi")


def near_links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``left``, ``right``) that connect all ``nodes`` within ``radius`` bits.

    ``nodes`` has distinct values of ``fingerprint`` and an id ``node``. Two near nodes are linked
    directly or through others that are near, too.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A row becomes a thousand, so even small input is spread over all tasks.
    spread = not_alone(nodes.repartition(tasks, "node"), radius).repartition(tasks, "node")
    variants = _variants(spread.select("node", F.col("fingerprint").alias("value")), radius)
    group = Window.partitionBy("variant").orderBy("flipped", "node")
    hub = F.first(F.struct("node", "flipped")).over(group)
    # Flips add up to the distance at most, so this verifies a colliding pair.
    return variants.withColumn("hub", hub).where(
        (F.col("hub.node") != F.col("node")) & (F.col("hub.flipped") + F.col("flipped") <= radius)
    ).select(F.col("hub.node").alias("left"), F.col("node").alias("right"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    radius: int = 3) -> DataFrame:
    """Each row's ``fingerprint`` and the group of near duplicates it belongs to.

    Returns ``key``, ``fingerprint`` and ``component_id``, the smallest key that can be reached
    over fingerprints that differ in ``radius`` bits or fewer (a row without near duplicates has
    its own). Null and empty texts have fingerprint 0 and are linked like any other. Keys should
    be unique. A row without a key takes the group that other rows with its fingerprint have, or
    null. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, key, text, words).checkpoint()
    nodes = found.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("node")).checkpoint()
    components = link_components(near_links(nodes, radius))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return found.join(groups, "fingerprint", "left").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                         radius: int = 3, first: str | None = None) -> DataFrame:
    """The rows of ``docs`` with the smallest key of their group, all columns unchanged.

    Rows without a key can't be told apart, so all of them stay. Rows that repeat a key are one
    document and stay or go together. If every row has a key of its own, ``first`` may name
    another column, null or repeated in places: then one row of each group stays, that with the
    smallest value there (nulls last) and, among equal ones, the smallest key.
    """
    groups = near_duplicates(docs, key, text, words, radius)
    if first is None:
        return docs.join(groups.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti"
                         ).select(*map(named, docs.columns))
    order = F.struct(F.col("first").isNull(), "first", key)
    kept = groups.select(key, "component_id").join(docs.select(key, F.col(first).alias("first")), key).groupBy(
        "component_id").agg(F.min_by(key, order).alias(key)).select(key)
    return docs.join(kept, key, "left_semi").select(*map(named, docs.columns))

"""Removing long byte strings that occur more than once in a corpus, by suffix sorting.

Every string of ``LENGTH`` bytes that starts at two places is found exactly, in three steps:

1. Neighbouring windows of ``LENGTH`` bytes that share their smallest hashed 64-byte piece (the
   anchor) form a run. Equal windows have equal anchors, so only runs with the same anchor can
   repeat each other, and most runs are alone with theirs. A run with the very same bytes as another
   repeats as a whole.
2. For anchors whose runs differ in part, the texts of the distinct runs are fetched, and the
   suffixes that start in them are sorted, deep and shallow: a multikey quicksort orders them by
   their first bytes, and blind tries order the groups that are still equal. Suffixes equal over
   ``LENGTH`` bytes repeat each other. The runs of a very common anchor are dealt to many sorts.
   Each also tells its distinct windows by their hashes, and those that two sorts name are repeats.
3. The repeated windows are joined back to their documents and cut out.

Only anchors, numbers and the texts of partly equal runs are shuffled, besides the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from registry_lake.llm.columns import record_of
from registry_lake.llm.words import ragged
from registry_lake.sources.lake import fresh_dir

LENGTH = 200
ANCHOR = 64
SLICE = 1 << 18
# Suffixes sorted at once, in bytes of text.
SORT_BYTES = 1 << 22
SHALLOW = 16
# Runs of one anchor that fit in one sort. More are dealt to several, which costs a hash for each window.
SHARE_RUNS = SORT_BYTES // (2 * LENGTH)
COMMON_ANCHORS, TRACKED_ANCHORS = 1_000, 10_000
BASE = np.uint64(0x9E3779B97F4A7C15)
# Stands for a null key, so that joins on the key need no filter and share one shuffle of the texts.
NO_KEY = -(1 << 63)
RUN_SCHEMA = "anchor long, content long, doc_id long, start long, windows int, copy int"


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hasher:
    """Hashes of substrings of a slice, from running sums modulo 2^64."""

    def __init__(self, size: int):
        self.power = _powers(size, int(BASE))
        self.inverse = _powers(size + 1, pow(int(BASE), -1, 1 << 64))
        self.symbol = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.symbol[data] * self.power[:len(data)], dtype=np.uint64)))

    def substrings(self, sums: np.ndarray, start, end) -> np.ndarray:
        value = (sums[end] - sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def runs(data: np.ndarray, hasher: Hasher, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``data``: anchor and content hashes, first window, number of windows."""
    count = len(data) - length + 1
    sums = hasher.sums(data)
    pieces = len(data) - ANCHOR + 1
    at = np.arange(pieces)
    hashes = hasher.substrings(sums, slice(0, pieces), slice(ANCHOR, None))
    # The low bits hold the place, so a minimum also tells where it is, and the first of equals.
    place = np.uint64(SLICE * 2 - 1)
    low = (hashes & ~place) | at.astype(np.uint64)
    width, span = 1, length - ANCHOR + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:count], low[span - width:span - width + count])
    first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    windows = np.diff(np.concatenate((first, [count])))
    anchor = hashes[(low[first] & place).astype(np.int64)]
    content = hasher.substrings(sums, first, first + windows + length - 1)
    return anchor, content, first, windows


def find_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The runs of every document (``doc_id``, ``text``) of at least ``length`` bytes.

    ``copy`` is 0 for a run whose content is new to its batch of documents. Of several equal ones
    the first has 1 and the others have numbers from 2 on: they are known to repeat.
    """
    names = [c.split()[0] for c in RUN_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SLICE + length)
        for batch in batches:
            parts = [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64, np.int32)]
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else b""
                for begin in range(0, len(data) - length + 1, SLICE):
                    anchor, content, first, windows = runs(data[begin:begin + SLICE + length - 1], hasher, length)
                    for part, values in zip(parts, (anchor, content, np.full(len(first), id_), first + begin, windows)):
                        part.append(values)
            anchor, content, ids, starts, windows = map(np.concatenate, parts)
            _, first, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            copy = np.where(times[which] > 1, np.arange(2, len(content) + 2), 0)
            copy[first[times > 1]] = 1
            columns = [anchor.view(np.int64), content.view(np.int64), ids, starts, windows.astype(np.int32),
                       copy.astype(np.int32)]
            yield pa.record_batch(list(map(pa.array, columns)), names)

    return docs.where(F.col("doc_id") != NO_KEY).mapInArrow(run, RUN_SCHEMA)


def repeated_suffixes(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Starts in each text whose next ``length`` bytes also start elsewhere in ``texts``."""
    sizes = np.array(list(map(len, texts)))
    offsets = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    # Eight bytes from each place as one number: they compare like the bytes themselves.
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(">u8")[:, 0].astype(np.uint64)
    suffix = ragged(offsets, np.maximum(sizes - length + 1, 0))
    group = np.zeros(len(suffix), np.int64)
    repeated = np.zeros(len(data), bool)
    depths = [*range(SHALLOW, length - 7, 8), *([length - 8] if length % 8 else [])]

    def split(keep: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        """Sort by the keys, number the groups of equal ones and drop suffixes that are alone."""
        nonlocal suffix, group
        order = np.lexsort(keys[::-1])
        changed = np.zeros(len(order), bool)
        for key in keys:
            changed[1:] |= key[order[1:]] != key[order[:-1]]
        number = np.cumsum(changed)
        several = np.bincount(number)[number] > 1 if len(number) else changed
        kept = keep[order[several]]
        suffix, group = suffix[kept], number[several]
        return order[several]

    # Shallow: multikey quicksort, a word at a time.
    for depth in range(0, SHALLOW, 8):
        split(np.arange(len(suffix)), group, words[suffix + depth])
    # Deep: each group becomes a node of a blind trie. It keeps only where its suffixes part from
    # the first one, and the word there; those that never do are repeats.
    since = np.zeros(len(suffix), np.int64)
    while len(suffix):
        first = suffix[np.searchsorted(group, group)]
        parted, equal = np.full(len(suffix), len(depths)), np.arange(len(suffix))
        for i, depth in enumerate(depths[since.min():], since.min()):
            differ = words[suffix[equal] + depth] != words[first[equal] + depth]
            parted[equal[differ]] = i
            equal = equal[~differ]
        several = np.bincount(group[equal], minlength=group[-1] + 1)[group[equal]] > 1
        repeated[suffix[equal[several]]] = True
        rest = np.flatnonzero(parted < len(depths))
        word = words[suffix[rest] + np.array(depths)[parted[rest]]]
        kept = split(rest, group[rest], parted[rest], word)
        since = parted[rest][kept]
    return [np.flatnonzero(repeated[o:o + n]) for o, n in zip(offsets, sizes)]


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Neighbouring starts as (begin, end) of the bytes they cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.concatenate(([0], cut + 1))].tolist(),
                    (starts[np.concatenate((cut, [len(starts) - 1]))] + length).tolist()))


def common_anchors(found: DataFrame) -> tuple[list[int], int]:
    """Anchors with more than ``SHARE_RUNS`` runs in ``found``, and into how many shares to deal them.

    The counts come from a sketch over all runs. They decide where runs are sorted, not what is found.
    """
    top = found.where("copy < 2").agg(F.expr(f"approx_top_k(anchor, {COMMON_ANCHORS}, {TRACKED_ANCHORS})")).first()[0]
    common = {t["item"]: t["count"] for t in top or () if t["count"] > SHARE_RUNS}
    return list(common), -(-max(common.values(), default=1) // SHARE_RUNS)


def distinct_windows(rows: list, repeated: list[np.ndarray], length: int) -> tuple[np.ndarray, ...]:
    """Hashes, documents and starts of windows that occur once in ``rows``, and hashes of the others."""
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    sizes = np.array([len(r[3]) for r in rows], np.int64)
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    begins, row = ragged(offsets, counts), np.repeat(np.arange(len(rows)), counts)
    hasher = Hasher(len(data) + 1)
    hashes = hasher.substrings(hasher.sums(data), begins, begins + length).view(np.int64)
    again = np.zeros(len(data), bool)
    again[np.concatenate([o + f for o, f in zip(offsets, repeated)])] = True
    again = again[begins]
    ids, starts = (np.array([r[i] for r in rows], np.int64) for i in (1, 2))
    row, inside = row[~again], (begins - offsets[row])[~again]
    return hashes[~again], ids[row], starts[row] + inside, np.unique(hashes[again])


def _sort_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by anchor; whole anchors, or whole shares of one, are sorted together."""
        def sorted_(rows: list) -> Iterator[pa.RecordBatch]:
            found = repeated_suffixes([r[3] for r in rows], length)
            out = [(r[1], r[2] + a, r[2] + b) for r, f in zip(rows, found) for a, b in spans(f, length)]
            ids, begins, ends = (pa.array([o[i] for o in out], pa.int64()) for i in range(3))
            yield pa.record_batch([pa.nulls(len(out), pa.int64()), ids, begins, ends], names)
            shared = [i for i, r in enumerate(rows) if r[4]]
            if shared:
                once, ids, begins, others = distinct_windows([rows[i] for i in shared], [found[i] for i in shared], length)
                yield pa.record_batch(list(map(pa.array, (once, ids, begins, begins + length))), names)
                yield pa.record_batch([pa.array(others), *[pa.nulls(len(others), pa.int64())] * 3], names)

        names = ["window", "doc_id", "begin", "end"]
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORT_BYTES and row[0] != rows[-1][0]:
                    yield from sorted_(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield from sorted_(rows)
    return run


def repeated_spans(docs: DataFrame, texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans (``doc_id``, ``begin``, ``end``) that cover every repeated string of ``docs``.

    ``texts`` are the same rows, partitioned by ``doc_id``.
    """
    found = find_runs(docs, length)
    common, shares = common_anchors(found)
    # Equal runs get the same share.
    found = found.withColumn("shared", F.col("anchor").isin(common)).withColumn("anchor", F.when(
        F.col("shared"), F.xxhash64("anchor", F.pmod("content", F.lit(shares)))).otherwise(F.col("anchor")))
    # Known copies need no comparison: groups of their own keep common passages from piling up.
    group = F.when(F.col("copy") > 1, F.col("copy")).otherwise(0)
    order = Window.partitionBy("anchor", group).orderBy("content", "doc_id", "start")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = F.lag("content").over(order), F.lead("content").over(order)
    marked = found.withColumns({
        "new": F.coalesce(before != F.col("content"), F.lit(True)),
        "last": F.coalesce(after != F.col("content"), F.lit(True)),
        "partly": (F.col("shared") & (F.col("copy") < 2)) | (F.first("content").over(everything) != F.last("content").over(everything)),
    }).withColumn("whole", F.expr("copy > 0 OR NOT (new AND last)")).where("whole OR partly")
    spark = docs.sparkSession
    path = fresh_dir(spark, "repeated-runs")
    marked.write.parquet(path)
    marked = spark.read.parquet(path)
    whole = marked.where("whole").select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))
    # One run of each content is enough to compare the others with.
    wanted = marked.where("new AND partly").select("anchor", "doc_id", "start", "windows", "shared")
    partly = texts.join(wanted, "doc_id").select(
        "anchor", "doc_id", "start",
        F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("windows") + length - 1).alias("bytes"),
        "shared",
    ).repartition("anchor").sortWithinPartitions("anchor")
    compared = partly.mapInArrow(_sort_runs(length), "window long, doc_id long, begin long, end long")
    if common:
        # Windows that occur once in their own sort, but in another one, too. A sort names each only once.
        span = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "begin", "end"))
        compared = compared.groupBy("window", F.when(F.col("window").isNull(), F.col("doc_id"))).agg(
            F.count(F.lit(1)).alias("sorts"), F.collect_list(span).alias("spans")
        ).where("window IS NULL OR sorts > 1").select(F.inline("spans"))
    return whole.unionByName(compared.select("doc_id", "begin", "end"))


def cut(data: bytes, found: list[dict] | None) -> tuple[bytes, int]:
    """``data`` without the bytes of the spans, and the number of gaps that leaves."""
    kept, at, gaps = [], 0, 0
    last = -1
    for begin, end in sorted((s["begin"], s["end"]) for s in found or ()):
        if begin > last:
            kept.append(data[at:begin])
            gaps += 1
        at = last = max(last, end)
    return b"".join([*kept, data[at:]]), gaps


def _cut_repeats(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """All rows with their text cut, counts of what went, and the other columns as ``record``."""
    others = record_of(c for c in docs.columns if c not in (key, text))
    id_ = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc_id")
    rows = docs.select(id_, F.col(text).alias("text"), others.alias("record"))
    texts = rows.repartition("doc_id")
    found = repeated_spans(rows.select("doc_id", "text"), texts, length).groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                before = batch.column("text").to_pylist()
                texts = [(t or "").encode() for t in before]
                kept, gaps = zip(*map(cut, texts, batch.column("found").to_pylist()))
                yield pa.record_batch([
                    batch.column("doc_id"), batch.column("record"),
                    pa.array([t if t is None else k.decode(errors="ignore") for t, k in zip(before, kept)], pa.string()),
                    pa.array(kept, pa.binary()), pa.array(map(len, texts), pa.int64()),
                    pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()), pa.array(gaps, pa.int64()),
                ], ["doc_id", "record", "text", "kept", "n_bytes", "n_removed", "n_spans"])

    counts = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = StructType([StructField("doc_id", LongType()), texts.schema["record"], StructField("text", StringType()),
                         StructField("kept", BinaryType()), *counts])
    return texts.join(found, "doc_id", "left").mapInArrow(
        run, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_KEY)))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH
                   ) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Texts are UTF-8 bytes. Other starts may be in the same document and may overlap, and strings
    are judged before anything is cut. Returns ``key`` (a unique integer), ``n_bytes`` before,
    ``n_removed``, ``n_spans`` (cut stretches) and the ``kept`` bytes, which may begin or end within a
    character. Null texts count as empty. A row with a null key is kept whole and not compared.
    Other columns are ignored.
    """
    return _cut_repeats(docs.select(key, text), key, text, length).select(
        F.col("doc_id").alias(key), "n_bytes", "n_removed", "n_spans", "kept")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH
                    ) -> DataFrame:
    """``docs`` with repeated strings cut from their texts; a character cut in two goes wholly.

    Texts without repeats, null ones included, stay as they are, and so do all other columns.
    """
    done = _cut_repeats(docs, key, text, length)
    return done.select(*(
        F.col("text").alias(c) if c == text else
        F.col("doc_id").cast(docs.schema[key].dataType).alias(c) if c == key else
        F.col("record").getField(c).alias(c) for c in docs.columns))

"""Language identification by compression: the language whose sample explains a text best.

Each language gets a Zstandard dictionary of raw sample text. A text compresses best against the
dictionary that already holds its words, so the smallest output names the language, and a narrow
lead over the second says that the text fits none of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.llm.words import once

UNKNOWN = "und"
# Bound of the training sample of each language, in rows; their texts are taken whole.
SAMPLE_ROWS = 100
LEVEL = 6
# Long texts are compressed in blocks, so that they lean on the dictionary, not on themselves.
BLOCK = 8_192
# Digits and ASCII punctuation tell nothing about the language.
NOISE = bytes(b for b in range(33, 127) if not chr(b).isalpha())
# Of held-out texts named rightly, 0.2 % have a smaller lead than this; of texts in a language that was
# left out of training, 98 % have.
MIN_MARGIN = 0.05
PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"


def _plain(text: str) -> bytes:
    return text.lower().encode().translate(None, NOISE)


def language_samples(docs: DataFrame, train: Column, text: str = "text", lang: str = "lang"
                     ) -> dict[str, bytes]:
    """Sample text of every language that occurs in rows where ``train`` holds, commonest first.

    The rows are the first by a hash of their text, so the sample doesn't depend on their order.
    Copies of a text count once. There are at most ``SAMPLE_ROWS`` texts for each language.
    """
    labelled = docs.where(train & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("order"), F.col(text).alias("text"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    samples: dict[str, list[bytes]] = {name: [] for name in sorted(sizes, key=lambda n: (-sizes[n], n))}
    # Only hashes are compared and shuffled; the texts of the first ones are fetched afterwards.
    first = labelled.select("lang", "order").distinct().withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("place") <= SAMPLE_ROWS)
    texts = labelled.join(F.broadcast(first.drop("place")), ["lang", "order"]).groupBy("lang", "order").agg(F.min("text").alias("text"))
    for r in texts.collect():
        samples[r.lang].append(_plain(r.text))
    return {name: b"\n".join(sorted(texts)) for name, texts in samples.items()}


def _build(samples: dict[str, bytes]) -> list[tuple[str, zstd.ZstdCompressor]]:
    compressors = []
    for name, sample in samples.items():
        dictionary = zstd.ZstdCompressionDict(sample.ljust(8), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        compressors.append((name, zstd.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                                      write_dict_id=False)))
    return compressors


def classify(text: str | None, compressors: list[tuple[str, zstd.ZstdCompressor]]) -> tuple[str, float]:
    """The best language and its lead: the share by which the second's output is larger.

    Without a letter, or without languages, the text is ``und`` with lead 0. Equal sizes go to
    the commonest language.
    """
    if not text or not compressors or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    data = _plain(text)
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in compressors]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((s for i, s in enumerate(sizes) if i != best), default=None)
    return compressors[best][0], 1.0 if second is None else 1 - sizes[best] / second


def _judge(docs: DataFrame, samples: dict[str, bytes], min_margin: float) -> Callable:
    """A function for tasks: languages, leads and acceptance of a column of texts."""
    shared = docs.sparkSession.sparkContext.broadcast({"content": samples})

    def judge(texts: pa.Array) -> tuple[list[str], list[float], pa.Array]:
        compressors = once(shared.value, _build)
        found = [classify(t.as_py(), compressors) for t in texts]
        accepted = [lead >= min_margin and name != UNKNOWN for name, lead in found]
        return [f[0] for f in found], [f[1] for f in found], pa.array(accepted, pa.bool_())

    return judge


def predict_language(docs: DataFrame, samples: dict[str, bytes], key: str = "doc_id",
                     text: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """The language of every whole text, from ``samples`` of known ones.

    Returns ``key``, ``lang_pred`` (``und`` for a null text or one without letters), ``score``, the
    lead over the second language from 0 to 1, and ``accepted``, false where the lead is below
    ``min_margin`` or there is no language. Repeated rows give repeated results; other columns
    are ignored.
    """
    judge = _judge(docs, samples, min_margin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, leads, accepted = judge(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(leads, pa.float64()), accepted],
                                  [key, "lang_pred", "score", "accepted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {PREDICTION_SCHEMA}")


def keep_identified(docs: DataFrame, samples: dict[str, bytes], text: str = "text",
                    min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is clear, all columns unchanged.

    Every row is judged by its own text where it lies, so null or repeated keys make no difference.
    """
    judge, column = _judge(docs, samples, min_margin), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(judge(batch.column(column))[2])

    return docs.mapInArrow(run, docs.schema)

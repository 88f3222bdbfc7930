"""Fingerprints that show how much two texts have in common, made from their improbable passages.

Every window of a text's bytes is rated by how rare its entropy is among all windows of the corpus.
Neighbouring windows vote for the rarest one within reach, and windows with enough votes are the
text's features: the same passage gives the same features wherever it stands. They go into a chain
of Bloom filters, a new one for every ``FILTER_FEATURES`` features. The share of bits that two
chains have in common, less what chance gives, is the likeness of their texts. A fingerprint is the
number of features, a colon and the filters in Base64.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

WINDOW = 16
# Windows that vote for one of them (a power of two), and the votes that make a feature.
NEIGHBOURS = 16
VOTES = 4
# Entropy classes, from all bytes different to all bytes equal; those beyond PLAIN say too little.
CLASSES = 1000
PLAIN = 600
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
# Windows and texts looked at together, which bounds memory whatever their length and number.
CHUNK = 1 << 17
TEXTS = 128

_C_LOG_C = np.array([0, *(round(1000 * c * np.log2(c)) for c in range(1, WINDOW + 1))], np.int64)
_GAP = bytes(WINDOW + NEIGHBOURS)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The entropy class of each window of ``data``, from one window to the next by counting."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = (data[:-k] == data[k:]).view(np.uint8)
        after[:-k] += same
        before[k:] += same
    gain = np.diff(_C_LOG_C)
    change = gain[before[WINDOW:]] - gain[after[:-WINDOW]]
    first = _C_LOG_C[np.bincount(data[:WINDOW])].sum()
    return (first + np.concatenate(([0], np.cumsum(change)))) * CLASSES // _C_LOG_C[-1]


def lay_out(texts: Iterable[str | None]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts' bytes with gaps between them, where each text begins, and its number of windows.

    A text shorter than a window is a single one, filled up with zeros.
    """
    parts = [(t or "").encode() for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    begins = len(_GAP) + np.cumsum(sizes + len(_GAP)) - sizes - len(_GAP)
    return _GAP + b"".join(p + _GAP for p in parts), begins, np.where(sizes, np.maximum(sizes - WINDOW, 0) + 1, 0)


def _window_mask(size: int, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, np.int8)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + counts, -1)
    return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def count_entropies(docs: DataFrame, text: str = "text") -> list[int]:
    """How many windows of all texts fall into each entropy class.

    The counts decide which passages are improbable, so only fingerprints made with the same counts
    can be compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES + 1, np.int64)
        for whole in batches:
            for begin in range(0, whole.num_rows, TEXTS):
                data, begins, counts = lay_out(whole.column(0).slice(begin, TEXTS).to_pylist())
                data, real = np.frombuffer(data, np.uint8), _window_mask(len(data), begins, counts)
                for at in range(0, len(data) - WINDOW, CHUNK):
                    classes = entropy_classes(data[at:at + CHUNK + WINDOW - 1])[:CHUNK]
                    total += np.bincount(classes[real[at:at + len(classes)]], minlength=CLASSES + 1)
        yield pa.record_batch([pa.array(range(CLASSES + 1), pa.int32()), pa.array(total)], ["class", "n"])

    totals = docs.select(text).mapInArrow(run, "class int, n long").groupBy("class").agg(F.sum("n").alias("n"))
    counted = dict(totals.collect())
    return [counted.get(c, 0) for c in range(CLASSES + 1)]


def feature_places(data: bytes, begins: np.ndarray, counts: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where in ``data`` the windows begin that win the votes of their neighbours."""
    data = np.frombuffer(data, np.uint8)
    real, votes = _window_mask(len(data), begins, counts), np.zeros(len(data), np.uint8)
    for at in range(0, len(data) - len(_GAP), CHUNK):
        classes = entropy_classes(data[at:at + CHUNK + NEIGHBOURS + WINDOW])
        # The rarest window wins, the first one among equals.
        best = np.where(real[at:at + len(classes)], rank[classes], CLASSES + 1) << 32 | np.arange(len(classes))
        reach = 1
        while reach < NEIGHBOURS:
            best = np.minimum(best[:-reach], best[reach:])
            reach *= 2
        best = best[:CHUNK]
        won = np.bincount(best[best >> 32 <= CLASSES] & 0xFFFFFFFF, minlength=len(classes))
        votes[at:at + len(won)] += won.astype(np.uint8)
    return np.flatnonzero(votes >= VOTES)


def chain_filters(features: Sequence[int]) -> str:
    """The fingerprint made of a text's features, in order of appearance."""
    if not features:
        return ""
    values = np.array(features, np.uint64)[:, None]
    slices = values >> (np.arange(HASHES, dtype=np.uint64) * np.uint64(11)) & np.uint64(FILTER_BITS - 1)
    filters = np.arange(len(features)) // FILTER_FEATURES
    bits = np.zeros((filters[-1] + 1) * FILTER_BITS, bool)
    bits[filters[:, None] * FILTER_BITS + slices.astype(np.int64)] = True
    return f"{len(features)}:{base64.b64encode(np.packbits(bits)).decode()}"


def fingerprint_texts(texts: Sequence[str | None], counts: Sequence[int]) -> list[str]:
    """The fingerprint of each text; an empty one for a null or empty text."""
    order = np.argsort(np.array(counts), kind="stable")
    order = np.concatenate((order[order <= PLAIN], order[order > PLAIN]))
    rank = np.empty(CLASSES + 1, np.int64)
    rank[order] = np.arange(CLASSES + 1)
    data, begins, windows = lay_out(texts)
    places = feature_places(data, begins, windows, rank)
    features = [xxhash.xxh64_intdigest(data[p:p + WINDOW]) for p in places.tolist()]
    borders = np.searchsorted(places, np.append(begins, len(data))).tolist()
    return [chain_filters(features[a:b]) for a, b in zip(borders, borders[1:])]


def fingerprinter(counts: Sequence[int]):
    """A function that turns a text column into fingerprints, given :func:`count_entropies`.

    Equal texts have equal fingerprints. A null or empty text has an empty one.
    """
    @F.arrow_udf(StringType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = []
        for begin in range(0, len(texts), TEXTS):
            found += fingerprint_texts(texts.slice(begin, TEXTS).to_pylist(), counts)
        return pa.array(found, pa.string())

    return fingerprint


def unpack_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint's filters, one in a row, and the number of features in each."""
    count, filters = text.split(":")
    filters = np.frombuffer(base64.b64decode(filters), np.uint64).reshape(-1, FILTER_BITS // 64)
    held = np.full(len(filters), FILTER_FEATURES)
    held[-1] = int(count) - FILTER_FEATURES * (len(filters) - 1)
    return filters, held


def shared_features(a: np.ndarray, held: np.ndarray, b: np.ndarray) -> float:
    """Share of ``a``'s features that its filters have in common with their best matches in ``b``."""
    ones, others = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    found, rows = 0.0, max(1, (1 << 20) // b.size)
    for at in range(0, len(a), rows):
        n = ones[at:at + rows, None]
        common = np.bitwise_count(a[at:at + rows, None] & b[None]).sum(axis=2, dtype=np.int64)
        chance, most = n * others / FILTER_BITS, np.sqrt(n * others)
        share = (common - chance) / np.maximum(most - chance, 1e-9)
        found += np.clip(share, 0, 1).max(axis=1) @ held[at:at + rows]
    return float(found / held.sum())


def fingerprint_likeness(a: str | None, b: str | None) -> float:
    """0 for nothing in common up to 1 for equal fingerprints, the same in both directions."""
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    (x, x_held), (y, y_held) = unpack_fingerprint(a), unpack_fingerprint(b)
    return min(shared_features(x, x_held, y), shared_features(y, y_held, x))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The likeness of two fingerprint columns, 0 to 1; null counts as an empty fingerprint."""
    return pa.array(map(fingerprint_likeness, a.to_pylist(), b.to_pylist()), pa.float64())

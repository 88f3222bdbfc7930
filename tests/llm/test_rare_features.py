"""Fingerprints of improbable passages: entropies, copies, edits and unrelated texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log2

import numpy as np
import pytest

from registry_lake.llm import rare_features as rare


def prose(seed: int, words: int) -> str:
    """Made-up words, different for each seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("etaoinshrdlu", k=r.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def counts(spark):
    docs = spark.createDataFrame([(prose(i, 200),) for i in range(50)] + [(None,), ("",)], "text string")
    return rare.count_entropies(docs)


def test_entropy_of_every_window(monkeypatch):
    data = (prose(1, 30) + "a" * 40 + "é一" * 9).encode()
    got = rare.entropy_classes(np.frombuffer(data, np.uint8))
    want = [sum(c * log2(c) for c in Counter(data[i:i + rare.WINDOW]).values()) for i in range(len(data) - rare.WINDOW + 1)]
    most = rare.WINDOW * log2(rare.WINDOW)
    assert np.abs(got - np.array(want) / most * rare.CLASSES).max() <= 1.1


def test_counts_cover_every_window(spark, counts, monkeypatch):
    assert sum(counts) == sum(len(prose(i, 200)) - rare.WINDOW + 1 for i in range(50))
    monkeypatch.setattr(rare, "CHUNK", 100)
    docs = spark.createDataFrame([(prose(i, 200),) for i in range(50)], "text string")
    assert rare.count_entropies(docs) == counts


def test_long_texts_are_worked_on_in_parts(counts, monkeypatch):
    texts = [prose(1, 3000), "short", prose(2, 100)]
    whole = rare.fingerprint_texts(texts, counts)
    monkeypatch.setattr(rare, "CHUNK", 333)
    assert rare.fingerprint_texts(texts, counts) == whole
    assert rare.fingerprint_texts(texts[2:], counts) == whole[2:]


def test_likeness_follows_the_shared_part(counts):
    for words in (40, 300, 5000):
        text, other = prose(words, words), prose(words + 1, words)
        for share in (0.25, 0.5, 0.75):
            cut = int(len(text) * share)
            for mixed in (text[:cut] + other[cut:], other[:cut] + text[cut:]):
                a, b = rare.fingerprint_texts([text, mixed], counts)
                kept = share if mixed.startswith(text[:20]) else 1 - share
                assert abs(rare.fingerprint_likeness(a, b) - kept) < 0.2
        a, b = rare.fingerprint_texts([text, other], counts)
        assert rare.fingerprint_likeness(a, b) < 0.1


def test_odd_texts(spark, counts):
    # Made up for the test; the last ones are copies.
    texts = [None, "", "a", "\x00" * 50, "b" * 100_000, "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    f = rare.fingerprinter(counts)
    rows = docs.select("doc_id", f("text").alias("f")).withColumn("self", rare.likeness("f", "f")).withColumn(
        "none", rare.likeness("f", rare.F.lit(None).cast("string"))).orderBy("doc_id").collect()
    assert [r.f == "" for r in rows] == [True, True, False, False, False, False, False]
    assert [r.self for r in rows] == [1.0] * 7 and [r.none for r in rows] == [1.0, 1.0, 0, 0, 0, 0, 0]
    assert rows[5].f == rows[6].f and len({r.f for r in rows}) == 5
    assert docs.limit(0).select(f("text")).count() == 0 and sum(rare.count_entropies(docs.limit(0))) == 0

"""Odd rows, all made up for the tests: new scripts, endless white space, missing ids, awkward column names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registry_lake.llm import (
    bpe,
    collisions,
    packing,
    repeats,
    shards,
    simhash,
    token_spans,
    warc,
    words,
)

AWKWARD = ["a name", "a.name", "_", "record", "task", "corpus_row_id"]


@pytest.fixture(scope="module")
def awkward(spark):
    same = "the same passage of text, over and over, " * 8
    rows = [(i if i % 2 else None, f"{i} {same} {i * 7}", *range(len(AWKWARD))) for i in range(40)]
    return spark.createDataFrame(rows, ["doc_id", "text", *AWKWARD])


@pytest.mark.parametrize("encoder", [lambda: bpe._build(words.read_vocabulary())[0],
                                     lambda: packing._build(open(words.tokenizer_file(words.VOCABULARY)).read())])
def test_every_character_is_split_like_the_library_does(encoder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], words.VOCABULARY))
    encoder = encoder()
    # The planes beyond hold no letters.
    points = [chr(c) for c in (*range(1, 0x33500), *range(0xE0000, 0xE0200)) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 500):
        # A letter on both sides shows whether the character joins words.
        text = " ".join(f"{c} a{c}b" for c in points[i:i + 500])
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(points[i]))


def test_endless_white_space_has_tokens(spark):
    encoding, _ = token_spans._build(open(words.tokenizer_file(token_spans.RANKS), "rb").read())
    for space in (" ", "\n", " \n　"):
        for text in (f"a b{space * 150_000}c d", f"{space * 150_000}", f"x\t{space * 120_000}\n\ny{space * 101_000} z"):
            want = encoding.encode_to_numpy(text, disallowed_special=())
            assert np.array_equal(token_spans.encode(encoding, text), want)
    docs = spark.createDataFrame([(1, " " * 5_000_000 + "end")], "doc_id long, text string")
    (row,) = token_spans.count_tokens(docs, ["text"]).collect()
    assert row.n_tokens == row.doc_tokens and row.n_tokens > 4_000_000


def test_tiny_vectors_are_compared(spark):
    rows = [(i, [x * 1e-170 for x in v]) for i, v in enumerate([(1.0, 2.0), (2.0, 4.1), (-1.0, 0.0), (0.0, 3.0)])]
    found = collisions.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [1, 3, 2]
    assert abs(max(r.score for r in found) - 10.2 / np.sqrt(5 * 20.81)) < 1e-12


def test_pages_without_ids_and_repeated_pages(spark):
    html = "<p>" + "long enough to be referred to " * 9
    rows = [(2, "u", html), (2, "u", html), (1, "u", html), (None, "u", html), (None, None, None), (2, "v", "short")]
    got = warc.archive_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got), key=repr) == sorted(
        [(1, "response", None, len(html)), (2, "revisit", 1, len(html)), (2, "revisit", 1, len(html)),
         (2, "response", None, 5), (None, "response", None, len(html)), (None, "response", None, 0)], key=repr)


def test_end_marks_fill_windows_too(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_TOKENS", 100)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")).coalesce(1)
    rows = packing.pack_documents(docs).collect()
    assert len(rows) == 1000 and len({r.sequence_id for r in rows}) > 1


def test_shards_spread_rows_without_keys(awkward, monkeypatch):
    for tasks in (3, 50_000):
        monkeypatch.setattr(shards, "MOST_TASKS", tasks)
        got = shards.shuffle_into_shards(awkward.withColumn("doc_id", F.lit(None).cast("long")), shards=7, bucket_bytes=500)
        rows = got.collect()
        assert sorted(r.record.text for r in rows) == sorted(r.text for r in awkward.collect())
        assert got.schema["record"].dataType.names == awkward.columns
        places = {}
        for r in rows:
            places.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(slots) == list(range(len(slots))) and len(slots) in (5, 6) for slots in places.values())


def test_awkward_columns_pass_through(awkward):
    keyed = awkward.withColumn("row", F.monotonically_increasing_id())
    cut = repeats.without_repeats(keyed, "row")
    assert cut.columns == keyed.columns and cut.count() == 40
    assert cut.select(F.max(F.length("text"))).first()[0] < 60
    assert {tuple(r)[2:8] for r in cut.collect()} == {tuple(range(6))}
    kept = simhash.drop_near_duplicates(keyed, "row", first="doc_id")
    assert sorted(kept.columns) == sorted(keyed.columns) and 0 < kept.count() <= 40

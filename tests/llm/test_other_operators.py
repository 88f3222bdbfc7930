"""Archives, languages, shards and vector search on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from registry_lake.llm import collisions, cover_tree, language, queries, shards, warc


def test_archives_round_trip(spark, tmp_path):
    page = "<p>made-up page</p>" * 20
    rows = [(5, "http://a/b c\r\n", page, 1), (2, None, page, 1), (9, "u", page, 1), (3, "u", None, 1), (4, "u", "", 1),
            (6, "u", "short", 1), (7, "u", "short", 1), (8, "u", "é\r\n\r\nWARC/1.1\r\n" * 30, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int")
    archives = warc.write_archives(pages, str(tmp_path / "out"))
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert archives.agg(F.sum("records")).first()[0] == len(found) == len(rows)
    for page_id, _, html, _ in rows:
        r = found[page_id]
        assert r.payload_bytes == len((html or "").encode())
        assert r.refers_to == (2 if page_id in (5, 9) else None)
        assert r.payload == (None if r.refers_to else (html or "").encode())
    assert warc.archive_pages(spark, pages.limit(0)).count() == 0


def test_dictionary_knows_pages_that_come_late(tmp_path):
    # Made-up records: 3 MB of random letters, then short pages that share most of their text.
    rnd = random.Random(1)
    frame = "".join(rnd.choices("abcdefghij", k=1000))
    records = [bytes(rnd.choices(b"klmnopqrstuvwxyz", k=3000)) for _ in range(1000)]
    records += [f"{frame} {i}".encode() for i in range(3000)]
    _, count, size = warc._write_archive(str(tmp_path), iter(records))
    _, _, early = warc._write_archive(str(tmp_path), iter(records[:1000]))
    assert count == len(records) and size - early < 3000 * 100


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    judged = queries.document_languages(spark, sf001).where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id")
    right, total = judged.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert right / total > 0.9


@pytest.mark.parametrize("unknown", ["fr", "de"])
def test_texts_in_unknown_languages_are_rejected(spark, sf001, unknown):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND text RLIKE '[a-z]'")
    foreign = F.col("lang") == unknown
    samples = language.language_samples(docs, ~queries.held_out() & ~foreign)
    tested = docs.where(queries.held_out() | foreign)
    judged = language.predict_language(tested, samples).join(tested.select("doc_id", "lang"), "doc_id")
    accepted = {r.foreign: r.share for r in judged.groupBy(foreign.alias("foreign")).agg(
        F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted[False] > 0.97 and accepted[True] < 0.1


def test_language_of_odd_texts(spark):
    rows = [(1, "der hund und die katze und das haus", "de"), (2, "the dog and the cat and the house", "en"),
            (3, None, "en"), (4, "", None), (5, "12 !?", "en"), (6, "und das haus und die katze", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.language_samples(docs, F.lit(True))
    found = {r.doc_id: r for r in language.predict_language(docs, samples).collect()}
    assert [found[i].lang_pred for i in (1, 2, 6)] == ["de", "en", "de"]
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (3, 4, 5))
    assert {r.lang_pred for r in language.predict_language(docs, {}).collect()} == {"und"}
    assert {r.doc_id for r in language.keep_identified(docs, samples).collect()} == {1, 2, 6}
    assert language.predict_language(docs.limit(0), samples).count() == 0


def test_copies_count_once_in_language_samples(spark):
    # Made-up texts, each copied more often than a sample has rows.
    texts = ["der hund schläft", "die katze trinkt milch", "das haus ist alt", "wir gehen nach hause"]
    docs = spark.createDataFrame([(t, "de") for t in texts] * (language.SAMPLE_ROWS + 1), "text string, lang string")
    sample = language.language_samples(docs, F.lit(True))["de"]
    assert sorted(sample.decode().split("\n")) == sorted(texts)


@pytest.mark.parametrize("n", [0, 3, 1003])
def test_shards_are_even_and_complete(spark, tmp_path, n):
    docs = spark.range(n).selectExpr("id AS doc_id", "IF(id % 7 = 0, NULL, repeat('x', id % 50)) AS text", "'s' AS shard")
    found = shards.shuffle_into_shards(docs, str(tmp_path / "out"), shards=10).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[i]) for i in range(10)]
    assert max(counts) - min(counts) <= 1 and sum(counts) == n
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(tuple(r.record) for r in found) == sorted(map(tuple, docs.collect()))


def made_up_vectors(spark, n=3000):
    rnd = np.random.default_rng(4)
    centers = rnd.normal(size=(20, 16))
    rows = [(i, (centers[i % 20] + 0.3 * rnd.normal(size=16)).tolist()) for i in range(n)]
    rows += [(n + i, rows[5][1]) for i in range(30)]  # ties
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(n + 100 + i, v) for i, v in enumerate(odd)]
    random.Random(1).shuffle(rows)
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def valid(rows):
    return {i: np.array(v) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all()}


def test_highest_products_are_exact(spark):
    rows, df = made_up_vectors(spark)
    vectors = {i: np.floor(1024 * v) for i, v in valid(rows).items()}
    want = set()
    for q in (i for i in vectors if i % 100 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, cover_tree.top_products(df, F.col("vec_id") % 100 == 0).collect())) == want
    few = df.where("vec_id IN (0, 1, 2)")
    assert cover_tree.top_products(few, F.col("vec_id") == 0).count() == 2
    assert cover_tree.top_products(df.limit(0), F.lit(True)).count() == 0


def test_nearest_reach_the_promised_recall(spark):
    rows, df = made_up_vectors(spark)
    vectors = {i: v / np.linalg.norm(v) for i, v in valid(rows).items() if v.any()}
    found = defaultdict(set)
    for r in collisions.nearest(df, F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].add(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    hits = total = 0
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-round(vectors[q] @ v, 12), i) for i, v in vectors.items() if i != q)[:5]
        hits, total = hits + len(found[q] & {i for _, i in best}), total + 5
    assert hits / total >= 0.9
    assert collisions.nearest(df.limit(0), F.lit(True)).count() == 0

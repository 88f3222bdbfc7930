"""The queries over whole tables: every digest and count against plain Python, on rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from registry_lake.llm import queries, words

PASSAGE = "This passage of more than two hundred bytes stands in two documents, so both of them lose it entirely. " * 2
TEXTS = ["One two three four five.", "one TWO three four five.", None, "", f"Début. {PASSAGE}Fin.", f"{PASSAGE}Another end, with more words."]
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, "http://x", t) for i, t in enumerate([PASSAGE, PASSAGE, None, "é"])],
                          "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], words.VOCABULARY))


def test_token_digests(spark, folder, library):
    for r in queries.token_digests(spark, folder).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_packed_windows(spark, folder, library):
    rows = queries.packed_windows(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    for r in rows:
        ids = np.array([*library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_repeated_text(spark, folder):
    rows = {r.doc_id: r for r in queries.repeated_text(spark, folder).collect()}
    kept = [t or "" for t in TEXTS[:4]] + ["Début. Fin.", "Another end, with more words."]
    for i, text in enumerate(kept):
        size = len((TEXTS[i] or "").encode())
        assert tuple(rows[i])[1:] == (size, size - len(text.encode()), int(i > 3), sha(text))


def test_near_duplicate_groups(spark, folder):
    rows = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    votes = np.zeros(64, int)
    for shingle in ("one two three", "two three four", "three four five."):
        votes += [xxhash.xxh64_intdigest(shingle, 42) >> b & 1 for b in range(64)]
    print_ = sum(1 << b for b in range(64) if 2 * votes[b] > 3)
    assert rows[0].fingerprint == rows[1].fingerprint == f"{print_:016x}" and rows[2].fingerprint == "0" * 16
    assert [rows[i].component_id for i in range(4)] == [0, 0, 2, 2]


def test_shuffled_shards(spark, folder):
    rows = queries.shuffled_shards(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32, r.slot) for r in rows) == [
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), 0) for i, t in enumerate(TEXTS)]
    assert len({r.shard for r in rows}) == len(TEXTS) and {r.law for r in rows} == {"rows"}


def test_archived_pages(spark, folder):
    rows = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert [(rows[i].record_type, rows[i].refers_to, rows[i].payload_bytes, rows[i].payload_digest) for i in range(4)] == [
        ("response", None, len(PASSAGE), sha(PASSAGE)), ("revisit", 0, len(PASSAGE), sha(PASSAGE)),
        ("response", None, 0, sha("")), ("response", None, 2, sha("é"))]


def test_section_tokens(spark, folder):
    rows = queries.section_tokens(spark, folder).collect()
    assert {(r.doc_id, r.field) for r in rows} == {(i, "source") for i in range(6)} | {(i, "text") for i in (0, 1, 4, 5)}
    assert all(r.length == len("web\n") for r in rows if r.field == "source")

"""Merkle roots and witnesses against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from registry_lake.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


# Made up for the test: null keys, groups and texts, repeated rows and keys, and columns named like results.
ROWS = [(i, "ab"[i % 3 == 0], f"text {i} é") for i in range(45)] + [
    (7, "b", "another text"), (8, "b", "text 8 é"), (None, "b", None), (None, None, ""), (3, None, "x"), (99, "", "alone")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(*r, "r", 0) for r in ROWS], "doc_id long, lang string, text string, root string, place int")


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_and_witnesses(docs, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    groups = {}
    for key, lang, text in ROWS:
        groups.setdefault(lang, []).append((key is not None, key or 0, leaf(key, text)))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    subroots = {g: root_of([h for *_, h in sorted(groups[g])]) for g in names}
    root = root_of([subroots[g] for g in names])

    for table in (docs, docs.orderBy("text").repartition(7)):
        rows = merkle.manifest(table, ["doc_id", "text"], keep=("lang",)).withColumn(
            "folded", merkle.fold("leaf", "witness")).collect()
        assert len(rows) == len(ROWS) and {r.root for r in rows} == {root}
        assert all(r.folded == root and r.subroot == subroots[r.lang] for r in rows)
        assert sorted(r.leaf for r in rows) == sorted(leaf(k, t) for k, _, t in ROWS)


def test_a_changed_record_does_not_lead_to_the_root(docs):
    rows = merkle.manifest(docs, ["doc_id", "text"]).withColumn(
        "folded", merkle.fold(merkle.digest_fields("doc_id", merkle.F.lit("forged")), "witness"))
    assert rows.where("folded = root").count() == 0


def test_field_borders_and_nulls_matter(spark):
    row = spark.createDataFrame([("a", "b", None, "")], "a string, b string, n string, e string")
    ab = [("a", "b"), ("b", "a"), ("a", "n"), ("a", "e"), ("n", "a")]
    got = row.select(*(merkle.digest_fields(*pair) for pair in ab)).first()
    assert list(got) == [leaf("a", "b"), leaf("b", "a"), leaf("a", None), leaf("a", ""), leaf(None, "a")]
    assert len(set(got)) == len(ab)


def test_empty_table(docs):
    assert merkle.manifest(docs.limit(0), ["text"]).count() == 0

"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from registry_lake.llm import periodic


def all_runs(words, exponent, shortest):
    n, found = len(words), []
    for p in range(1, n // exponent + 1):
        same = [words[i] == words[i + p] for i in range(n - p)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + p
                smaller = any(all(words[x] == words[x + q] for x in range(start, start + length - q)) for q in range(1, p))
                if i > start and length >= max(shortest, exponent * p) and not smaller:
                    found.append((start, length, p))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 8)), max_size=6),
       st.sampled_from([(4, 6), (2, 2), (3, 5)]))
def test_runs_equal_an_exhaustive_search(parts, limits):
    words = [w for unit, times in parts for w in unit * times]
    assert periodic.periodic_runs(words, *limits) == all_runs(words, *limits)


def test_odd_rows(spark):
    # Made up for the test: white space only, one word, a stuck generator, overlapping runs, copies.
    stuck = "so " + "on and " * 200_000 + "on"
    texts = [None, "", " \t\n", "one", stuck, "x y\x0bx  y x\ny x y end", "x y\x0bx  y x\ny x y end", "a b " * 3, "z " * 6]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, `start.x` int")
    rows = {r.doc_id: r for r in periodic.find_periodic_runs(docs).collect()}
    runs = {i: [tuple(r) for r in row.runs] for i, row in rows.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(1, 400_001, 2)], 5: [(0, 8, 2)], 6: [(0, 8, 2)], 7: [], 8: [(0, 6, 1)]}
    assert [rows[i].collapsed for i in range(9)] == [
        "", "", "", "one", "so on and", "x y end", "x y end", "a b a b a b", "z"]
    assert rows[0].strongest is None and tuple(rows[5].strongest) == (0, 8, 2)
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run_and_ties(spark):
    docs = spark.createDataFrame([(None, "a b " * 4 + "c " * 8 + "d " * 8)], "doc_id long, text string")
    row = periodic.find_periodic_runs(docs).first()
    assert row.doc_id is None and [tuple(r) for r in row.runs] == [(0, 8, 2), (8, 8, 1), (16, 8, 1)]
    assert tuple(row.strongest) == (8, 8, 1) and row.collapsed == "a b c d"

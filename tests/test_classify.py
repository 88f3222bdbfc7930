"""Predicted codes against counts made row by row, and what a row's own code may change."""

from __future__ import annotations

import random
from collections import Counter
from math import log

from pyspark.sql import functions as F

from registry_lake.operators.classify import PART, SMOOTHING, predict_label

SCHEMA = "id int, label string, votes array<array<string>>"


def likeliest(rows, id_):
    """Learn from all rows but one, then judge that one."""
    votes = next(v for i, _, v in rows if i == id_)
    others = [(label, v) for i, label, v in rows if i != id_ and label is not None]
    sizes = Counter(label for label, _ in others)
    pairs = Counter((t, label) for label, v in others for group in v for t in group)
    cast = sum(bool(g) for g in votes)

    def likely(label):
        total = round(PART * (log(sizes[label]) - cast * log(sizes[label] + 2 * SMOOTHING)))
        return total + sum(round(PART * log(pairs[t, label] / SMOOTHING + 1) / len(g)) for g in votes for t in g)
    return min(sizes, key=lambda label: (-likely(label), label), default=None)


def test_equals_leaving_each_row_out(spark):
    r = random.Random(2)
    rows = []
    for i in range(150):
        label = r.choice("aaabbcd")
        colour = label if r.random() < 0.7 else r.choice("abcd")
        rows.append((i, label if r.random() < 0.8 else None, [[f"colour={colour}"], r.sample(["x", "y", "z", label], r.randint(0, 4))]))
    rows += [(200, "alone", [["colour=a"], []]), (201, None, [[], []]), (202, "a", [["never seen"], []])]
    got = {x.id: x.predicted for x in predict_label(spark.createDataFrame(rows, SCHEMA), "id").collect()}
    assert got == {i: likeliest(rows, i) for i, *_ in rows}


def test_no_other_label_gives_null(spark):
    rows = [(1, "a", [["x"]]), (2, None, [["x"]]), (3, None, [])]
    got = {x.id: x.predicted for x in predict_label(spark.createDataFrame(rows, SCHEMA), "id").collect()}
    assert got == {1: None, 2: "a", 3: "a"}
    assert predict_label(spark.createDataFrame([], SCHEMA), "id").count() == 0

"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters and co-occurrence.

All of them aggregate inside each task first and ship only the task's summary through the
shuffle, so a value holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.sources.tables import bounded_dimension

# The per-task summaries below run in executors' Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias("n_approx")
    )


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about ``1/accuracy``) per group.

    Each quantile is an observed value of the group.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))


def frequent_items(df: DataFrame, column: str, support: float, k: int = 1_000,
                   tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``support`` of all rows, with approximate row counts, in one pass.

    The sketch tracks ``tracked`` values, so a count is off by about ``1 / tracked`` of the rows at
    most, and up to that many distinct values are counted exactly.
    """
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("rows"))
    return top.select("rows", F.inline("top")).where(F.col("count") >= support * F.col("rows")).select(
        "item", F.col("count").cast("double").alias("approx_rows"))


def _gram(rows: range, columns: range):
    """Partial counts of entities that hold both an item of ``rows`` and one of ``columns``."""
    def incidence(codes: pd.Series, of: range) -> np.ndarray:
        x = np.zeros((len(codes), len(of)), dtype=np.float32)
        entity = np.repeat(np.arange(len(codes)), codes.map(len).to_numpy())
        item = np.concatenate([*codes.to_numpy(), np.zeros(0)]).astype(np.int64)
        inside = (item >= of.start) & (item < of.stop)
        x[entity[inside], item[inside] - of.start] = 1.0
        return x

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((len(rows), len(columns)), dtype=np.int64)
        for pdf in batches:
            gram += np.rint(incidence(pdf["codes"], rows).T @ incidence(pdf["codes"], columns)).astype(np.int64)
        a, b = np.nonzero(gram)
        a, b, n = a + rows.start, b + columns.start, gram[a, b]
        upper = a <= b
        yield pd.DataFrame({"a": a[upper].astype(np.int32), "b": b[upper].astype(np.int32), "n": n[upper]})
    return summarise


# Items whose counts a task holds as one square block.
BLOCK_CODES = 2048


def cooccurrence_counts(pairs: DataFrame, entity: str, item: str) -> DataFrame:
    """Co-occurrence counts of items over entities, as the upper triangle of ``X^T X``.

    ``pairs`` holds distinct (entity, item) pairs. Items are numbered in text order; each task
    multiplies its own 0/1 entity-by-item matrix, block by block where there are more than
    ``BLOCK_CODES`` items, and emits partial counts, which a ``groupBy`` sums. No entity's item pairs are ever
    listed. Output ``(item_a, item_b, n)`` with ``item_a <= item_b``; the diagonal holds each
    item's entity count.
    """
    codes = pairs.select(item).distinct()
    n_codes = codes.count()
    numbered = bounded_dimension(codes.withColumn(
        "_idx", (F.row_number().over(Window.orderBy(item)) - 1).cast("int")
    ))
    per_entity = pairs.join(numbered, item).groupBy(entity).agg(
        F.collect_list("_idx").alias("codes")
    )
    blocks = [range(i, min(i + BLOCK_CODES, n_codes)) for i in range(0, max(n_codes, 1), BLOCK_CODES)]
    partial = reduce(DataFrame.unionByName, (
        per_entity.select("codes").mapInPandas(_gram(rows, columns), "a int, b int, n long")
        for i, rows in enumerate(blocks) for columns in blocks[i:]))
    sums = partial.groupBy("a", "b").agg(F.sum("n").alias("n"))
    name_a = numbered.select(F.col("_idx").alias("a"), F.col(item).alias("item_a"))
    name_b = numbered.select(F.col("_idx").alias("b"), F.col(item).alias("item_b"))
    return sums.join(name_a, "a").join(name_b, "b").select("item_a", "item_b", "n")

"""Comparing a set of query vectors with all vectors, block by block.

Queries and vectors are dealt to blocks of bounded size by a hash of their id. Each pair of a query
block and a vector block is one group, which a search method handles in memory; the best results of
all groups are then merged for each query. Work grows with queries times vectors, memory with
neither.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, VECTOR_BLOCK = 2_048, 16_384


def usable(vector: str) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def search_blocks(vectors: DataFrame, is_query: Column, k: int, score_type: str,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """The ``k`` best of ``vectors`` (``vec_id``, ``vector``) for each that ``is_query`` holds for.

    ``search(query ids, queries, ids, vectors)`` returns arrays of query ids, vector ids and scores
    that include each query's ``k`` best of that block. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, highest first and equal ones by id. Vectors only meet others of
    their own dimension.
    """
    count, asked = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((count, VECTOR_BLOCK), (asked, QUERY_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = [F.size("vector").alias("dimension"), "vec_id", "vector"]
    queries = vectors.where(is_query).select(*columns, F.lit(True).alias("query"), block(query_blocks).alias("row"),
                                             all_of(blocks).alias("column"))
    others = vectors.select(*columns, F.lit(False).alias("query"), all_of(query_blocks).alias("row"),
                            block(blocks).alias("column"))

    def run(group: pa.Table) -> pa.Table:
        asked, among = (group.filter(pc.equal(group["query"], flag)) for flag in (True, False))
        found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        if len(asked) and len(among):
            found = search(asked["vec_id"].to_numpy(), matrix(asked), among["vec_id"].to_numpy(), matrix(among))
        kinds = pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64()
        return pa.table([pa.array(c).cast(t) for c, t in zip(found, kinds)], ["query_id", "vec_id", "score"])

    found = queries.unionByName(others).groupBy("dimension", "row", "column").applyInArrow(
        run, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

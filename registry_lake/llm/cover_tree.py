"""Exact search for the highest inner products with two cover trees.

Queries and vectors are each arranged in a tree whose nodes cover their points within a radius. A
pair of nodes is skipped when even the best product that their radii allow is below the worst k-th
score within the query node, so whole groups of queries skip whole groups of vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.vectors import search_blocks, usable

LEAF = 64
SCALE = 1024


class Node:
    """Points within ``radius`` of ``center``; inner nodes have children that share them out."""

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self.members, self.center = members, points[members[0]]
        distance = np.linalg.norm(points[members] - self.center, axis=1)
        self.radius = distance.max()
        self.norm = np.linalg.norm(self.center)
        self.children: list[Node] = []
        if len(members) <= LEAF or self.radius == 0:
            return
        # Cover the points with balls of a smaller radius around points that are not yet covered.
        limit, rest, groups = self.radius / 1.3, members, []
        while len(rest):
            near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= limit
            groups.append(rest[near])
            rest = rest[~near]
            if len(groups) * LEAF > len(members):
                break  # scattered points: one more ball each would save nothing
        for i in range(0, len(rest), LEAF):
            groups.append(rest[i:i + LEAF])
        self.children = [Node(points, g) for g in groups]


def bounds(query: Node, nodes: list[Node]) -> np.ndarray:
    """The highest product that a point of ``query`` and one of each node can have."""
    centers = np.stack([n.center for n in nodes])
    radius, norm = (np.array([getattr(n, a) for n in nodes]) for a in ("radius", "norm"))
    # The last factor covers rounding in the radii.
    return (centers @ query.center + query.norm * radius + (norm + radius) * query.radius) + 1e-9 * (
        (query.norm + query.radius) * (norm + radius))


class Search:
    """The ``k`` best vectors of each query: highest product first, then smallest id."""

    def __init__(self, query_ids, queries, ids, vectors, k: int):
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids, vectors, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        everything = Node(vectors, np.arange(len(vectors)))
        self.visit(Node(queries, np.arange(len(queries))), [everything])

    def visit(self, query: Node, nodes: list[Node]) -> None:
        # Go down one level of the vectors' tree for each level of the queries'.
        nodes = [c for n in nodes for c in n.children or [n]]
        nodes = self.promising(query, nodes)
        if query.children:
            for child in query.children:
                self.visit(child, nodes)
            return
        while nodes:
            # The best node first: it raises the bar for all others.
            best = nodes.pop(0)
            if best.children:
                nodes = best.children + nodes
            else:
                self.compare(query.members, best.members)
            nodes = self.promising(query, nodes)

    def promising(self, query: Node, nodes: list[Node]) -> list[Node]:
        """Nodes that may hold one of the best ``k`` for a member of ``query``, best first."""
        if not nodes:
            return []
        bound = bounds(query, nodes)
        worst = self.scores[query.members, -1].min()
        return [nodes[i] for i in np.argsort(-bound, kind="stable") if bound[i] >= worst]

    def compare(self, asked: np.ndarray, members: np.ndarray) -> None:
        scores = self.queries[asked] @ self.vectors[members].T
        scores[self.query_ids[asked][:, None] == self.ids[members]] = -np.inf
        scores = np.concatenate((self.scores[asked], scores), axis=1)
        found = np.concatenate((self.found[asked], np.broadcast_to(self.ids[members], (len(asked), len(members)))), axis=1)
        order = np.lexsort((found, -scores))[:, :self.k]
        self.scores[asked] = np.take_along_axis(scores, order, 1)
        self.found[asked] = np.take_along_axis(found, order, 1)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` others with the highest inner product.

    Components count as whole numbers, ``floor(1024 * x)``, so scores are exact as long as they are
    below 2^53. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; equal scores go to the smaller
    id, and fewer rows than ``k`` are all returned. Null and empty vectors, and those with a null or
    non-finite component, take no part. Keys must be unique integers; other columns are ignored.
    """
    def search(query_ids, queries, ids, points):
        done = Search(query_ids, queries, ids, points, k)
        valid = np.isfinite(done.scores)
        return np.repeat(query_ids, valid.sum(1)), done.found[valid], done.scores[valid]

    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(usable(vector)).select(F.col(key).alias("vec_id"), whole.alias("vector"), is_query.alias("asked"))
    return search_blocks(rows, F.col("asked"), k, "long", search)

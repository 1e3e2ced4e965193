"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on the difference of two of them.  A
query walks all trees at once: one priority queue holds the branches not taken, nearest boundary
first, and gives the leaves to search.  Rows and queries that share a leaf are compared exactly.

How many leaves a search opens is not guessed: a bounded set of queries is answered by brute force,
and the number is the smallest that finds the wanted share of their true neighbours.

The forest is grown from a bounded sample and is all that is sent to every task; all rows are indexed.
A leaf with very many rows, such as copies of one vector, is searched in parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, saved
from tabshift.llm.vectors import best, matrix, packed

TREES = 16
LEAF_ROWS = 1 << 10
PART_ROWS = 1 << 13
SAMPLE_ROWS = 1 << 15
PROBES = 128


class Forest:
    """Trees as arrays: node i splits at normal[i] . v > offset[i]; a negative child -n - 1 is leaf n."""

    def __init__(self, sample: np.ndarray, leaves: int, trees: int = TREES, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.leaves = 0
        normals, offsets, children = [], [], []

        def grow(rows: np.ndarray, wanted: int) -> int:
            if wanted > 1 and len(rows) > 1:
                a, b = sample[self.random.choice(rows, 2, replace=False)]
                along = sample[rows] @ (a - b)
                middle = float(np.median(along))
                right = along > middle
                if right.any():
                    at, size = len(normals), float(np.linalg.norm(a - b))
                    normals.append((a - b) / size)
                    offsets.append(middle / size)
                    children.append([0, 0])
                    children[at] = [grow(rows[~right], wanted // 2), grow(rows[right], wanted - wanted // 2)]
                    return at
            self.leaves += 1
            return -self.leaves
        self.roots = [grow(np.arange(len(sample)), leaves) for _ in range(trees)]
        self.normals = np.array(normals, np.float32).reshape(-1, max(1, sample.shape[1]))
        self.offsets, self.children = np.array(offsets, np.float32), np.array(children, np.int64).reshape(-1, 2)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (open_ := np.nonzero(node >= 0)[0]).size:
                at = node[open_]
                right = np.einsum("nd,nd->n", vectors[open_], self.normals[at]) > self.offsets[at]
                node[open_] = self.children[at, right.astype(int)]
            found[:, tree] = -node - 1
        return found

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """Leaves of all trees, those with the nearest boundaries first."""
        margins = (self.normals @ vector - self.offsets).tolist() if len(self.offsets) else []
        queue = [(0.0, root) for root in self.roots]
        while queue:
            far, node = heapq.heappop(queue)
            while node >= 0:
                margin, (left, right) = margins[node], self.children[node].tolist()
                near, other = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (max(far, abs(margin)), other))
                node = near
            yield -node - 1


def direction(v: np.ndarray) -> np.ndarray:
    """The vector at a scale at which its squares neither overflow nor vanish."""
    return v / np.abs(v).max()


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows with the largest cosine for each query."""
    rows = rows.sort_values(["vec_id", "packed"]).drop_duplicates()
    a, b = matrix(queries["packed"], "<f8"), matrix(rows["packed"], "<f8")
    width = max(a.shape[1], b.shape[1])
    a, b = (units(np.pad(x, ((0, 0), (0, width - x.shape[1])))) for x in (a, b))
    a_ids, b_ids, found = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), []
    for start in range(0, len(a), 256):
        ids = a_ids[start:start + 256]
        close = np.round(a[start:start + 256] @ b.T, 12)  # equal vectors tie whatever the order of sums
        close[ids[:, None] == b_ids] = -np.inf
        # k-th largest of each query; all above it count, and of those equal to it the first rows
        edge = -np.partition(-close, min(k, len(b)) - 1, axis=1)[:, min(k, len(b)) - 1, None]
        tied = close == edge
        chosen = (close > edge) | tied & (np.cumsum(tied, axis=1) <= k)
        query, row = np.nonzero(chosen & (close > -np.inf))
        score = (a[start + query] * b[row]).sum(axis=1)
        found.append(pd.DataFrame({"query_id": ids[query], "vec_id": b_ids[row], "score": score}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def leaves_to_open(forest: Forest, rows: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Leaves a search has to open to find the share ``recall`` of its true neighbours."""
    probes = queries.orderBy(F.xxhash64("vec_id"), "packed").limit(PROBES).toPandas()
    if probes.empty:
        return 1

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield nearest(probes, pdf, k)
    true = best(rows.mapInPandas(compare, "query_id long, vec_id long, score double"), k)
    true = true.join(rows, "vec_id").select("query_id", "packed").toPandas()
    if true.empty:
        return 1
    homes = dict(list(true.groupby("query_id")["packed"]))
    found_at = []
    for vec_id, vector in zip(probes["vec_id"], units(matrix(probes["packed"], "<f8"))):
        order = np.empty(forest.leaves, np.int64)
        order[list(forest.search(vector))] = np.arange(forest.leaves)
        if vec_id in homes:
            found_at += order[forest.leaves_of(units(matrix(homes[vec_id], "<f8")))].min(axis=1).tolist()
    return 1 + int(np.quantile(found_at, recall, method="higher"))


def neighbours(table: DataFrame, is_query: Column, k: int, recall: float = 0.95, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` rows with the largest cosine for each query.

    ``recall`` is the share of the true neighbours to find, ``is_query`` a condition on ``vec_id``.
    A query is not its own result.  Vectors that are null, zero, or hold null, NaN or infinite
    components take no part; shorter vectors are filled up with zeros.  Rows that share an id count
    as one, at the best of their scores.
    """
    rows = saved(packed(table, direction, id_col, vector_col, keep_zero=False), "directions")
    width = (rows.agg(F.max(F.octet_length("packed"))).first()[0] or 8) // 8
    rows = rows.withColumn("packed", F.rpad("packed", F.lit(8 * width), F.lit(b"\0")))
    queries = rows.where(is_query)
    sample = rows.orderBy(F.xxhash64("vec_id"), "packed").limit(SAMPLE_ROWS).toPandas()
    forest = Forest(units(matrix(sample["packed"], "<f8")), max(1, -(-rows.count() // LEAF_ROWS)))
    opened = leaves_to_open(forest, rows, queries, k, recall)

    def to_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            leaves = forest.leaves_of(units(matrix(pdf["packed"], "<f8")))
            yield pdf.assign(leaf=list(leaves))

    def to_search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(leaf=[list(islice(forest.search(v), opened))
                                   for v in units(matrix(pdf["packed"], "<f8"))])
    schema = "vec_id long, packed binary, leaf array<long>"
    indexed = rows.mapInPandas(to_leaves, schema).withColumn("leaf", F.explode("leaf"))
    asked = queries.mapInPandas(to_search, schema).withColumn("leaf", F.explode("leaf"))
    # Parts per leaf: at most one row for each leaf of the forest.
    parts = saved(indexed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("n")), "leaf_parts")
    indexed = indexed.join(F.broadcast(parts), "leaf").select(
        "vec_id", "packed", "leaf", F.pmod(F.xxhash64("vec_id"), "n").cast("int").alias("part"))
    asked = asked.join(F.broadcast(parts), "leaf").select(
        "vec_id", "packed", "leaf", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("part"))
    found = asked.groupBy("leaf", "part").cogroup(indexed.groupBy("leaf", "part")).applyInPandas(
        lambda a, b: nearest(a, b, k), "query_id long, vec_id long, score double")
    return best(found, k)


def cosine_top5(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest others of every 50th vector."""
    return neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)

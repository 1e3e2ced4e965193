"""Exact top-k search by inner product, one term at a time.

Vectors become sparse rows of whole-number weights.  The rows searched are cut into blocks; a block
lists for each term (component) the rows that hold it and their weights.  A batch of queries has a
dense array of scores over the block, into which each term's list is scattered, times the queries'
weights.  The best of each block are then selected, and the blocks' selections merged.

Queries and rows meet in a grid of blocks, so no task grows with either table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, saved
from tabshift.llm.vectors import best, matrix, packed

ROWS, QUERIES = 1 << 15, 1 << 13  # sides of a grid block
SCORED_ROWS, SCORED_QUERIES = 1 << 13, 1 << 5  # size of the dense score array
LIMIT = 1 << 62


def postings(rows: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per term, the rows that hold it and their weights; lists of over half the rows are kept dense."""
    lists = []
    for weights in rows.T:
        held = np.nonzero(weights)[0]
        lists.append((slice(None), np.ascontiguousarray(weights)) if 2 * len(held) > len(weights)
                     else (held, weights[held]))
    return lists


def accumulate(queries: np.ndarray, lists: list[tuple[np.ndarray | slice, np.ndarray]], rows: int) -> np.ndarray:
    """Inner products of all queries with all rows of a block."""
    scores = np.zeros((len(queries), rows), queries.dtype)
    for weights, (held, values) in zip(queries.T, lists):
        asking = np.nonzero(weights)[0]
        if not len(asking) or not len(values):
            continue
        if isinstance(held, slice) and 2 * len(asking) > len(weights):
            scores += weights[:, None] * values
        elif isinstance(held, slice):
            scores[asking] += weights[asking, None] * values
        else:
            scores[np.ix_(asking, held)] += weights[asking, None] * values
    return scores


def top(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) positions of each query's ``k`` best rows, ties to the earlier row.

    ``own`` marks pairs that do not count.
    """
    least = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    ranked, k = np.where(own, least, scores), min(k, scores.shape[1])
    edge = np.partition(ranked, -k, axis=1)[:, -k, None]
    chosen = ranked >= edge
    tied = np.nonzero(chosen.sum(axis=1) > k)[0]  # more rows share the last place than there is room for
    above, level = ranked[tied] > edge[tied], ranked[tied] == edge[tied]
    chosen[tied] = above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))
    return np.nonzero(chosen & ~own)


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one grid block."""
    queries, rows = (x.sort_values(["vec_id", "packed"]).drop_duplicates("vec_id") for x in (queries, rows))
    q, r = matrix(queries["packed"], "<i8"), matrix(rows["packed"], "<i8")
    terms = min(q.shape[1], r.shape[1])
    q, r = q[:, :terms], r[:, :terms]
    bound = float(np.abs(q).max(initial=0)) * float(np.abs(r).max(initial=0)) * terms
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    q, r, q_ids, r_ids = q.astype(kind), r.astype(kind), queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    found = []
    for low in range(0, len(r), SCORED_ROWS):
        part, part_ids = r[low:low + SCORED_ROWS], r_ids[low:low + SCORED_ROWS]
        lists = postings(part)
        for first in range(0, len(q), SCORED_QUERIES):
            ids = q_ids[first:first + SCORED_QUERIES]
            scores = accumulate(q[first:first + SCORED_QUERIES], lists, len(part))
            query, row = top(scores, ids[:, None] == part_ids, k)
            found.append(pd.DataFrame({"query_id": ids[query], "vec_id": part_ids[row],
                                       "score": scores[query, row].astype(np.int64)}))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return pd.concat(found).sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)


def search(table: DataFrame, is_query: Column, k: int, scale: float = 64.0, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query.

    Components count as floor(scale * x); scores have to fit 64 bits.  ``is_query`` is a condition on
    ``vec_id``.  A query is not its own result; with fewer than ``k`` other rows all are returned.
    Null vectors and those with null, NaN or infinite components take no part; vectors that differ in
    length are compared over the components both have.  Of rows that share an id one is used.
    """
    def weights(v: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip(np.floor(scale * v), -LIMIT, LIMIT).astype("<i8")
    rows = saved(packed(table, weights, id_col, vector_col), "weights")
    queries = rows.where(is_query)
    n_rows, n_queries = (max(1, -(-x.count() // size)) for x, size in ((rows, ROWS), (queries, QUERIES)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("q", block(n_queries)).withColumn("r", spread(n_rows))
    searched = rows.withColumn("r", block(n_rows)).withColumn("q", spread(n_queries))
    found = asked.groupBy("q", "r").cogroup(searched.groupBy("q", "r")).applyInPandas(
        lambda a, b: search_block(a, b, k), "query_id long, vec_id long, score long")
    return best(found, k)


def inner_product_top20(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th vector among all others."""
    return search(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)

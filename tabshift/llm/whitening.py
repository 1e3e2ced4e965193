"""Whitening of embeddings from exact integer statistics.

Components are put on a grid of whole numbers.  Their cross-products come from bit-sliced scatter: each
dimension's values, shifted to start at 0, are cut into bit planes, and a plane's bits of many rows are
packed into 64-bit words.  The cross-product of two dimensions is then the sum over their planes of
popcount(a AND b), weighted by the planes' powers of two.  All sums are whole numbers, so neither the order
of rows nor their number costs precision; the covariance is centred before its only division.

Repeated vectors count once in the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, saved
from tabshift.llm.vectors import matrix, packed

STEPS = 64  # grid steps in a component's unit
ORIGIN = 1_000_000
LIMIT = 2.0 ** 40  # larger components are put on this bound, so that sums of products fit 38 digits


@dataclass
class Whitening:
    """Statistics of the distinct vectors, and the projection that whitens them."""
    n: int
    low: np.ndarray  # smallest grid value of each dimension
    sums: list[int]  # per dimension, of grid values less ``low``
    axes: np.ndarray  # dimensions x components: unit eigenvectors over the root of their eigenvalue
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        means = np.array([s / self.n for s in self.sums])
        return ((x - self.low) - means) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distance of ``n * x`` to the sums."""
        shifted = x - self.low
        largest = self.n * (int(shifted.max(initial=0)) + 1)
        kind = np.int64 if largest ** 2 * max(1, x.shape[1]) < 2 ** 63 else object
        return ((self.n * shifted.astype(kind) - np.array(self.sums, kind)) ** 2).sum(1).tolist()


def on_grid(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, packed) of every usable vector on the grid; shorter vectors are filled up with zeros."""
    width = table.agg(F.max(F.size(vector_col))).first()[0] or 0

    def pack(vector: np.ndarray) -> np.ndarray:
        filled = np.zeros(width)
        filled[:len(vector)] = np.clip(vector, -LIMIT, LIMIT)
        return np.floor(STEPS * filled).astype(np.int64) + ORIGIN
    return packed(table, pack, id_col, vector_col)


def bit_planes(x: np.ndarray, widths: list[int]) -> np.ndarray:
    """The bits of non-negative columns as rows of 64-bit words, one row per column and bit."""
    words = -(-len(x) // 64)
    planes = np.zeros((sum(widths), words * 8), np.uint8)
    at = 0
    for column, width in zip(x.T, widths):
        for bit in range(width):
            bits = np.packbits((column >> bit & 1).astype(np.uint8))
            planes[at, :len(bits)] = bits
            at += 1
    return planes.view(np.uint64)


def cross_products(x: np.ndarray, widths: list[int]) -> np.ndarray:
    """Exact sums of products of all pairs of columns, upper triangle, as Python integers."""
    planes = bit_planes(x, widths)
    column = np.repeat(np.arange(len(widths)), widths)
    bit = np.concatenate([np.arange(w) for w in widths]) if len(planes) else column
    fits = 2 * max(widths, default=0) + len(x).bit_length() < 63
    total = np.zeros((len(widths), len(widths)), np.int64 if fits else object)
    for row in range(len(planes)):
        ones = np.bitwise_count(planes[row] & planes[row:]).sum(1, dtype=np.int64)
        shift = bit[row] + bit[row:]
        shift[1:] += column[row + 1:] == column[row]  # two planes of one column count twice in its square
        np.add.at(total[column[row]], column[row:], ones.astype(total.dtype) << shift.astype(total.dtype))
    return total.astype(object)


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Learn from distinct packed vectors; None if there is none."""
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = matrix(pdf["packed"], "<i8")
                yield pd.DataFrame({"d": np.arange(x.shape[1]), "low": x.min(0), "high": x.max(0)})
    limits = distinct.mapInPandas(ranges, "d int, low long, high long").groupBy("d").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).toPandas().sort_values("d")
    if limits.empty:
        return None
    low, span = limits["low"].to_numpy(), (limits["high"] - limits["low"]).to_numpy()
    widths = [int(s).bit_length() for s in span]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sums, cross = 0, 0, 0
        for pdf in batches:
            if len(pdf):
                x = matrix(pdf["packed"], "<i8") - low
                rows, sums, cross = rows + len(x), sums + x.sum(0).astype(object), cross + cross_products(x, widths)
        if rows:
            i, j = np.triu_indices(len(low))
            yield pd.DataFrame({"i": np.append(i, [-1] * (1 + len(low))), "j": np.append(j, np.arange(-1, len(low))),
                                "total": [str(v) for v in [*cross[i, j], rows, *sums]]})
    found = distinct.mapInPandas(products, "i int, j int, total string").groupBy("i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(r["i"], r["j"]): int(r["total"]) for r in found}
    n, sums = totals[-1, -1], [totals[-1, d] for d in range(len(low))]
    covariance = np.empty((len(low), len(low)))
    for i in range(len(low)):
        for j in range(i, len(low)):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / n ** 2
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    spread = values > values.max(initial=0) * len(values) * np.finfo(float).eps
    values, vectors = values[spread][:components], vectors[:, spread][:, :components]
    return Whitening(n, low, sums, vectors / np.sqrt(values), values / max(np.trace(covariance), 1e-300))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened distinct vectors differs from the identity."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                z = model.whiten(matrix(pdf["packed"], "<i8"))
                z = np.hstack([z, np.ones((len(z), 1))])
                cross = z.T @ z
                i, j = np.indices(cross.shape)
                yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": cross.ravel()})
    size = model.axes.shape[1]
    cross = np.zeros((size + 1, size + 1))
    for i, j, total in distinct.mapInPandas(moments, "i int, j int, total double").groupBy("i", "j").agg(
            F.sum("total")).collect():
        cross[i, j] = total
    means = cross[-1, :-1] / model.n
    return float(np.abs(cross[:-1, :-1] / model.n - np.outer(means, means) - np.eye(size)).max(initial=0))


def whitened(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every usable vector.

    ``whitened`` and ``explained`` hold one number per component, strongest first; ``n`` is the number of
    distinct vectors; ``deviation`` the exact sum of squares of n times the grid vector less the sums.
    Vectors that are null or hold null or non-finite components, and rows without an id, take no part.
    Directions without any spread have no component, so equal vectors alone give empty arrays.
    """
    rows = saved(on_grid(table, id_col, vector_col), "grid_vectors")
    distinct = saved(rows.select("packed").distinct(), "distinct_vectors")
    model = fit_whitening(distinct, components)
    error = identity_error(distinct, model) if model else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) and model:
                x = matrix(pdf["packed"], "<i8")
                yield pd.DataFrame({"vec_id": pdf["vec_id"], "deviation": [str(v) for v in model.deviations(x)],
                                    "whitened": list(model.whiten(x))})
    found = rows.mapInPandas(run, "vec_id long, deviation string, whitened array<double>")
    return found.select("vec_id", F.lit(model.n if model else 0).cast("long").alias("n"),
                        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                        F.lit(list(model.explained) if model else []).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))


def whitened_components(spark: SparkSession, root: str) -> DataFrame:
    """One row per embedding and component; a deviation too large for a long is null."""
    rows = whitened(read_table(spark, root, "embeddings"), components=16)
    return rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation",
        "c.whitened", "c.explained", "identity_error")

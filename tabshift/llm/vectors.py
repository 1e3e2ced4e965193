"""Vectors of an embedding table as packed rows, ready for block-wise numpy work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def packed(table: DataFrame, pack: Callable[[np.ndarray], np.ndarray], id_col: str, vector_col: str,
           keep_zero: bool = True) -> DataFrame:
    """(vec_id, packed): ``pack`` of every usable vector, as bytes.

    Left out are rows without an id and vectors that are null, or hold null, NaN or infinite
    components; with ``keep_zero`` false, those without a component other than 0 too.
    """
    vector = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | ~finite(x))
    if not keep_zero:
        usable &= F.exists(vector, lambda x: x != 0)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"vec_id": pdf["vec_id"], "packed": [
                pack(np.asarray(v, np.float64)).tobytes() for v in pdf["vector"]]})
    rows = table.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"))
    return rows.mapInPandas(run, "vec_id long, packed binary")


def finite(x: Column) -> Column:
    """Neither NaN nor infinite (NaN sorts above infinity)."""
    return F.abs(x.cast("double")) < F.lit(float("inf"))


def matrix(column: pd.Series, dtype: str) -> np.ndarray:
    """Packed vectors as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = column.map(len)
    width = int(sizes.max()) if len(column) else 0
    if (sizes != width).any():
        column = column.map(lambda b: b.ljust(width, b"\0"))
    return np.frombuffer(b"".join(column), dtype).reshape(len(column), -1 if width else 0)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller vec_id; a vec_id counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

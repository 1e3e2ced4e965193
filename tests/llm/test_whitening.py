"""Whitening against exact sums over Python integers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tabshift.llm.whitening import cross_products, whitened, whitened_components


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for high in (3, 200, 2 ** 45):
        x = rng.integers(0, high, (150, 5))
        x[:, 3] = 0
        widths = [int(v).bit_length() for v in x.max(0)]
        want = x.astype(object).T @ x.astype(object)
        assert (np.triu(cross_products(x, widths)) == np.triu(want)).all()


def test_statistics_and_projection(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype("float32").tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(vectors[:40])]
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] + [0.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("packed", F.lit(1))
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_components(spark, str(tmp_path)).toPandas()
    assert len(got) == 340 * 6 and set(got["vec_id"]) == {i for i, _ in rows}
    grid = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in v] for i, v in rows}
    fit = sorted({tuple(v) for v in grid.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert set(got["n"]) == {n}
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in grid.items()}
    assert all(deviation[r.vec_id] == r.deviation for r in got.itertuples())
    centred = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums)] for v in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for component, part in got.groupby("component"):
        value, axis = values[-component], axes[:, -component]
        np.testing.assert_allclose(part["explained"], value / values.sum(), rtol=1e-9)
        want = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(grid[i], sums)] for i in part["vec_id"]]) @ axis
        np.testing.assert_allclose(np.abs(part["whitened"]), np.abs(want) / np.sqrt(value), rtol=1e-6, atol=1e-9)
    assert got["identity_error"].max() < 1e-9


def test_without_spread_or_rows(spark):
    def found(rows):
        return whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert found([]) == [] and found([(1, None)]) == [] and found([(1, [])]) == []
    same = found([(1, [0.5, 2.0]), (2, [0.5, 2.0])])
    assert [(r["n"], r["deviation"], r["whitened"]) for r in same] == [(1, 0, []), (1, 0, [])]
    assert {len(r["whitened"]) for r in found([(1, [0.5]), (2, [0.5, 2.0]), (3, [100.0, 3.0])])} == {2}

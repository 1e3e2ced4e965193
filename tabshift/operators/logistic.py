"""L2-regularised logistic regression fit by distributed Newton steps.

The model minimises ``0.5 * |theta|^2 + C * sum(log(1 + exp(-y * theta . x)))``
with the intercept inside ``theta`` and penalised like the weights (the
liblinear convention).  MLlib's ``LogisticRegression`` never penalises the
intercept and zeroes constant columns, so it cannot express this objective.

Each Newton iteration is one pass in which every task adds up the gradient,
the Hessian (d x d, d = features + 1) and the loss of its rows; the driver
only solves a d x d system.  Several models are fit in the same passes by
naming a group column.  Those of a cross-validation each leave out one group,
and share one copy of the rows.  Predictions are plain Column expressions and stay in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LogisticModel:
    features: list[str]
    coefficients: list[float]
    intercept: float

    def margin(self) -> Column:
        out = F.lit(self.intercept)
        for name, w in zip(self.features, self.coefficients):
            out = out + F.lit(w) * F.col(name).cast("double")
        return out

    def probability(self) -> Column:
        """P(label = 1) as a Column over the model's feature columns."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


def _sums(thetas: dict[int, np.ndarray], leave_out: bool, fills: dict[int, np.ndarray]):
    """Task function: loss, gradient and Hessian of each model over the task's rows, one row per model."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {g: 0.0 for g in thetas}
        for batch in batches:
            values = batch.to_numpy(np.float64)
            group, y, x = values[:, 0], values[:, 1], np.column_stack([values[:, 2:], np.ones(len(values))])
            for g, theta in thetas.items():
                mine = (group != g) if leave_out else (group == g)
                xs, ys = x[mine], y[mine]
                if g in fills:
                    xs = np.where(np.isnan(xs), fills[g], xs)
                m = xs @ theta
                z = (2.0 * ys - 1.0) * m
                small = np.exp(-np.abs(m))
                p = np.where(m >= 0, 1.0, small) / (1.0 + small)
                loss = np.log1p(small).sum() + np.maximum(-z, 0.0).sum()
                hess = (xs * (p * (1.0 - p))[:, None]).T @ xs
                totals[g] = totals[g] + np.concatenate([[loss], xs.T @ (p - ys), hess.ravel()])
        rows = [[g, *total] for g, total in totals.items() if not np.isscalar(total)]
        if rows:
            d = len(next(iter(thetas.values())))
            yield pd.DataFrame(rows, columns=["model", *[f"s{i}" for i in range(1 + d + d * d)]]).astype({"model": "int32"})
    return add_up


def fit_logistic(df: DataFrame, features: list[str], label: str, c: float = 1.0,
                 penalize_intercept: bool = True, group_col: str | None = None,
                 max_iter: int = 100, tol: float = 1e-12, leave_out: bool = False,
                 fills: dict | None = None) -> dict:
    """Fit one model per value of ``group_col`` (or a single model, key ``None``).

    ``df`` must hold non-null features and a 0/1 label.  With ``leave_out``, the model of a value is fit on the
    rows of all other values, as in cross-validation.  ``fills`` gives, for each group value, what stands for nulls
    of the features that it names, the same ones for all.  Returns a dict from group value to :class:`LogisticModel`.
    """
    d = len(features) + 1
    groups = [None] if group_col is None else [r[0] for r in df.select(group_col).distinct().collect()]
    number = F.lit(0)
    if group_col is not None:
        number = F.lit(None)
        for i, g in enumerate(groups):
            number = F.when(F.col(group_col) == F.lit(g), i).otherwise(number)
    filled = set(next(iter(fills.values()))) if fills else set()
    missing = {i: np.array([fills[g].get(f, math.nan) for f in features] + [1.0]) for i, g in enumerate(groups)} if fills else {}
    whole = ["__g", "__y", *[f"__x{i}" for i, f in enumerate(features) if f not in filled]]
    data = df.select(number.cast("double").alias("__g"), F.col(label).cast("double").alias("__y"),
                     *[F.col(f).cast("double").alias(f"__x{i}") for i, f in enumerate(features)]
                     ).dropna(subset=whole).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        thetas = {g: np.zeros(d) for g in range(len(groups))}
        best = {g: (math.inf, None, None, None) for g in thetas}
        active = set(thetas)
        sums = [f"s{i}" for i in range(1 + d + d * d)]
        schema = "model int, " + ", ".join(f"{s} double" for s in sums)
        for _ in range(max_iter):
            if not active:
                break
            found = data.mapInPandas(_sums({g: thetas[g] for g in active}, leave_out, missing), schema)
            rows = found.groupBy("model").agg(*[F.sum(s).alias(s) for s in sums]).collect()
            active &= {row["model"] for row in rows}
            for row in rows:
                g, total = row["model"], np.array(row[1:])
                theta = thetas[g]
                penalty = theta.copy()
                if not penalize_intercept:
                    penalty[-1] = 0.0
                objective = 0.5 * float(penalty @ penalty) + c * total[0]
                grad = penalty + c * total[1:d + 1]
                hess = c * total[d + 1:].reshape(d, d)
                hess += np.diag([1.0] * (d - 1) + [1.0 if penalize_intercept else 0.0])
                prev_obj, prev_theta, prev_step, prev_scale = best[g]
                if objective > prev_obj + 1e-12 * abs(prev_obj):
                    # The full step went uphill: halve it from the last accepted point.
                    scale = prev_scale / 2.0
                    best[g] = (prev_obj, prev_theta, prev_step, scale)
                    thetas[g] = prev_theta + scale * prev_step
                    if scale < 1e-10:
                        thetas[g] = prev_theta
                        active.discard(g)
                    continue
                step = -np.linalg.solve(hess, grad)
                best[g] = (objective, theta.copy(), step, 1.0)
                thetas[g] = theta + step
                if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(theta))) or \
                        abs(float(grad @ step)) < 1e-20:
                    active.discard(g)
        return {name: LogisticModel(list(features), [float(v) for v in thetas[g][:-1]], float(thetas[g][-1]))
                for g, name in enumerate(groups)}
    finally:
        data.unpersist()

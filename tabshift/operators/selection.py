"""All-relevant feature selection against shuffled shadow features (Boruta).

Each round adds a shadow copy of every feature whose values are permuted
across rows, fits a class-weighted random forest on features plus shadows,
and records a hit for each feature whose impurity importance beats the best
shadow.  After each round a two-sided binomial test (hits against a fair
coin, Bonferroni-corrected over features) confirms or rejects features
(Kursa and Rudnicki, 2010).  Rejected ones leave the forest, whose shadows
all stay as a yardstick, and rounds go on while a feature is undecided.

In a large table, rows with equal bins and label are merged into weighted ones
(see ``operators.merged``), so a round's work hardly grows with the table.  The
permutation still moves every row: all rows are laid out twice, once by id and
once per round by a seeded hash, each merged row taking as many places as it
stands for, and a place's shadow values come from the second order.  All shadow columns move as one block, so one sort per round permutes
them all; every shadow is still independent of the label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabshift.operators.merged import spread, training_rows
from tabshift.operators.ordering import with_running_sum


def _binomial_tail(hits: int, rounds: int, upper: bool) -> float:
    ks = range(hits, rounds + 1) if upper else range(0, hits + 1)
    return sum(math.comb(rounds, k) for k in ks) / 2.0 ** rounds


def class_weights(df: DataFrame, label: str, rows_col: str, weight_col: str = "__w") -> DataFrame:
    """Add balanced class weights n / (classes * n_class); ``rows_col`` says how many rows each one stands for."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.sum(rows_col).alias("n")).collect()}
    total = sum(counts.values())
    expr = None
    for cls, n in counts.items():
        w = F.lit(total / (len(counts) * n))
        expr = F.when(F.col(label) == cls, w) if expr is None else expr.when(F.col(label) == cls, w)
    return df.withColumn(weight_col, expr)


def _laid_out(rows: DataFrame, order: Sequence[Column | str], size: int, name: str) -> DataFrame:
    """The places of each merged row in ``order``, from ``<name>_low`` up to ``<name>_high``, cut into blocks of ``size``."""
    start, end = F.col("__start").cast("long"), F.col("__start").cast("long") + F.col("weight")
    blocks = F.explode(F.sequence(F.floor(start / size), F.floor((end - 1) / size)))
    cut = with_running_sum(rows, order, {"__start": "weight"}).withColumn(f"{name}_block", blocks)
    block = F.col(f"{name}_block")
    return cut.withColumns({f"{name}_low": F.greatest(start, block * size),
                            f"{name}_high": F.least(end, (block + 1) * size)}).drop("__start", "weight", "part")


def decide(hits: int, rounds: int, level: float) -> str:
    """Whether that many hits are too many, or too few, for a fair coin."""
    if _binomial_tail(hits, rounds, upper=True) < level:
        return "confirmed"
    return "rejected" if _binomial_tail(hits, rounds, upper=False) < level else "tentative"


def boruta(df: DataFrame, id_col: str, label: str, features: Sequence[str], rounds: int = 50,
           num_trees: int = 100, max_depth: int = 5, alpha: float = 0.05, seed: int = 1) -> DataFrame:
    """Per feature: hits, the rounds it took to decide, mean importance in them, and the decision.

    ``df`` holds one row per id with a 0/1 label and non-null features.  A
    feature still undecided after ``rounds`` rounds is tentative.
    """
    spark = df.sparkSession
    feats = list(features)
    bins = [f"__bin_{i}" for i in range(len(feats))]
    shadows = [f"__shadow_{i}" for i in range(len(feats))]
    rows = training_rows(df, id_col, label, feats, bins).persist(StorageLevel.MEMORY_AND_DISK)
    size = rows.agg(F.max("weight")).first()[0]
    laid_out = class_weights(_laid_out(rows, ["part"], size, "own").withColumn(
        "rows", F.col("own_high") - F.col("own_low")), label, "rows").persist(StorageLevel.MEMORY_AND_DISK)
    hits, played = dict.fromkeys(feats, 0), dict.fromkeys(feats, 0)
    importance = dict.fromkeys(feats, 0.0)
    decision = dict.fromkeys(feats, "tentative")
    for r in range(rounds):
        undecided = [f for f in feats if decision[f] == "tentative"]
        if not undecided:
            break
        kept = [f for f in feats if decision[f] != "rejected"]
        key = F.xxhash64(F.lit(seed), F.lit(r), F.col("part"))
        block = _laid_out(rows, [key, "part"], size, "other").drop(label).withColumnsRenamed(dict(zip(bins, shadows)))
        shared = F.least("own_high", "other_high") - F.greatest("own_low", "other_low")
        data = laid_out.join(block, F.col("own_block") == F.col("other_block")).withColumn("shared", shared).filter("shared > 0")
        data = spread(data.withColumn("__w", F.col("__w") * F.col("shared")), "own_block", "own_low", "other_low")
        kept_bins = [b for f, b in zip(feats, bins) if f in kept]
        assembled = VectorAssembler(inputCols=kept_bins + shadows, outputCol="__x").transform(data).select(
            label, "__w", "__x").persist(StorageLevel.MEMORY_AND_DISK)
        forest = RandomForestClassifier(labelCol=label, featuresCol="__x", weightCol="__w",
                                        numTrees=num_trees, maxDepth=max_depth, seed=seed + r,
                                        featureSubsetStrategy="sqrt").fit(assembled)
        assembled.unpersist()
        found = forest.featureImportances.toArray()
        best_shadow = max(found[len(kept):])
        for f, value in zip(kept, found):
            if f in undecided:
                played[f] += 1
                importance[f] += float(value)
                hits[f] += int(value > best_shadow)
                decision[f] = decide(hits[f], played[f], alpha / len(feats))
    laid_out.unpersist()
    rows.unpersist()
    report = [(f, hits[f], played[f], importance[f] / max(1, played[f]), decision[f]) for f in feats]
    return spark.createDataFrame(report, "feature string, hits int, rounds int, mean_importance double, "
                                       "decision string")

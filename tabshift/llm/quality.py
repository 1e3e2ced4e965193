"""Text quality learnt from good examples and unlabelled text.

Positive-unlabelled learning: trusted good documents are set against ordinary web text, of which most
is good as well.  With the share of good documents (the class prior), the risk of calling bad text
good can be estimated without one bad example: the risk of the unlabelled text as negatives, less the
part that its good documents cause.  That difference cannot be negative in truth, so it is kept from
falling below zero, which stops the model from learning the examples by heart (Kiryo et al., 2017).

The model is a logistic regression over the make-up of a text: how often each byte occurs, how long the
text and its words are, and how much of it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import hash_sample, held_out, read_table, texts_by_id

FEATURES = 262
GOOD_ROWS, WEB_ROWS = 4_000, 8_000  # most documents a model is fitted on
KEEP_SCORE = 0.3
STEPS, RATE, PENALTY = 250, 0.05, 1e-3


def features(text: str) -> np.ndarray:
    """Make-up of a text: 256 byte shares (as roots) and six figures on length and repetition."""
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data))
    n = max(1, len(words))
    stuttered = sum(map(eq, words, islice(words, 1, None))) / n
    return np.append(np.sqrt(shares), [np.log1p(len(data)), np.log1p(len(words)), len(set(words)) / n, stuttered**0.5,
                                       len(set(lines)) / len(lines), np.log1p(len(data) / n)]).astype("<f4")


class QualityModel:
    """Linear model over standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
        self.mean, self.scale, self.weights = mean, scale, weights

    @classmethod
    def fit(cls, good: np.ndarray, web: np.ndarray, prior: float) -> QualityModel:
        """Minimise the non-negative unbiased risk by Adam steps over all rows."""
        both = np.concatenate([good, web])
        mean, scale = both.mean(0), both.std(0) + 1e-3
        p, u = (np.c_[np.clip((x - mean) / scale, -8, 8), np.ones(len(x))].astype("<f4") for x in (good, web))
        weights = np.zeros(p.shape[1], "<f4")
        first, second = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, STEPS + 1):
            p_prob, u_prob = (1 / (1 + np.exp(-x @ weights)) for x in (p, u))
            as_good = prior * ((p_prob - 1) @ p) / len(p)
            as_bad = (u_prob @ u) / len(u) - prior * (p_prob @ p) / len(p)
            risk = -np.log(1 - u_prob + 1e-12).mean() + prior * np.log(1 - p_prob + 1e-12).mean()
            slope = (as_good + as_bad if risk >= 0 else -as_bad) + PENALTY * np.append(weights[:-1], 0)
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        return cls(mean, scale, weights)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of being good."""
        z = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel | None:
    """Fit on documents outside the held-out fold; None if no document there is labelled good.

    The class prior is the share of good documents among the judged ones.  At most ``GOOD_ROWS`` good
    and ``WEB_ROWS`` unlabelled documents are used, drawn by a hash of their ids.
    """
    texts = texts_by_id(docs, id_col, text_col)
    learnt = ~held_out("doc_id")
    judged = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("good")).where(
        learnt & F.col("good").isNotNull())
    prior = judged.agg(F.avg((F.col("good") == 1).cast("double"))).first()[0]
    if not prior:
        return None
    chosen = hash_sample(judged.where("good = 1"), "doc_id", GOOD_ROWS).select("doc_id", F.lit(True).alias("good")).union(
        hash_sample(texts.select("doc_id").where(learnt), "doc_id", WEB_ROWS).select("doc_id", F.lit(False)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"good": pdf["good"], "row": [features(t).tobytes() for t in pdf["text"]]})
    # The chosen ids are bounded by the two limits above.
    rows = texts.join(F.broadcast(chosen), "doc_id").mapInPandas(run, "good boolean, row binary").toPandas()
    good, web = (np.frombuffer(b"".join(rows["row"][rows["good"] == g]), "<f4").reshape(-1, FEATURES)
                 for g in (True, False))
    return QualityModel.fit(good, web, prior) if len(good) and len(web) else None


def quality_of(text: Column, model: QualityModel | None) -> Column:
    """Score of a text column: 0 to 1, higher for better text.

    Missing texts count as empty and are scored too.  Without a model every score is 1.
    """
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(1.0, index=texts.index)
        return pd.Series(model.score(np.stack([features(t) for t in texts])))
    return run.asNondeterministic()(F.coalesce(text, F.lit("")))  # else a filter on it runs it twice


def quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scores = texts_by_id(docs).select("doc_id", quality_of(F.col("text"), model).alias("score"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))

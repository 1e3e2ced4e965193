"""Language identification from character n-grams.

Texts become sparse TF-IDF rows of hashed runs of one to three letters.  A multinomial logistic
regression is trained on them one document at a time with the follow-the-regularised-leader rule,
whose L1 part leaves most weights at zero and whose L2 part holds the rest small (McMahan et al., "Ad
Click Prediction").  A temperature fitted on documents kept aside makes its probabilities honest.

Document frequencies are counted over all documents the model may learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabshift.llm.tables import held_out, read_table, texts_by_id

UNKNOWN = "und"
BUCKETS = 1 << 14
TRAIN_ROWS = 6_000  # documents a model is fitted on, shared out among the languages
LEAST_ROWS = 50  # of a language that has them, however many languages there are
PASSES, ALPHA, BETA, L1, L2 = 2, 0.5, 1.0, 1e-3, 1e-3
CHARS_AT_ONCE = 1 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the hashed n-grams of a text in lower case; None if it has no letter.

    Anything but letters counts as a blank.
    """
    counts, any_letter = np.zeros(BUCKETS, np.int64), False
    for start in range(0, len(text), CHARS_AT_ONCE):  # two more characters, so that no n-gram is cut
        codes = np.frombuffer(text[start:start + CHARS_AT_ONCE + 2].lower().encode("utf-32-le"), "<u4")
        letter = letters()[codes]
        any_letter |= bool(letter.any())
        gram = np.where(letter, codes, np.uint32(32))
        codes = gram
        for size in (1, 2, 3):
            if size > 1:
                gram = gram[:-1] * np.uint32(0x01000193) + codes[size - 1:]
            spread = (gram + np.uint32(size)) * np.uint32(0x9E3779B1)
            counts += np.bincount(spread >> np.uint32(18), minlength=BUCKETS)
    return counts if any_letter else None


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values) of a text's TF-IDF row at length 1."""
    at = np.nonzero(counts)[0]
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(float(np.linalg.norm(values)), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Sparse multinomial logistic regression with a temperature."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float = 1.0):
        self.languages, self.idf, self.weights, self.temperature = languages, idf, weights, temperature

    @classmethod
    def fit(cls, languages: list[str], idf: np.ndarray, rows: list[tuple[np.ndarray, np.ndarray]],
            answers: np.ndarray) -> LanguageModel:
        """Fit on four of five rows, and the temperature on the others."""
        z, n = np.zeros((BUCKETS, len(languages))), np.zeros((BUCKETS, len(languages)))

        def solved(at: np.ndarray) -> np.ndarray:
            short = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
            return -short / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        for _ in range(PASSES):
            for row, ((at, values), answer) in enumerate(zip(rows, answers)):
                if row % 5 == 0 and len(rows) >= 5:
                    continue
                w = solved(at)
                error = softmax(values @ w)
                error[answer] -= 1
                g = values[:, None] * error
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
                n[at] += g * g
        model = cls(languages, idf, solved(np.arange(BUCKETS)))
        aside = np.stack([values @ model.weights[at] for at, values in rows[::5]])
        own = (np.arange(len(aside)), answers[::5])
        losses = {t: -np.log(softmax(aside / t)[own] + 1e-12).mean() for t in np.geomspace(0.02, 10, 80)}
        model.temperature = float(min(losses, key=losses.get))
        return model

    def predict(self, text: str) -> tuple[str, float]:
        """(language, probability); a text without a letter is unknown."""
        counts = ngram_counts(text)
        if counts is None:
            return UNKNOWN, 0.0
        at, values = weighted(counts, self.idf)
        chances = softmax(values @ self.weights[at] / self.temperature)
        return self.languages[int(chances.argmax())], float(chances.max())


def sample_by_language(known: DataFrame) -> DataFrame:
    """(doc_id, lang) of the documents to fit on, the same ones each time.

    Every language in ``known`` gets an equal share of ``TRAIN_ROWS``; what small ones leave goes to the others.
    """
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    shares, left = [], TRAIN_ROWS
    for done, (lang, n) in enumerate(sorted(counts.items(), key=lambda x: (x[1], x[0]))):
        rows = min(n, max(left // (len(counts) - done), LEAST_ROWS))
        left -= rows
        shares.append((lang, rows, min(1.0, (2 * rows + 50) / n)))
    quota = F.broadcast(known.sparkSession.createDataFrame(shares, "lang string, rows int, share double"))
    # About twice the rows needed are drawn first, so that no task has to rank a whole language.
    place = F.xxhash64("doc_id")
    drawn = known.select("doc_id", "lang").join(quota, "lang").where(F.pmod(place, F.lit(1 << 31)) < F.col("share") * (1 << 31))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    return drawn.withColumn("rank", rank).where("rank <= rows").select("doc_id", "lang")


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang") -> LanguageModel | None:
    """Fit on documents with a language outside the held-out fold; None if there is none.

    Document frequencies cover all of them; the weights are fitted on a bounded number of each language,
    drawn by a hash of their ids.
    """
    known = docs.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
        F.col(lang_col).alias("lang")).where(~held_out("doc_id"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = np.zeros(BUCKETS, np.int64), 0
        for pdf in batches:
            for counts in map(ngram_counts, pdf["text"]):
                if counts is not None:
                    held += counts > 0
                    rows += 1
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.append(rows, held)})
    found = known.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas().set_index("bucket")["n"].reindex(range(-1, BUCKETS), fill_value=0).to_numpy()
    if not found[0]:
        return None
    idf = np.log((1 + found[0]) / (1 + found[1:])) + 1

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            counts = [(lang, ngram_counts(text)) for lang, text in zip(pdf["lang"], pdf["text"])]
            made = [(lang, *weighted(c, idf)) for lang, c in counts if c is not None]
            yield pd.DataFrame([(lang, at.astype("<u2").tobytes(), v.astype("<f4").tobytes())
                                for lang, at, v in made], columns=["lang", "at", "row"])
    sample = known.join(F.broadcast(sample_by_language(known)), ["doc_id", "lang"], "left_semi").select("text", "lang").mapInPandas(
        rows, "lang string, at binary, row binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["row", "at", "lang"])  # a fixed order that mixes the languages
    languages = sorted(set(sample["lang"]))
    sparse = [(np.frombuffer(a, "<u2").astype(np.int64), np.frombuffer(r, "<f4").astype(float))
              for a, r in zip(sample["at"], sample["row"])]
    return LanguageModel.fit(languages, idf, sparse, sample["lang"].map(languages.index).to_numpy())


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct (lang, score) of a text column.

    Texts that are missing or have no letter, and all texts if there is no model, are ``und`` with
    score 0.
    """
    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) if model else (UNKNOWN, 0.0) for t in texts], columns=["lang", "score"])
    return run.asNondeterministic()(F.coalesce(text, F.lit("")))  # else a filter on it runs it twice


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Language and its probability for every document."""
    docs = read_table(spark, root, "documents")
    found = texts_by_id(docs).select("doc_id", language_of(F.col("text"), fit_language(docs)).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")

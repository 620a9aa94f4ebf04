"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams of one to three characters, weighted by
TF-IDF over all labelled documents. The regression learns with
follow-the-regularised-leader and elastic-net penalties, which keep only
informative n-grams, and a temperature fitted on rows it has not seen turns
its scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.arrow_rows import record_batch, text_slices

UNDETERMINED = "und"
#: Hashed n-gram features.
FEATURES = 1 << 13
#: Labelled documents that the regression is fitted on, per language, about; document frequencies cover all.
FIT_ROWS = 1000
#: Labelled documents that the regression is fitted on in all, about, shared by the languages.
ALL_FIT_ROWS = 50_000
_BLOCK = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed 1- to 3-grams of a whole text, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(codes), _BLOCK):
        block = codes[at : at + _BLOCK + 2]  # n-grams that start in this block
        gram = np.zeros(len(block), np.uint32)
        for n in range(min(3, len(block))):
            gram = gram[: len(block) - n] * np.uint32(0x01000193) + block[n:] + np.uint32(1)
            new = gram[:_BLOCK] * np.uint32(0x9E3779B1) >> np.uint32(19)  # the upper 13 bits
            counts += np.bincount(new, minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """A fitted model; without languages it predicts none."""

    languages: list[str] = field(default_factory=list)
    idf: np.ndarray = field(default_factory=lambda: np.ones(FEATURES, np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES + 1, 0), np.float32))
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Non-zero features and their TF-IDF weights at unit length, the constant last."""
        at = np.flatnonzero(counts)
        x = (1 + np.log(counts[at])) * self.idf[at]
        return np.append(at, FEATURES), np.append(x / max(float(np.linalg.norm(x)), 1e-12), 0.1)

    def probabilities(self, scores: np.ndarray, temperature: float | None = None) -> np.ndarray:
        scores = scores / (temperature or self.temperature)
        p = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return p / p.sum(axis=-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language of a text and its probability."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        at, x = self.vector(gram_counts(text))
        p = self.probabilities(x @ self.weights[at])
        return self.languages[int(p.argmax())], float(p.max())


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 3,
    rate: float = 1.0, l1: float = 0.02, l2: float = 0.1,
) -> np.ndarray:
    """Weights of a multinomial regression by follow-the-regularised-leader (proximal) over sparse rows."""
    lead, power = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            z, n = lead[at], power[at]
            w = solved(z, n)
            score = x @ w
            p = np.exp(score - score.max())
            p /= p.sum()
            p[labels[i]] -= 1
            g = x[:, None] * p[None, :]
            grown = n + g * g
            lead[at] = z + g - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            power[at] = grown
    return solved(lead, power).astype(np.float32)


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit on documents that have a language and a letter.

    Document frequencies come from all of them; the regression takes about
    ``fit_rows`` per language, but no more than ``ALL_FIT_ROWS`` in all, drawn by
    a hash of ``key`` and text, a fifth of which only sets the temperature. Rows
    equal in both are drawn once.
    """
    labelled = docs.select(
        F.xxhash64(F.col(key).cast("string"), F.col(text).cast("string")).alias("draw"), F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text")
    ).where("language IS NOT NULL AND text IS NOT NULL")
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    if not sizes:
        return LanguageModel()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                found += gram_counts(value.as_py()) > 0
                n += 1
        schema = pa.schema([("feature", pa.int32()), ("n", pa.int64())])
        yield record_batch(schema, np.arange(FEATURES + 1, dtype=np.int32), np.append(found, n))

    seen = labelled.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = np.zeros(FEATURES + 1)
    for r in seen.collect():
        counts[r["feature"]] = r["n"]
    model = LanguageModel(sorted(sizes), (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32))

    fit_rows = min(fit_rows, ALL_FIT_ROWS / len(sizes))
    part = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, fit_rows / n))])
    drawn = labelled.where(F.pmod("draw", F.lit(1 << 30)) < F.element_at(part, F.col("language")) * (1 << 30)).dropDuplicates(["draw", "language"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("draw", pa.int64()), ("language", pa.string()), ("at", pa.binary()), ("x", pa.binary())])
        for batch in text_slices(batches, 2):
            rows = [model.vector(gram_counts(t.as_py())) for t in batch.column(2)]
            yield record_batch(schema, batch.column(0), batch.column(1), [a.astype("<i2").tobytes() for a, _ in rows], [x.astype("<f4").tobytes() for _, x in rows])

    got = drawn.mapInArrow(vectors, "draw long, language string, at binary, x binary").toArrow().sort_by("draw")
    rows = [(np.frombuffer(a, "<i2").astype(np.int64), np.frombuffer(x, "<f4").astype(float)) for a, x in zip(got["at"].to_pylist(), got["x"].to_pylist(), strict=True)]
    labels = np.array([model.languages.index(x) for x in got["language"].to_pylist()], np.int64)
    fit = np.arange(len(rows)) % 5 != 0
    if not fit.any():
        fit[:] = True
    model.weights = fit_ftrl([r for r, f in zip(rows, fit, strict=True) if f], labels[fit], len(model.languages))
    if not fit.all():
        scores = np.stack([x @ model.weights[at] for (at, x), f in zip(rows, fit, strict=True) if not f])
        truth = labels[~fit]
        loss = {t: -np.log(model.probabilities(scores, t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.5, 20, 60)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """Append the predicted language of every whole text and its probability to ``docs``.

    ``und`` with score 0 stands for a null text or one without a letter. The
    two new columns take the place of existing ones of their names.
    """
    names = [c for c in docs.columns if c.lower() not in (predicted.lower(), score.lower())]

    @F.pandas_udf("language string, probability double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["language", "probability"])

    found: Column = predict(F.col(text).cast("string"))
    rows = docs.select(*[F.col(c) for c in names], found.alias("__found"))
    return rows.select(*names, F.col("__found.language").alias(predicted), F.col("__found.probability").alias(score))

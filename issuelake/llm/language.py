"""Language identification by logistic regression on character n-grams.

A text becomes a vector of hashed 1- to 3-grams, weighted by TF-IDF. The
document frequencies come from every labelled training text. The weights are
fitted on a bounded sample by follow-the-regularised-leader steps, whose
elastic-net penalty leaves most of them at zero; a temperature fitted on texts
outside that sample then makes the scores honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.llm.pieces import sliced, text_bytes

FEATURES = 1 << 14
NO_LANGUAGE = "und"
#: Most texts (about) that the weights and the temperature are fitted on, over all languages.
MAX_SAMPLE = 4_000
CALIBRATION_SHARE = 0.2
EPOCHS, ALPHA, BETA, L1, L2 = 3, 0.5, 1.0, 0.02, 0.02
#: Characters of words; some of them are numbers, such as ² and ½.
_WORD_SIGN = re.compile(r"[^\W\d_]")
_PLAIN = np.where([chr(c).isalpha() for c in range(128)], np.arange(128), 32).astype(np.uint32)


def features(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs; signs and digits of ASCII count as blanks."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(points < 128, _PLAIN[np.minimum(points, 127)], points)
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
    grams, counts = np.zeros(len(points), dtype=np.uint32), np.zeros(FEATURES, dtype=np.int64)
    for n in range(3):
        grams = (grams[: len(points) - n] * np.uint32(0x9E3779B1)) ^ (points[n:] * np.uint32(0x85EBCA6B) + np.uint32(n))
        counts += np.bincount((grams ^ (grams >> np.uint32(15))) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one, with damped term counts."""
    vector = np.log1p(counts) * idf
    return vector / (np.linalg.norm(vector) or 1.0)


def has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in _WORD_SIGN.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    """Fitted weights; ``predict`` gives the likeliest language and its probability."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return NO_LANGUAGE, 0.0
        scores = softmax(weighted(features(text), self.idf) @ self.weights / self.temperature)
        best = int(np.argmax(scores))
        return self.languages[best], float(scores[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit_weights(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Follow the regularised leader through sparse vectors (indices, values), one at a time."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(vectors)):
            at, x = vectors[i]
            w = weights(z[at], n[at])
            error = softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which the true labels are likeliest."""
    tried = np.geomspace(0.02, 5, 60)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Marks the first ``CALIBRATION_SHARE`` of each label's rows, rounded down, so that every label keeps most for fitting."""
    order = np.argsort(labels, kind="stable")
    sizes = np.bincount(labels)
    rank = np.arange(len(labels)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    marked = np.zeros(len(labels), dtype=bool)
    marked[order] = rank < np.floor(sizes * CALIBRATION_SHARE)[labels[order]]
    return marked


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on all rows that have an id, a text and a language.

    Document frequencies and class sizes cover every such row. The weights see
    about ``MAX_SAMPLE`` rows, drawn evenly over the languages by a hash of the
    id; a fifth of each language's are kept for the temperature, chosen by another
    hash. Without any labelled row the model knows no language.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in sliced(batches, "text"):
            for text in batch.column("text").to_pylist():
                total += features(text.decode()) > 0
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["feature", "texts"])

    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)), 1.0)
    texts = np.zeros(FEATURES)
    for row in known.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect():
        texts[row[0]] = row[1]
    idf = np.log((1 + sum(sizes.values())) / (1 + texts)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = [weighted(features(text.decode()), idf) for text in batch.column("text").to_pylist()]
            at = [np.flatnonzero(v).astype(np.int32) for v in found]
            values = [v[i].astype(np.float32) for v, i in zip(found, at, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["place", "lang", "at", "values"],
            )

    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    shares = [(lang, MAX_SAMPLE / len(languages) / n) for lang, n in sizes.items()]
    wanted = known.sparkSession.createDataFrame(shares, "lang string, share double")
    # One row per language; the weights, a column per language, are sent to all tasks as well.
    drawn = known.withColumn("draw", draw).join(F.broadcast(wanted), "lang").where(F.col("draw") < F.col("share"))
    drawn = drawn.select(F.xxhash64("id", "text", F.lit("place")).alias("id"), "lang", "text")
    rows = drawn.mapInArrow(vectors, "place long, lang string, at array<int>, values array<float>").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["place"], r["lang"]))
    labels = np.array([languages.index(r["lang"]) for r in rows], dtype=np.int64)
    sparse = [(np.array(r["at"]), np.array(r["values"])) for r in rows]
    kept_out = calibration_rows(labels)
    weights = fit_weights([sparse[i] for i in np.flatnonzero(~kept_out)], labels[~kept_out], len(languages))
    scores = np.array([sparse[i][1] @ weights[sparse[i][0]] for i in np.flatnonzero(kept_out)]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[kept_out]) if kept_out.any() else 1.0)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text; returns ``id_col``, ``lang_pred`` and ``score``, a row per input row.

    A text that is null or has no letter gets ``und`` with score 0. Only the
    text is read, whatever other columns there are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = [shared.value.predict(text.decode()) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])], ["id", "lang_pred", "score"]
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)

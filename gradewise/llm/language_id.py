"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (one to three characters) of the
whole text, letters in lower case and anything else as a word gap.  Document frequencies
come from all labelled rows; the weights are fitted on a bounded sample with
follow-the-regularised-leader and elastic-net penalties, and a temperature fitted on a
part of the sample that training did not see makes the scores probabilities.

Defined cases: a text that is null, empty or has no letter is ``und`` with score 0; rows
with a null label are not learned from; with no labelled row at all everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.tables import read_table

BITS = 14
SAMPLE_ROWS = 6_000
UNDETERMINED = "und"
_PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed 1- to 3-character n-grams of a text; None without letters.

    Long texts go through in pieces that overlap by two characters, so memory stays flat.
    """
    if not text:
        return None
    counts, tail, any_letter = np.zeros(1 << BITS, dtype=np.int64), np.array([32], dtype=np.uint32), False
    for at in range(0, len(text), _PIECE):
        chars = np.frombuffer(text[at:at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        is_letter = _letters()[chars]
        any_letter |= bool(is_letter.any())
        known = len(tail)
        chars = np.concatenate([tail, np.where(is_letter, chars, 32).astype(np.uint32)])
        chars = chars[np.concatenate([[True], (chars[1:] != 32) | (chars[:-1] != 32)])]
        code = chars * np.uint32(0x9E3779B1)
        for n in (1, 2, 3):
            if n > 1:
                code = code[:-1] * np.uint32(0x85EBCA6B) + chars[n - 1:]
            new = code[max(0, known - n + 1):]
            mixed = (new ^ (new >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            counts += np.bincount(mixed >> np.uint32(32 - BITS), minlength=1 << BITS)
        tail = chars[-2:]
    return counts if any_letter else None


@dataclass
class LanguageModel:
    """Fitted weights; ``labels`` is empty when there was nothing to learn from."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(counts)
        value = (1 + np.log(counts[at])) * self.idf[at]
        return at, value / max(np.sqrt((value * value).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.labels else None
        if counts is None:
            return UNDETERMINED, 0.0
        at, value = self.features(counts)
        p = softmax((value @ self.weights[at] + self.bias) / self.temperature)
        return self.labels[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, rows = np.zeros(1 << BITS, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                seen += counts > 0
                rows += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"feature": np.append(at, -1), "n": np.append(seen[at], rows)})
    pa.default_memory_pool().release_unused()


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"label": [], "at": [], "count": []}
        for text, label in zip(batch.column("text"), batch.column("label")):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                at = np.flatnonzero(counts)
                rows["label"].append(label.as_py())
                rows["at"].append(at.astype(np.int32).tobytes())
                rows["count"].append(counts[at].tobytes())
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
            [("label", pa.string()), ("at", pa.binary()), ("count", pa.binary())]))


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n_classes: int, epochs: int = 4,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.1,
                      seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal with one learning rate per weight; returns weights and class biases.

    A row has the places and values of its features and the chance of each class.
    """
    z, n = np.zeros(((1 << BITS) + 1, n_classes)), np.zeros(((1 << BITS) + 1, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, value, target = rows[i]
            at, value = np.append(at, 1 << BITS), np.append(value, 0.3)
            w = weights(z[at], n[at])
            error = softmax(value @ w) - target
            gradient = value[:, None] * error
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    fitted = weights(z, n)
    return fitted[:-1], 0.3 * fitted[-1]


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = SAMPLE_ROWS,
        seed: int = 5) -> LanguageModel:
    """Learn from the labelled rows of ``docs``.

    ``sample_rows`` bounds the rows that the weights are fitted on, in equal parts per
    label; document frequencies are counted over every labelled row.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).filter(
        "label is not null")
    per_label = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    labels = sorted(per_label)
    if not labels:
        return LanguageModel([], np.zeros(1 << BITS), np.zeros((1 << BITS, 0)), np.zeros(0), 1.0)
    df = (rows.select("text").mapInArrow(_document_frequencies, "feature long, n long")
          .groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"])
    n_docs = int(df.get(-1, 0))
    idf = np.zeros(1 << BITS)
    df = df.drop(index=-1, errors="ignore")
    idf[df.index.to_numpy()] = np.log((1 + n_docs) / (1 + df.to_numpy())) + 1

    share = sample_rows / len(labels)
    sample = (rows.sampleBy("label", {k: min(1.0, share / n) for k, n in per_label.items()}, seed)
              .mapInArrow(_sparse_rows, "label string, at binary, count binary").limit(2 * sample_rows).toPandas())
    model = LanguageModel(labels, idf, np.zeros((1 << BITS, len(labels))), np.zeros(len(labels)), 1.0)
    number = {label: i for i, label in enumerate(labels)}
    examples = []
    for label, at, count in sample.itertuples(index=False):
        counts = np.zeros(1 << BITS, dtype=np.int64)
        counts[np.frombuffer(at, dtype=np.int32)] = np.frombuffer(count, dtype=np.int64)
        examples.append((*model.features(counts), number[label]))
    order = np.random.default_rng(seed).permutation(len(examples))
    aside = {int(i) for i in order[: len(order) // 5]}
    model.weights, model.bias = follow_the_leader(
        [(at, v, np.eye(len(labels))[k]) for i, (at, v, k) in enumerate(examples) if i not in aside], len(labels))
    if aside:
        model.temperature = _calibrate(
            np.array([v @ model.weights[at] + model.bias for at, v, _ in (examples[i] for i in sorted(aside))]),
            np.array([examples[i][2] for i in sorted(aside)]))
    return model


def _calibrate(logits: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss, from a fine grid."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _predicted(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    return docs.withColumn("__found", predict(F.col(text_col)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``, in place of columns so named."""
    return _predicted(docs, model, text_col).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")], "__found.*")


def drop_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Return the rows of ``docs`` that have a language.

    A low score is no reason to drop a row: texts of a few words have one, though clean.  Where
    no label taught the model any language, every text with a letter stays.
    """
    if not model.labels:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    return _predicted(docs, model, text_col).filter(F.col("__found.lang_pred") != UNDETERMINED).drop("__found")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", F.expr("crc32(cast(doc_id as string)) % 4 = 2").alias("held_out"))
    model = fit(docs.filter("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"))

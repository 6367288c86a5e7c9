"""Text quality without hand-made labels: a weak-label model teaches a linear scorer.

Simple labellers vote on every document: good, bad or no opinion.  Expectation-maximisation
estimates how often each is right from where they agree, on the counts of vote patterns
over all documents.  The chance of being good that a pattern gets is the target of a hashed
linear scorer on byte n-grams, which then scores every whole text.

Defined cases: a null text or one without words scores 0 and is not kept; rows that repeat
are scored alike; where labellers have no opinion at all, the prior is the target.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.language_id import BITS, follow_the_leader, softmax
from gradewise.llm.tables import keep, read_table

SAMPLE_ROWS = 6_000
_PIECE = 1 << 22
_BLANK = re.compile(r"\s")
_SYMBOLS = re.compile(r"[#$%&*]{2,}")
_SHOUTS = re.compile(r"!{2,}")


@lru_cache(maxsize=200_000)
def _traits(word: str) -> tuple[int, int, bool]:
    """Letters, capitals, and whether a word is letters with at most one closing mark."""
    letters = len(word) if word.isalpha() else sum(map(str.isalpha, word))
    plain = letters == len(word) or (letters == len(word) - 1 and word[-1] in ".,;:?!" and letters > 0)
    return letters, 0 if word.islower() else sum(map(str.isupper, word)), plain


def _word_blocks(text: str) -> Iterator[list[str]]:
    """The words of a text, in lists that stay small for very long ones."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + _PIECE)
        end = blank.start() if blank else len(text)
        yield text[at:end].split()
        at = end


def votes(text: str | None) -> str | None:
    """One character per labeller: 1 for good, 0 for bad, - for no opinion; null without words."""
    counts: Counter[str] = Counter()
    echoes, before = 0, None
    for words in _word_blocks(text or ""):
        if words:
            counts.update(words)
            echoes += (words[0] == before) + sum(map(eq, words, islice(words, 1, None)))
            before = words[-1]
    if not counts:
        return None
    letters = capitals = plain = 0
    for word, n in counts.items():
        found = _traits(word)
        letters += n * found[0]
        capitals += n * found[1]
        plain += n * found[2]
    words = counts.total()

    def few(n: int, bad_from: float, good_to: float, of: int = words) -> str:
        return "0" if n >= bad_from * of else "1" if n <= good_to * of else "-"

    return "".join([
        few(len(_SYMBOLS.findall(text)), 0.15, 0.02),
        few(len(_SHOUTS.findall(text)), 0.15, 0.02),
        few(capitals, 0.4, 0.15, max(letters, 1)),
        few(text.count("|"), 0.15, 0.02),
        few(echoes, 0.2, 0.05),
        "0" if plain < 0.8 * words else "1" if plain > 0.9 * words else "-",
        "-" if words < 20 else "0" if len(counts) < 3 * words ** 0.5 else "1",
    ])


@F.pandas_udf(T.StringType())
def vote_pattern(texts: pd.Series) -> pd.Series:
    return texts.map(votes).astype(object)


def agreement_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """EM over vote patterns (1, 0, -1 for none): posterior of good per pattern, accuracies.

    Labellers are taken as independent given the truth; accuracies are per class, smoothed
    and start from good texts drawing few bad votes, which settles which class is which.
    """
    right = np.repeat([[0.5], [0.95]], patterns.shape[1], axis=1)
    prior = 0.85
    for _ in range(rounds):
        odds = np.log(prior) - np.log1p(-prior) + np.where(
            patterns == 1, np.log(right[1]) - np.log1p(-right[0]),
            np.where(patterns == 0, np.log1p(-right[1]) - np.log(right[0]), 0)).sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weight = np.stack([counts * (1 - good), counts * good])
        new = np.stack([(weight[k] @ (patterns == k) + 1 + k) / (weight[k] @ (patterns >= 0) + 2 + k) for k in (0, 1)])
        done = np.abs(new - right).max() < 1e-9
        right, prior = new, float((weight[1].sum() + 7) / (counts.sum() + 10))
        if done:
            break
    return good, right


def byte_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the hashed 2- and 3-byte n-grams of a text, at length one."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.zeros(1 << BITS, dtype=np.int64)
    for at in range(0, len(data), _PIECE):
        b = np.frombuffer(data[at:at + _PIECE + 2], dtype=np.uint8).astype(np.uint32)
        for n in (2, 3):
            last = min(_PIECE, len(b) - n + 1)
            if last > 0:
                code = sum(b[i:i + last] << np.uint32(8 * i) for i in range(n)) + np.uint32(n)
                code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
                counts += np.bincount(code, minlength=1 << BITS)
    at = np.flatnonzero(counts)
    value = np.sqrt(counts[at])
    return at, value / max(np.sqrt((value * value).sum()), 1e-12)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [byte_ngrams(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("pattern"), pa.array([a.astype(np.int32).tobytes() for a, _ in found], pa.binary()),
             pa.array([v.tobytes() for _, v in found], pa.binary())], names=["pattern", "at", "value"])


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS,
                  seed: int = 11) -> DataFrame:
    """Return per row ``doc_id, weak_label, score, kept``.

    ``sample_rows`` bounds the rows that the scorer is fitted on, half of them by each
    verdict of the weak-label model; equal texts are fitted on once.  The weak-label model
    itself counts every document.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    rows = keep(docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), vote_pattern(text).alias("pattern")), "votes")
    voted = rows.filter("pattern is not null")
    counted = voted.groupBy("pattern").count().toPandas()
    if counted.empty:
        return rows.select("doc_id", F.lit(None).cast("double").alias("weak_label"), F.lit(0.0).alias("score"),
                            F.lit(False).alias("kept"))
    table = np.array([["-01".index(c) - 1 for c in p] for p in counted["pattern"]])
    good, _ = agreement_model(table, counted["count"].to_numpy(dtype=float))
    target = dict(zip(counted["pattern"], good.tolist()))

    per_class = [max(1.0, float(counted["count"][(good >= 0.5) == k].sum())) for k in (False, True)]
    chance = {p: min(1.0, sample_rows / 2 / per_class[g >= 0.5]) for p, g in target.items()}
    sample = (voted.sampleBy("pattern", chance, seed).select("text", "pattern").dropDuplicates(["text"])
              .mapInArrow(_features, "pattern string, at binary, value binary").limit(2 * sample_rows).toPandas())
    examples = [(np.frombuffer(at, np.int32), np.frombuffer(value), np.array([1 - target[p], target[p]]))
                for p, at, value in sample.itertuples(index=False)]
    model = spark.sparkContext.broadcast(follow_the_leader(examples, 2))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, bias = model.value
        out = []
        for text in texts:
            if not text or text.isspace():
                out.append(0.0)
                continue
            at, value = byte_ngrams(text)
            out.append(float(softmax(value @ weights[at] + bias)[1]))
        return pd.Series(out, dtype="float64")

    labels = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
    return (rows.select("doc_id", F.try_element_at(labels, F.coalesce("pattern", F.lit(""))).alias("weak_label"),
                         score("text").alias("score"))
            .withColumn("kept", F.col("score") >= 0.5))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from labellers that overlap."""
    return score_quality(read_table(spark, base_dir, "documents"))

"""Whitening of embeddings, with a covariance found by polarisation.

Components are turned into whole numbers, so that sums are exact and don't depend on the
order of rows.  The covariance comes from variances alone: one of every dimension and one of
the sum of every two dimensions, as ``var(a + b) = var(a) + var(b) + 2 cov(a, b)``.  Values
are centred before they are squared.  They are centred on the whole number next to their
mean, and the rest, at most a half, is taken off the sums exactly.

Every different vector counts once in the fit.  What reaches the session's own process is
bounded by the square of the dimensions, whatever the number of rows.

Defined cases: rows whose vector is null or empty, or holds a null or non-finite component or
one of ``LARGEST`` or more in size, are left out; so are vectors of another length than the
most frequent one (the shorter one if equally frequent).  Directions without variance have no
whitened value, so fewer components may come back than asked for.  An empty table gives an
empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.tables import keep, read_table

STEPS = 64
SHIFT = 1_000_000
LARGEST = float(1 << 23)
_LOW = (1 << 31) - 1


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``(x - sums / n) @ axes.T`` has the variances ``values``."""

    n: int
    sums: list[int]
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """A vector's components in steps of 1/64, as whole numbers; null if it can't take part."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return F.when((F.size(vector) > 0) & fine, F.transform(vector, lambda c: F.floor(c * STEPS) + SHIFT))


def _matrix(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _squares(centre: list[int]):
    """Sums of squares of all dimensions and of the sums of two, each as a high and a low part."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(centre)
        high, low = np.zeros((2, d, d), dtype=np.int64)
        for batch in batches:
            x = _matrix(batch, d) - np.array(centre)
            largest = 2 * max(int(np.abs(x).max(initial=0)), 1)
            step = min(max(1, (1 << 62) // largest ** 2), 4096)  # as many rows as fit a sum of longs
            for at in range(0, len(x), step):
                some = np.ascontiguousarray(x[at:at + step].T)
                for a in range(d):
                    both = some[a] + some[a:]
                    both[0] = some[a]
                    total = np.einsum("ij,ij->i", both, both)
                    high[a, a:] += total >> 31
                    low[a, a:] += total & _LOW
        a, b = np.triu_indices(d)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, high[a, b], low[a, b])], names=["a", "b", "high", "low"])
    return squares


def _products(mean: np.ndarray, scaled: np.ndarray):
    """Sums of products of the whitened values."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(scaled), len(scaled)))
        for batch in batches:
            white = (_matrix(batch, len(mean)) - mean) @ scaled.T
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])
    return products


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of rows, sums and covariance of the column ``x``, whole numbers of one length."""
    found = (vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("at").collect())
    n, sums = (found[0]["n"] if found else 0), [int(r["total"]) for r in found]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    squares = vectors.select("x").mapInArrow(_squares(centre), "a long, b long, high long, low long").groupBy("a", "b").agg(
        F.sum(F.col("high").cast("decimal(20,0)")).alias("high"), F.sum(F.col("low").cast("decimal(20,0)")).alias("low"))
    variance = {}  # times the square of n, so still whole numbers
    for r in squares.collect():
        off = rest[r["a"]] + (rest[r["b"]] if r["a"] != r["b"] else 0)
        variance[r["a"], r["b"]] = n * ((int(r["high"]) << 31) + int(r["low"])) - off * off
    matrix = np.zeros((len(sums), len(sums)))
    for (a, b), both in variance.items():
        cross = 2 * both if a == b else both - variance[a, a] - variance[b, b]
        matrix[a, b] = matrix[b, a] = cross / (2 * n * n)
    return n, sums, matrix


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the column ``x`` of ``vectors``, each different vector once; None without rows."""
    if (longest := _usual_length(vectors)) is None:
        return None
    once = keep(vectors.where(F.size("x") == longest).select("x").distinct(), "different-vectors")
    n, sums, matrix = covariance(once)
    values, axes = np.linalg.eigh(matrix)
    order = np.argsort(-values)
    order = order[values[order] > max(values.max(), 0) * len(sums) * np.finfo(float).eps][:components]
    values, axes = values[order], axes[:, order].T
    mean = np.array([s / n for s in sums])
    sums_of = (once.mapInArrow(_products(mean, axes / np.sqrt(values)[:, None]), "at long, total double")
               .groupBy("at").agg(F.sum("total").alias("total")).collect())
    found = np.zeros(len(values) ** 2)
    for r in sums_of:
        found[r["at"]] = r["total"] / n
    error = np.abs(found.reshape(len(values), len(values)) - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, values, axes, values / max(np.trace(matrix), np.finfo(float).tiny), float(error))


def _usual_length(vectors: DataFrame) -> int | None:
    found = (vectors.where("x is not null").groupBy(F.size("x").alias("length")).count()
             .orderBy(F.desc("count"), "length").first())
    return found["length"] if found else None


def _score(model: Whitening):
    scaled, mean = model.axes / np.sqrt(model.values)[:, None], np.array([s / model.n for s in model.sums])
    centre = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n for s in model.sums])

    def deviations(x: np.ndarray) -> list[int]:
        around = x - centre
        most = max(int(np.abs(around).max(initial=0)) + 1, 1) * model.n
        if most ** 2 * len(mean) < 1 << 63:
            off = around * model.n - rest
            return np.einsum("ij,ij->i", off, off).tolist()
        return [sum((a * model.n - r) ** 2 for a, r in zip(row, rest.tolist())) for row in around.tolist()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, len(mean))
            white = (x - mean) @ scaled.T
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([str(v) for v in deviations(x)]), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                names=["id", "deviation", "whitened"])
    return score


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           model: Whitening | None = None) -> tuple[DataFrame, Whitening | None]:
    """Whiten ``rows`` by ``model``, or by one fitted on them; returns the table and the model.

    The table has ``vec_id``, ``whitened`` (one value per component) and ``deviation``, the exact
    squared distance from the mean, times the square of the number of fitted vectors, in digits.
    """
    vectors = rows.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col).cast("array<double>")).alias("x"))
    model = model or fit(vectors, components)
    fields = "id long, deviation string, whitened array<double>"
    if model is None:
        return rows.sparkSession.createDataFrame([], fields.replace("id", "vec_id", 1)), None
    return vectors.where(F.size("x") == len(model.sums)).mapInArrow(_score(model), fields).withColumnRenamed("id", "vec_id"), model


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's values on the 16 leading components, with the figures of the fit.

    ``deviation`` is null where it exceeds a long.
    """
    white, model = whiten(read_table(spark, base_dir, "embeddings"))
    n, explained, error = (model.n, model.explained.tolist(), model.identity_error) if model else (0, [], 0.0)
    shares = F.lit(explained).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))

"""Approximate nearest neighbours by inner product, with one-bit codes.

Vectors are turned by a random rotation and kept as the signs of their coordinates, packed
into bits.  With two scalars per vector, its length corrected by how well the signs fit and
the size of the error left, the bits give an estimate of its inner product with any query
and a bound on the error.  Only candidates whose bound reaches the twentieth best exact
product found so far are compared in full.

Queries and candidates meet in tiles, one block of each, so work and memory of a task don't
depend on the size of the table.  Every tile gives its nearest candidates for each query,
and the best of those over all tiles are the result.  A neighbour is missed only where its
error is beyond ``BOUND`` standard deviations.

Defined cases: vectors that are null, empty or zero, or hold a null or non-finite component,
take no part; only vectors of equal length are compared; rows that repeat an id count once,
with the least of their vectors; a null id takes no part; equal products rank by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradewise.llm.tables import keep, read_table

BOUND = 2.5
BLOCK_VALUES = 1 << 20
_FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite and not all of them zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation of vectors with ``dims`` components."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dims]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, scale of the estimate and one standard deviation of its error.

    For a query ``q`` the estimate is ``scale * (signs @ turn @ q)`` with signs of 1 and -1; the
    deviation is that for a query of length 1.
    """
    dims = vectors.shape[1]
    largest = np.abs(vectors).max(axis=1)
    unit = vectors / largest[:, None]
    length = np.sqrt((unit * unit).sum(axis=1))
    turned = (unit / length[:, None]) @ turn.T
    fit = np.abs(turned).sum(axis=1) / np.sqrt(dims)
    with np.errstate(over="ignore"):
        length = length * largest
        return (np.packbits(turned >= 0, axis=1), length / (fit * np.sqrt(dims)),
                length * np.sqrt(np.maximum(1 - fit * fit, 0)) / fit / np.sqrt(max(dims - 1, 1)))


def _codes(seed: int):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                if d not in turns:
                    turns[d] = rotation(int(d), seed)
                bits, scale, deviation = encode(_matrix(rows.column("vector")), turns[d])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(scale), pa.array(deviation)],
                    names=[*rows.schema.names, "bits", "scale", "deviation"])
    return codes


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bits: np.ndarray,
                     scale: np.ndarray, deviation: np.ndarray, turn: np.ndarray, k: int) -> Iterator[tuple]:
    """Per query its id, and the ids and exact products of its ``k`` nearest vectors of a block."""
    dims = vectors.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dims).astype(np.float32) * 2 - 1
    step = max(1, (BLOCK_VALUES * 8) // max(len(ids), 1))
    for low in range(0, len(queries), step):
        some = queries[low:low + step]
        estimates = ((some @ turn.T).astype(np.float32) @ signs.T) * scale
        reach = BOUND * np.sqrt((some * some).sum(axis=1))
        for query, query_id, estimate, far in zip(some, query_ids[low:low + step], estimates, reach):
            estimate[ids == query_id] = -np.inf
            first = np.argpartition(-estimate, min(k, len(ids) - 1))[:k]
            least = (vectors[first] * query).sum(axis=1).min() if len(ids) > k else -np.inf
            near = np.flatnonzero(~(estimate + far * deviation < least) & (ids != query_id))
            score = (vectors[near] * query).sum(axis=1)
            if len(near) > k:
                some_best = score >= np.partition(score, -k)[-k]
                near, score = near[some_best], score[some_best]
            best = np.lexsort((ids[near], -score))[:k]
            yield query_id, ids[near[best]], score[best]


def _search(k: int, seed: int):
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            vectors = _matrix(right.column("vector"))
            bits = np.frombuffer(b"".join(right.column("bits").to_pylist()), np.uint8).reshape(len(vectors), -1)
            found = list(nearest_in_block(
                _matrix(left.column("vector")), left.column("vec_id").to_numpy(), vectors, right.column("vec_id").to_numpy(),
                bits, right.column("scale").to_numpy(), right.column("deviation").to_numpy(), rotation(vectors.shape[1], seed), k))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({"query_id": join([np.full(len(i), q) for q, i, _ in found], np.int64),
                         "vec_id": join([i for _, i, _ in found], np.int64),
                         "score": join([s for _, _, s in found], np.float64)})
    return search


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                    seed: int = 31) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` rows nearest to each row where ``is_query`` holds.

    ``is_query`` is a condition on ``vec_id``.
    """
    vector = F.col(vector_col).cast("array<double>")
    each = (rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null")
            .where(usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("dims", F.size("vector")))
    coded = keep(each.mapInArrow(_codes(seed), "vec_id long, vector array<double>, dims int, bits binary, scale double, "
                                               "deviation double"), "vector-bits")
    queries = coded.where(is_query).select("vec_id", "vector", "dims")
    # Blocks hold so many vectors that their components fit; both counts are per length of vectors.
    sizes = coded.groupBy("dims").agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("asked")).select(
        "dims", F.ceil(F.col("rows") * F.col("dims") / BLOCK_VALUES).alias("blocks"),
        F.greatest(F.ceil(F.col("asked") * F.col("dims") / BLOCK_VALUES), F.lit(1)).alias("query_blocks"))
    sizes = keep(sizes, "block-counts")
    place = "pmod(xxhash64(vec_id), {})"
    candidates = (coded.join(sizes, "dims").withColumn("block", F.expr(place.format("blocks")))
                  .withColumn("query_block", F.explode(F.expr("sequence(0L, query_blocks - 1)")))
                  .drop("blocks", "query_blocks"))
    asked = (queries.join(sizes, "dims").withColumn("query_block", F.expr(place.format("query_blocks")))
             .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .drop("blocks", "query_blocks"))
    tile = ["dims", "query_block", "block"]
    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides stem from one table
    found = asked.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(_search(k, seed), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth id."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)

"""Near-duplicate embeddings by random-hyperplane sign hashing with exact verification.

The signs of a vector's products with random planes are its code in a table; vectors with a
small angle often share codes.  Within every bucket all cosines are computed in double
precision, so no link is below the threshold.  The number of tables follows from the chance
that a pair at the threshold shares a code: at most one such pair in ten thousand is missed.

Equal vectors are joined first and count as one with its number of copies.  Large buckets
are dealt out in blocks and return spanning links and counts, not their pairs.

Defined cases: vectors are compared within equal, non-null labels and equal lengths; one
that is null, empty or zero, or holds a null or non-finite component, links with nothing;
rows that repeat an id are separate copies of one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components, group_labels
from gradewise.llm.tables import keep, read_table

MIN_COSINE = 0.93
MISSED_SHARE = 1e-4
BUCKET_ROWS = 128
BLOCK_ROWS = 1024


def table_plan(rows: int, min_cosine: float = MIN_COSINE) -> tuple[int, int]:
    """Bits per code, so that buckets of ``rows`` even vectors stay small, and number of tables."""
    bits = int(np.clip(np.ceil(np.log2(max(rows, 1) / BUCKET_ROWS)), 4, 40))
    same = (1 - np.arccos(min_cosine) / np.pi) ** bits
    return bits, int(np.ceil(np.log(MISSED_SHARE) / np.log1p(-same)))


def _codes(bits: int, tables: int, seed: int):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found = []
            for vector in batch.column("vector"):
                v = np.array(vector.as_py(), dtype=np.float64)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * bits, len(v)))
                signs = (planes[len(v)] @ v >= 0).reshape(tables, bits)
                found.append((signs << np.arange(bits, dtype=np.int64)).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "codes"])
    return codes


def _verify(min_cosine: float):
    def verify(group: pa.Table) -> pa.Table:
        ids, copies = group.column("rep").to_numpy(), group.column("copies").to_numpy()
        block, low, high, table = (group.column(c).to_numpy() for c in ("block", "low", "high", "table"))
        vectors = np.array(group.column("vector").to_pylist(), dtype=np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        left = np.flatnonzero(block == low)
        right = left if low[0] == high[0] else np.flatnonzero(block == high)
        linked = vectors[left] @ vectors[right].T >= min_cosine
        if right is left:
            np.fill_diagonal(linked, False)
        label = group_labels(linked, left, right, len(ids))
        i, j = np.nonzero(linked)
        codes = np.array(group.column("codes").to_pylist(), dtype=np.int64)
        new = np.ones(len(i), dtype=bool)  # a pair counts in the first table that brings it together
        for t in range(int(table[0])):
            new &= codes[left[i], t] != codes[right[j], t]
        i, j = left[i[new]], right[j[new]]
        links = np.bincount(i, weights=copies[j], minlength=len(ids))
        if right is not left:
            links += np.bincount(j, weights=copies[i], minlength=len(ids))
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[label], pa.int64()),
                         "links": pa.array(links.astype(np.int64))})
    return verify


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    min_cosine: float = MIN_COSINE, seed: int = 23) -> DataFrame:
    """Return per row ``vec_id, n_links, component_id, kept``."""
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (F.size(vector) > 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    same = ["label", "hash_a", "hash_b"]
    vectors = rows.select(
        F.col(id_col).alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(usable, F.lit(False)).alias("usable"), F.xxhash64(F.lit(1), vector).alias("hash_a"),
        F.xxhash64(F.lit(2), vector).alias("hash_b"))
    classes = keep(vectors.filter("usable").groupBy(*same).agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "equal-vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(largest, min_cosine)
    fields = "rep long, copies long, label string, vector array<double>"
    coded = keep(classes.select("rep", "copies", "label", F.col("vector").cast("array<double>").alias("vector"))
                 .mapInArrow(_codes(bits, tables, seed), fields + ", codes array<long>"), "vector-codes")
    bucket = ["label", "table", "code", "dims"]
    dealt = coded.withColumn("dims", F.size("vector")).select("*", F.posexplode("codes").alias("table", "code"))
    sizes = keep(dealt.groupBy(*bucket).count().filter("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK_ROWS)).drop("count"), "buckets")
    pairs = (dealt.join(sizes, bucket).withColumn("block", F.expr("pmod(xxhash64(rep), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    verified = keep(pairs.groupBy(*bucket, "low", "high").applyInArrow(
        _verify(min_cosine), "a long, b long, links long"), "verified-vectors")
    found = keep(connected_components(verified.select("a", "b")), "vector-components")
    links = verified.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    named = keep(classes.drop("vector").join(found, classes.rep == found.node, "left").join(links, "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.lit(True).alias("usable")),
        "vector-classes")
    return (vectors.drop("vector").join(named, [*same, "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and its group."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))

"""Documents whose sets of word 5-grams are alike: an n-gram Jaccard join.

Sets are put into one global order, that of the hashes of their 5-grams.  Two sets of
similarity 0.75 or more then share runs of three neighbours in that order, while texts that
merely have a passage in common have 5-grams of their own in between.  So the index keys
are such combinations, taken from the front of the order; short sets, whose 5-grams are
few, are indexed by single ones.  Documents that meet in a key form candidate groups, and
inside these every pair is verified on its full sets.

The front taken is three quarters of a set, which cannot miss a pair, or 100 combinations,
which misses one with a chance below 1e-13 as the order is random.  Equal sets are joined
first and count as one with its number of copies.  Large groups are dealt out in blocks
and return spanning links and counts only, never their pairs.

Defined cases: a null or blank text has an empty set and no links; with fewer than five
words the whole sequence is one 5-gram; rows that repeat an id are one node; rows with a
null id are returned without a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components, group_labels
from gradewise.llm.shingles import mix, shingle_set
from gradewise.llm.tables import keep, read_table

THRESHOLD_PCT = 75
MAX_KEYS = 100
SHORT_SET = 12
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000


def index_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a sorted set is indexed."""
    n = len(shingles)
    keys = [shingles[: n - -(-THRESHOLD_PCT * n // 100) + 1]] if 0 < n <= SHORT_SET else []
    if n > 8:
        front = shingles[: min(n, 3 + -(-THRESHOLD_PCT * n // 100), MAX_KEYS + 2)]
        keys.append(mix(front[:-2] * np.uint64(3) + mix(front[1:-1] * np.uint64(5) + mix(front[2:]))))
    return np.unique(np.concatenate(keys)) if keys else shingles


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, sums, mixed, keys = [], [], [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_py())
            n.append(len(s))
            sums.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
            mixed.append(int(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64)))
            keys.append(index_keys(s).view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        values = np.concatenate(keys) if keys else np.zeros(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixed, pa.int64()),
             pa.ListArray.from_arrays(offsets, pa.array(values))],
            names=["doc_id", "n_shingles", "set_sum", "set_mix", "keys"])
    pa.default_memory_pool().release_unused()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("rep", "component", "copies", "blocks")),
                 pa.array([shingle_set(t.as_py()).tobytes() for t in part.column("text")], pa.large_binary())],
                names=["rep", "component", "copies", "blocks", "shingles"])
    pa.default_memory_pool().release_unused()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all sets of two lists, by products of slices of their incidence matrices."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    places = []
    for sets in (left, right):
        own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        all_ = np.concatenate(sets)
        at = np.searchsorted(both, all_)
        hit = (at < len(both)) & (both[np.minimum(at, len(both) - 1)] == all_) if len(both) else np.zeros(len(at), bool)
        own, at = own[hit], at[hit]
        order = np.argsort(at, kind="stable")
        places.append((own[order], at[order], len(sets)))
    for low in range(0, len(both), 4096):
        matrices = []
        for own, at, n in places:
            i, j = np.searchsorted(at, [low, low + 4096])
            m = np.zeros((n, min(4096, len(both) - low)), dtype=np.float32)
            m[own[i:j], at[i:j] - low] = 1
            matrices.append(m)
        total += matrices[0] @ matrices[1].T
    return total


def _verify(group: pa.Table) -> pa.Table:
    """Compare the sets of one pair of blocks; return a spanning forest of links, and link counts."""
    ids, copies = group.column("rep").to_numpy(), group.column("copies").to_numpy()
    sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in group.column("shingles")]
    block, low, high = (group.column(c).to_numpy() for c in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = left if low[0] == high[0] else np.flatnonzero(block == high)
    a, b, links = [], [], np.zeros(len(ids), dtype=np.int64)
    if len(left) and len(right):
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        common = _overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.float64)
        linked = 100 * common >= THRESHOLD_PCT * (sizes[left][:, None] + sizes[right][None, :] - common)
        linked &= ids[left][:, None] != ids[right][None, :]
        links[left] += linked @ copies[right]
        if right is not left:
            links[right] += linked.T @ copies[left]
        label = group_labels(linked, left, right, len(ids))
        a, b = ids, ids[label]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()),
                     "links": pa.array(links if len(a) else [], pa.int64())})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per row ``doc_id, n_shingles, component_id, n_links``.

    ``component_id`` is the smallest id that links lead to, ``n_links`` the number of other
    documents with a similarity of 0.75 or more.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = keep(rows.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_sum long, set_mix long, keys array<long>"), "signatures")
    same = ["set_sum", "set_mix", "n_shingles"]
    classes = keep(signed.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                   .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "equal-sets")
    # One row of each class brings its keys: the one that carries the class's name.
    reps = signed.join(classes.select(*same, "rep", "copies"), same).filter("doc_id = rep")
    keys = reps.select("rep", F.explode("keys").alias("key"))
    keys = keep(keys, "index-keys")
    # Who meets under a key is linked with the first of them; the written minima let a hot key be split.
    first = keep(keys.groupBy("key").agg(F.min("rep").alias("first"), F.max("rep").alias("last"))
                 .filter("last > first").select("key", "first"), "shared-keys")
    met = keys.join(first, "key").select(F.col("rep").alias("a"), F.col("first").alias("b"))
    groups = keep(connected_components(met), "candidate-groups")

    inside = groups.withColumnRenamed("node", "rep").join(classes, "rep")
    size = keep(inside.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")),
        "group-sizes")
    members = keep(inside.join(size, "component").select("rep", "component", "copies", "blocks").distinct(), "members")
    # Both sides grow with the corpus, so this is a merge join at every size.
    sets = keep(rows.join(members.hint("merge"), rows.doc_id == members.rep).select("rep", "component", "copies", "blocks", "text")
                .mapInArrow(_sets, "rep long, component long, copies long, blocks long, shingles binary"), "sets")
    pairs = (sets.withColumn("block", F.expr("pmod(xxhash64(rep), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    verified = keep(pairs.groupBy("component", "low", "high").applyInArrow(_verify, "a long, b long, links long"),
                    "verified")
    found = keep(connected_components(verified.select("a", "b")), "components")
    links = verified.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    named = keep(classes.join(found, classes.rep == found.node, "left").join(links, "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "class-components")
    return signed.drop("keys").join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``docs`` without the rows whose component has a smaller id to stay for it."""
    gone = keep(similar_documents(docs, id_col, text_col).filter("component_id != doc_id")
                .select(F.col("doc_id").alias("__id")).distinct(), "similar-rows")
    return docs.join(gone.hint("merge"), F.col(id_col) == F.col("__id"), "left_anti")


def shingle_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate group by the Jaccard similarity of word 5-grams."""
    return similar_documents(read_table(spark, base_dir, "documents"))

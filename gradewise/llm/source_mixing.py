"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words.  Equal blocks of words are seats: the method
of highest quotients gives each source, and then each shard of a source, a whole number of
blocks.  A shard lays its documents end to end in a seeded order and takes a run of blocks
from a seeded start, going round as often as its quota asks.

Defined cases: a null text has no words; a null source is a source of its own, last in
order; a source without words has target 0; rows that repeat are separate documents.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.tables import driver_table, keep, read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 16
MIN_SHARD_WORDS = 10_000
MAX_SHARDS = 20_000


def word_count(text: Column) -> Column:
    """Number of words of a text, split at ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share ``sum(sizes)`` by weight; nobody gets over ``max_repeats`` times its size.

    What a capped source cannot take goes to the others by their weights, until none is
    above its cap.
    """
    targets = [0.0] * len(sizes)
    open_ = {i for i, s in enumerate(sizes) if s > 0}
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        capped = {i for i in open_ if weights[i] * unit > max_repeats * sizes[i]}
        for i in capped or open_:
            targets[i] = float(max_repeats * sizes[i]) if capped else weights[i] * unit
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        open_ -= capped
    return targets


def highest_quotients(weights: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: seats go to the highest quotients weight / (2 * seats so far + 1).

    A divisor found by bisection settles all but the last few seats at once; those are
    dealt one by one.  No party gets more than its cap.
    """
    weights, caps = np.asarray(weights, dtype=float), np.asarray(caps, dtype=np.int64)
    seats = int(min(seats, caps[weights > 0].sum()))
    given = np.zeros(len(weights), dtype=np.int64)
    if seats <= 0:
        return given

    def dealt(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(np.minimum(weights / divisor, 1e15) + 0.5).astype(np.int64), caps)

    low, high = weights.sum() / seats * 1e-9, 4 * weights.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if dealt(middle).sum() > seats:
            low = middle
        else:
            high = middle
    given = dealt(high)
    queue = [(-w / (2 * g + 1), i) for i, (w, g, c) in enumerate(zip(weights, given, caps)) if w > 0 and g < c]
    heapq.heapify(queue)
    for _ in range(seats - int(given.sum())):
        _, i = heapq.heappop(queue)
        given[i] += 1
        if given[i] < caps[i]:
            heapq.heappush(queue, (-weights[i] / (2 * given[i] + 1), i))
    return given


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """Return per row ``doc_id, size, source_size, target, taken``.

    ``weights`` go to the sources in order of their names, repeating.  The list of sources
    is read to the driver, as it is the list that a mixture is configured by; so are the
    word counts of the shards, of which there are ``MAX_SHARDS`` plus one per source at most.
    """
    spark = docs.sparkSession
    rows = keep(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                            word_count(F.col(text_col)).alias("size"))
                .withColumn("place", F.xxhash64(F.lit(seed), F.col("doc_id"))), "document-sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    words = [int(r.words) for r in found]
    targets = share_out(words, [weights[i % len(weights)] for i in range(len(found))], max_repeats)
    per_shard = max(MIN_SHARD_WORDS, sum(words) // MAX_SHARDS)
    shards = [max(1, -(-w // per_shard)) for w in words]
    sources = driver_table(
        spark, [(r.source, i, w, t, n) for i, (r, w, t, n) in enumerate(zip(found, words, targets, shards))],
        {"source": pa.string(), "source_no": pa.int32(), "source_size": pa.int64(), "target": pa.float64(),
         "n_shards": pa.int64()})
    dealt = (rows.join(F.broadcast(sources), rows.source.eqNullSafe(sources.source))
             .select("doc_id", "size", "place", "source_no", "source_size", "target",
                     F.expr("pmod(xxhash64(place), n_shards)").alias("shard")))

    blocks = highest_quotients(np.array(targets), round(sum(words) / BLOCK_WORDS),
                               np.array([max_repeats * w // BLOCK_WORDS for w in words]))
    by_source: dict[int, list] = {}
    for r in dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).collect():
        by_source.setdefault(r.source_no, []).append((r.shard, int(r.words)))
    quotas = []
    for source_no, own in by_source.items():
        own.sort()
        sizes = np.array([w for _, w in own])
        given = highest_quotients(sizes, int(blocks[source_no]), max_repeats * sizes // BLOCK_WORDS)
        starts = np.random.default_rng([seed, source_no]).random(len(own))
        quotas += [(source_no, shard, w, int(g) * BLOCK_WORDS, int(s * (w // BLOCK_WORDS)) * BLOCK_WORDS)
                   for (shard, w), g, s in zip(own, given, starts)]
    plan = driver_table(spark, quotas, {"source_no": pa.int32(), "shard": pa.int64(), "shard_words": pa.int64(),
                                        "quota": pa.int64(), "start": pa.int64()})

    laid = Window.partitionBy("source_no", "shard").orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (dealt.withColumn("end", F.sum("size").over(laid))
            .join(F.broadcast(plan), ["source_no", "shard"])
            .withColumn("begin", F.expr("end - size"))
            .withColumn("rounds", F.expr("if(shard_words > 0, quota div shard_words, 0)"))
            .withColumn("stop", F.expr("start + quota - rounds * shard_words"))
            .select("doc_id", "size", "source_size", "target",
                    F.expr("rounds * size + greatest(0, least(end, stop) - greatest(begin, start))"
                           " + greatest(0, least(end, stop - shard_words) - begin)").alias("taken")))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              seed: int = 17, **options) -> DataFrame:
    """Return ``docs`` as the mix takes them: each row as often as the share of it taken.

    A share is its whole part in copies, and one more for as many rows as its fraction says,
    chosen by a seeded hash.  So sources meet their targets on average, whatever the length
    of their documents.  Rows that repeat an id share what the mix takes of that id.
    """
    names = docs.columns
    shares = keep(mix_sources(docs, id_col, text_col, source_col, seed=seed, **options)
                  .groupBy(F.col("doc_id").alias("__id"))
                  .agg(F.expr("sum(taken) / greatest(sum(size), 1)").alias("__share"))
                  .filter("__share > 0"), "document-shares")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.lit("copies"), F.col(id_col), F.col(text_col)), F.lit(1 << 40)) / (1 << 40)
    return (docs.join(shares.hint("merge"), F.col(id_col).eqNullSafe(F.col("__id")))
            .withColumn("__times", F.floor("__share") + (chance < F.col("__share") % 1).cast("int"))
            .filter("__times > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__times"))))
            .select(*[F.col(f"`{c}`") for c in names]))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into the mix of all sources."""
    return mix_sources(read_table(spark, base_dir, "documents"))

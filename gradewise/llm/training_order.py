"""Fixed-length token sequences in a keyed random order that needs no sort key table.

A Feistel network is a keyed permutation of a power of four; walking on from results that
lie outside makes it a permutation of exactly the sequences there are.  So every sequence
gets its own global slot, the order can be computed for any slot alone, and a reader can
resume at any place of a fixed-stride shard.

Defined cases: a null or empty text adds its end-of-document id only; the last sequence of
a task is filled up with that id; rows that repeat are tokenised as often; no rows give no
sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.flat_files import list_files, with_content
from gradewise.llm.shingles import mix
from gradewise.llm.tables import keep, read_table, work_path
from gradewise.llm.tokens import encoded, read_vocabulary

SEQUENCE_LENGTH = 2048
SHARD_SEQUENCES = 4096  # 16 MB of ids
MOST_SHARDS = 10_000
READ_SEQUENCES = 16
ROUNDS = 6


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index in a keyed permutation of ``range(n)``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.uint64(key) + np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.array(index, dtype=np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shard_size(sequences: int) -> int:
    """Sequences per shard: a small number, until that makes too many files."""
    return max(SHARD_SEQUENCES, -(-sequences // MOST_SHARDS))


def token_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                    length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Documents end to end, cut at ``length``: ``part, row, first_doc, tokens`` (16-bit ids).

    Ids are raised by one, as 0 ends a document.  ``first_doc`` is the document that the
    sequence starts in.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        rest, rest_docs = np.zeros(0, dtype="<u2"), np.zeros(0, dtype=np.int64)

        def table(ids: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
            n = len(ids) // length
            firsts = owner[::length][:n]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, dtype=np.int64)), pa.array(np.arange(row, row + n)),
                 pa.array(firsts, mask=firsts == np.iinfo(np.int64).min),
                 pa.array([ids[i * length:(i + 1) * length].tobytes() for i in range(n)], pa.binary())],
                names=["part", "row", "first_doc", "tokens"])

        for some, texts in encoded(batches, shared.value):
            found = [np.append(ids + 1, 0) for ids in texts]
            names = some.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            ids = np.concatenate([rest, *found]).astype("<u2")
            owner = np.concatenate([rest_docs, np.repeat(names, [len(x) for x in found])])
            whole = len(ids) - len(ids) % length
            yield table(ids[:whole], owner[:whole])
            row += whole // length
            rest, rest_docs = ids[whole:], owner[whole:]
        if len(rest):
            fill = length - len(rest)
            yield table(np.pad(rest, (0, fill)), np.pad(rest_docs, (0, fill)))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "part long, row long, first_doc long, tokens binary")


def placed(sequences: DataFrame, key: int = 7, shard_sequences: int | None = None) -> DataFrame:
    """Give written ``sequences`` their places: ``slot, shard, place`` instead of ``part, row``."""
    parts = sequences.groupBy("part").count()
    starts = parts.withColumn("start", F.sum("count").over(Window.orderBy("part")) - F.col("count")).drop("count")
    n = sequences.count()
    size = shard_sequences or shard_size(n)

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), n, key))

    return (sequences.join(F.broadcast(starts), "part")  # one row per input task
            .withColumn("slot", slot(F.col("start") + F.col("row")))
            .withColumn("shard", F.expr(f"cast(slot div {size} as int)"))
            .withColumn("place", F.expr(f"slot % {size}"))
            .drop("start", "part", "row"))


def in_training_order(sequences: DataFrame, key: int = 7, shard_sequences: int | None = None) -> DataFrame:
    """Deal written ``sequences`` to shards and sort each: adds ``slot, shard, place``."""
    n = sequences.count()
    shards = max(1, -(-n // (shard_sequences or shard_size(n))))
    return (placed(sequences, key, shard_sequences)
            .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot"))


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write one flat file per shard: sequence after sequence, each followed by one 0 id.

    The stride is the sequence length plus one id, so ``place`` gives the byte offset.
    """
    (ordered.select("shard", F.expr("cast(tokens as string)").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\0\0").text(path))


def read_shards(places: DataFrame, path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``tokens`` from the shards under ``path`` to rows that have ``slot, shard, place``.

    ``places`` has a row for every sequence.  Rows come back shard by shard, in order.
    """
    spark, stride = places.sparkSession, 2 * (length + 1)
    names = [c for c in places.columns if c not in ("shard", "tokens")]
    files = list_files(spark, path).select(
        "file", F.regexp_extract("file", r"/shard=(\d+)/[^/]*$", 1).cast("int").alias("shard"))
    runs = (places.groupBy("shard", F.expr(f"place div {READ_SEQUENCES}").alias("run"))
            .agg(F.sort_array(F.collect_list(F.struct("place", *[c for c in names if c != "place"]))).alias("rows"))
            .join(F.broadcast(files), "shard")  # one row per shard
            .withColumn("start", F.col("run") * READ_SEQUENCES * stride)
            .withColumn("size", F.size("rows").cast("long") * stride)
            .repartitionById(max(1, files.count()), F.col("shard")).sortWithinPartitions("shard", "run"))
    return (with_content(runs, path).select("shard", "content", F.posexplode("rows").alias("i", "row"))
            .select(*[F.col(f"row.{c}") for c in names], "shard",
                    F.expr(f"substring(content, i * {stride} + 1, {2 * length})").alias("tokens")))


def shuffled_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as shards of token sequences in training order; return what these hold."""
    sequences = keep(token_sequences(read_table(spark, base_dir, "documents"), read_vocabulary()), "sequences",
                     compression="zstd")
    shards = work_path(spark, "training-shards")
    write_shards(in_training_order(sequences), shards)
    return read_shards(placed(sequences.drop("tokens")), shards).select(
        "first_doc", "tokens", "slot", "shard", "place", F.crc32("tokens").alias("tokens_crc32"))

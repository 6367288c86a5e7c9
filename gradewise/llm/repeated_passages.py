"""Removes passages that occur more than once: every 400-byte string with another start.

1. *Anchors.*  Among the 64-byte strings inside a 400-byte window the one with the least hash
   is its anchor, so equal windows have equal anchors.  Consecutive starts with the same
   anchor form one stretch.  Where an anchor occurs once in the corpus, nothing repeats.
2. *Equal stretches* repeat as a whole; their hashes settle copies of any number.
3. *Suffix arrays.*  Different stretches around the same anchor, at the ends and edits of
   copies, go to shards.  A shard sorts its suffixes by Larsson-Sadakane refinement up to
   400 bytes; suffixes that stay in one group share a prefix that long.
4. An anchor with very many different stretches is dealt to several shards, whose windows
   are then merged by their fingerprints.

Texts are compared as UTF-8 bytes and matches do not cross documents.  Defined cases: a
null text is empty; texts under 400 bytes stay as they are; rows that repeat are copies of
each other, so both lose what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.shingles import mix
from gradewise.llm.tables import keep, read_table

MIN_BYTES = 400
ANCHOR_BYTES = 64
SHARD_STRETCHES = 4096
_STARTS = 1 << 20
_BLOCK_BYTES = 1 << 17  # suffix ranks of a block stay in the processor's cache
_BASE = 0xD6E8FEB86659FD93


@cache
def _powers(base: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(_STARTS + MIN_BYTES, np.uint64(base))]).cumprod(dtype=np.uint64)


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Hashes:
    """Hashes of any substrings of up to a megabyte of text, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values()[data] * _powers(_BASE)[: len(data)], out=self.sums[1:])
        self.inverse = _powers(pow(_BASE, -1, 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each window of ``width`` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1: n])


def stretches(data: np.ndarray) -> np.ndarray:
    """Rows (first start, last start, anchor hash, stretch hash) that cover all window starts."""
    found = []
    for at in range(0, len(data) - MIN_BYTES + 1, _STARTS):
        part = data[at:at + _STARTS + MIN_BYTES - 1]
        hashes = _Hashes(part)
        begin = np.arange(len(part) - ANCHOR_BYTES + 1)
        grams = hashes.of(begin, begin + ANCHOR_BYTES)
        # The low bits hold the place, so the least value is the first one of the least hashes.
        placed = (grams & ~np.uint64((1 << 22) - 1)) | begin.astype(np.uint64)
        anchor = (_least(placed, MIN_BYTES - ANCHOR_BYTES + 1) & np.uint64((1 << 22) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        found.append(np.stack([first + at, last + at, grams[anchor[first]].view(np.int64),
                               hashes.of(first, last + MIN_BYTES).view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 4), dtype=np.int64)


def _bytes(text: pa.Scalar) -> np.ndarray:
    buffer = text.as_buffer()
    return np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            found = [stretches(_bytes(t)) for t in part.column("text")]
            rows = np.concatenate(found)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))),
                 *(pa.array(np.ascontiguousarray(rows[:, i])) for i in range(4))],
                names=["key", "first", "last", "anchor", "stretch"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = _bytes(text)
            rows = wanted.values.flatten()
            first, last, anchor, stretch, shards = (r.to_numpy() for r in rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(stretch), pa.array(shards),
                 pa.array([data[a:b + MIN_BYTES].tobytes() for a, b in zip(first, last)], pa.binary())],
                names=["anchor", "stretch", "shards", "content"])


def shared_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` have a 400-byte string that also begins at another of them.

    A suffix's rank is the place of its group in the suffix array.  Every step compares
    twice as many bytes and sorts only groups that still have several suffixes.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(MIN_BYTES, dtype=np.uint8)])
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    rank = np.zeros(n + MIN_BYTES, dtype=np.int64)
    active, depth = np.arange(n), 8

    def refine(active: np.ndarray, key: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Sort the active suffixes, set their new ranks and return those not alone in a group."""
        order = np.argsort(key)
        key, base, active = key[order], base[order], active[order]
        new, old = np.ones(len(order), dtype=bool), np.ones(len(order), dtype=bool)
        new[1:], old[1:] = key[1:] != key[:-1], base[1:] != base[:-1]
        place = np.arange(len(order))
        rank[active] = base + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(
            np.where(old, place, 0))
        return active[~(new & np.append(new[1:], True))]

    def pairs(active: np.ndarray, ahead: int) -> np.ndarray:
        return (rank[active] << 32) | rank[active + ahead]

    active = refine(active, key, np.zeros(n, dtype=np.int64))
    while depth < 256:
        if depth == 128:  # the last step compares the strings at these places only
            last = np.zeros(n + MIN_BYTES, dtype=bool)
            last[starts] = last[starts + MIN_BYTES - 256] = True
            active = active[last[active]]
        active = refine(active, pairs(active, depth), rank[active])
        depth *= 2
    wanted = starts[np.isin(starts, active)]
    shared = refine(wanted, pairs(wanted, MIN_BYTES - depth), rank[wanted])
    return np.isin(starts, shared)


def _runs(flags: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2) - [0, 1]


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated starts among the stretches of each anchor; rows come sorted by anchor."""
    waiting: list[tuple] = []

    def search(rows: list[tuple]) -> pa.RecordBatch:
        parts = [np.frombuffer(r[3], dtype=np.uint8) for r in rows]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        counts = np.diff(offsets) - MIN_BYTES + 1
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = shared_starts(np.concatenate(parts), np.repeat(offsets[:-1], counts) + inner)
        flags = np.split(shared, np.cumsum(counts)[:-1])
        runs = [_runs(f) for f in flags]
        windows = []
        for row, part, n in zip(rows, parts, counts):
            begin = np.arange(n)
            windows.append(_Hashes(part).of(begin, begin + MIN_BYTES).view(np.int64) if row[2] > 1 else None)
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[:, 0] for r in runs], pa.list_(pa.int64())), pa.array([r[:, 1] for r in runs], pa.list_(pa.int64())),
             pa.array(windows, pa.list_(pa.int64()))], names=["anchor", "stretch", "from", "to", "windows"])

    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "stretch", "shards", "content"))):
            if size > _BLOCK_BYTES and row[0] != waiting[-1][0]:
                yield search(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3])
    if waiting:
        yield search(waiting)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = _bytes(text)
            covered = np.zeros(len(data) + 1, dtype=np.int32)
            if spans.is_valid:
                first, last = (x.to_numpy() for x in spans.values.flatten())
                np.add.at(covered, first, 1)
                np.add.at(covered, last + MIN_BYTES, -1)
            gone = covered.cumsum()[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(columns[i], pa.int64()) for i in range(3)),
             pa.array(columns[3], pa.string()), pa.array(columns[4], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per row ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` (the bytes left)."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(id_col, text).alias("key"))
    found = keep(rows.select("key", "text").mapInArrow(
        _stretch_rows, "key long, first long, last long, anchor long, stretch long"), "stretches")
    kinds = keep(found.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at")), "distinct-stretches")
    mixed = keep(kinds.groupBy("anchor").count().filter("count > 1")
                 .select("anchor", F.ceil(F.col("count") / SHARD_STRETCHES).alias("shards")), "mixed-anchors")

    wanted = (kinds.join(mixed, "anchor").groupBy("at.key").agg(F.collect_list(
        F.struct("at.first", "at.last", "anchor", "stretch", "shards")).alias("wanted")))
    contents = (rows.select("key", "text").join(wanted.hint("merge"), "key").select("text", "wanted")
                .mapInArrow(_cut_out, "anchor long, stretch long, shards long, content binary")
                .dropDuplicates(["anchor", "stretch"]))
    contents = keep(contents, "stretch-contents")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    searched = keep(contents.repartition(parts, "anchor", F.expr("pmod(stretch, shards)"))
                    .sortWithinPartitions("anchor").mapInArrow(
        _search_shard, "anchor long, stretch long, from array<long>, to array<long>, windows array<long>"), "searched")
    within = searched.select("anchor", "stretch", F.explode(F.arrays_zip("from", "to")).alias("run")).select(
        "anchor", "stretch", "run.*")
    windows = searched.filter("windows is not null").select(
        "anchor", "stretch", F.posexplode("windows").alias("from", "window"))
    across = windows.join(keep(windows.groupBy("window").count().filter("count > 1").select("window"), "shared-windows"),
                          "window").select("anchor", "stretch", F.col("from").cast("long"), F.col("from").cast("long").alias("to"))
    whole = kinds.filter("n > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("from"),
                                         (F.col("at.last") - F.col("at.first")).alias("to"))
    repeated = keep(within.join(whole, ["anchor", "stretch"], "left_anti").unionByName(
        across.join(whole, ["anchor", "stretch"], "left_anti")).unionByName(whole), "repeated-starts")
    spans = (found.join(repeated, ["anchor", "stretch"])
             .groupBy("key").agg(F.collect_list(F.struct(
                 (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))).alias("spans")))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans.hint("merge"), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with the text that is left and a digest of its bytes.

    Where a cut goes through a character, ``text`` has a replacement character for its rest.
    """
    return remove_repeats(read_table(spark, base_dir, "documents")).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")

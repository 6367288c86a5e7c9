"""Packing tokenised documents into fixed-length training sequences.

The packing plan needs only how many pieces there are of each length, a table of at most
``sequence length`` rows.  Sums of one, two and three available lengths are looked up for
those that exactly fill the gap a long piece leaves; a combination found is used as often
as its lengths last.  What remains goes by best fit, longest first.  Pieces find their
place by their rank among those of the same length.

Defined cases: a null or empty text is one piece, the end-of-document id alone; only
documents longer than a sequence are cut; rows that repeat an id are packed separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.tables import driver_table, keep, read_table
from gradewise.llm.tokens import encoded, read_vocabulary

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
BUCKET_ROWS = 50_000


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = SEQUENCE_LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenise and cut: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in encoded(batches, shared.value):
            rows: dict[str, list] = {c: [] for c in ("row", "piece", "start", "length", "ids_crc32", "ids")}
            for i, ids in enumerate(texts):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    own = ids[start:start + length].tobytes()
                    for name, value in zip(rows, (i, piece, start, len(own) // 4, zlib.crc32(own), own)):
                        rows[name].append(value)
            columns = [part.column("doc_id").take(pa.array(rows["row"], pa.int64())), pa.array(rows["piece"], pa.int32()),
                       *(pa.array(rows[c], pa.int64()) for c in ("start", "length", "ids_crc32"))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(rows["ids"], pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
                           + (", ids binary" if with_ids else ""))


def exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths whose sum is ``gap``, long ones first."""
    if left[gap] > 0:
        return [gap]
    lengths = np.flatnonzero(left[: gap + 1])[::-1]
    rest = gap - lengths
    pair = lengths[(left[rest] > 0) & ((rest != lengths) | (left[lengths] > 1))]
    if len(pair):
        return [int(pair[0]), int(gap - pair[0])]
    for a in lengths:
        rest = gap - a - lengths
        fits = (rest > 0) & (left[np.maximum(rest, 0)] > 0)
        for b in lengths[fits]:
            three = [int(a), int(b), int(gap - a - b)]
            if all(left[x] >= three.count(x) for x in three):
                return three
    return None


def plan_packing(counts: dict[int, int], length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Places for all pieces, as rows (piece length, first rank, first sequence, offset).

    The pieces of a length from the first rank up to the next row's go one each to the
    sequences from the first one on, at the same offset.
    """
    left = np.zeros(length + 1, dtype=np.int64)
    for size, n in counts.items():
        left[size] = n
    rank = np.zeros(length + 1, dtype=np.int64)
    places: list[tuple[int, int, int, int]] = []
    sequences = 0

    def place(size: int, n: int, sequence: int, offset: int) -> None:
        places.append((size, int(rank[size]), sequence, offset))
        rank[size] += n
        left[size] -= n

    for size in range(length, 0, -1):
        while left[size] > 0:
            left[size] -= 1  # the long piece itself is not available for its own gap
            filling = exact_fill(left, length - size) if size < length else []
            left[size] += 1
            if filling is None:
                break
            whole = [size, *filling]
            n = min(int(left[x]) // whole.count(x) for x in whole)
            offset = 0
            for x in whole:
                place(x, n, sequences, offset)
                offset += x
            sequences += n

    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs of (first sequence, number)
    for size in range(length, 0, -1):
        while left[size] > 0:
            room = min((g for g in gaps if g >= size), default=None)
            if room is None:
                room, n = length, -(-int(left[size]) // (length // size))
                run = (sequences, n)
                sequences += n
            else:
                run = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room]
            n = min(int(left[size]), run[1])
            place(size, n, run[0], length - room)
            if room > size:
                gaps.setdefault(room - size, []).append((run[0], n))
            if n < run[1]:
                gaps.setdefault(room, []).append((run[0] + n, run[1] - n))
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``."""
    spark = pieces.sparkSession
    counts = {int(r.length): int(r["count"]) for r in pieces.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_packing(counts, length))
    buckets = driver_table(spark, [(k, -(-n // BUCKET_ROWS)) for k, n in counts.items()],
                           {"length": pa.int64(), "buckets": pa.int64()})
    dealt = pieces.join(F.broadcast(buckets), "length").withColumn(
        "bucket", F.expr("pmod(xxhash64(doc_id, piece), buckets)"))
    before = dealt.groupBy("length", "bucket").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")).drop("count")
    ranked = (dealt.withColumn("own", F.row_number().over(
                  Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")))
              .join(before, ["length", "bucket"]).withColumn("rank", F.expr("before + own - 1")))

    @F.pandas_udf("sequence_id long, offset long")
    def find(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        places = plan.value
        key = places[:, 0] * (1 << 45) + places[:, 1]
        at = places[np.searchsorted(key, size.to_numpy() * (1 << 45) + rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + rank.to_numpy() - at[:, 1], "offset": at[:, 3]})

    return ranked.withColumn("place", find("length", "rank")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True, **columns) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row per piece with its sequence, offset and 32-bit ``ids``."""
    return pack(keep(token_pieces(docs, read_vocabulary(tokenizer_dir), with_ids=with_ids, **columns), "token-pieces"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where all documents go in as few sequences of 2048 tokens as best fit finds, without the ids."""
    return pack_documents(read_table(spark, base_dir, "documents"), with_ids=False)

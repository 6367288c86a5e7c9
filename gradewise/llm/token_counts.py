"""Token counts of the documents in flat token files that have no index.

A file is a run of 16-bit ids in which one id ends a document.  Files are cut into blocks;
in each, a vectorised search finds the separators.  A prefix scan over the blocks' last
separators and separator counts then gives every document its number and its length, also
where it spans blocks.

Defined cases: two separators in a row enclose a document of no tokens; tokens behind the
last separator are a document that is not ``closed``; an empty file has no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.flat_files import list_files, with_content
from gradewise.llm.tables import keep

BLOCK_TOKENS = 1 << 19
TASK_BLOCKS = 64
SEPARATOR = 0


def read_token_blocks(spark: SparkSession, path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The files under ``path`` as blocks: ``file, block, content``.

    The blocks of all files are spread over the tasks, and a task reads its own ones only.
    """
    size = 2 * block_tokens
    blocks = list_files(spark, path).select(
        "file", F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block"))
    n = blocks.count()
    tasks = max(1, -(-n // TASK_BLOCKS), min(n, spark.sparkContext.defaultParallelism))
    dealt = (blocks.repartition(tasks).sortWithinPartitions("file", "block")
             .withColumns({"start": F.col("block") * size, "size": F.lit(size)}))
    return with_content(dealt, path).select("file", "block", "content")


def _scan(separator: int, block_tokens: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("content")[i].as_buffer(), dtype="<u2")
                ends = np.flatnonzero(ids == separator) + batch.column("block")[i].as_py() * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").slice(i, 1), batch.column("block").slice(i, 1),
                     pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "n_ids", "ends"])
    return scan


def count_tokens(blocks: DataFrame, separator: int = SEPARATOR, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Return ``file, document, start, n_tokens, closed`` for blocks of ``block_tokens`` ids.

    ``document`` numbers a file's documents from 0, ``start`` is the place of the first id.
    """
    found = keep(blocks.select("file", "block", "content").mapInArrow(
        _scan(separator, block_tokens), "file string, block long, n_ids long, ends array<long>"), "separators")
    # The scan sees one short row per block, however many separators there are.
    blocks = found.select("file", "block", "n_ids", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.drop("n_ids").join(blocks.select(
        "file", "block", F.last("end", ignorenulls=True).over(before).alias("last"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), F.lead("block").over(order).isNull().alias("is_last"),
        F.expr(f"block * {block_tokens} + n_ids").alias("stop")), ["file", "block"])
    closed = stitched.select("file", "base", F.expr("concat(array(coalesce(last, -1L)), ends)").alias("cuts"),
                             F.posexplode("ends").alias("i", "end")).select(
        "file", (F.col("base") + F.col("i")).alias("document"), F.expr("cuts[i] + 1").alias("start"),
        F.expr("end - cuts[i] - 1").alias("n_tokens"), F.lit(True).alias("closed"))
    start = F.expr("coalesce(try_element_at(ends, -1), last, -1L) + 1")
    rest = stitched.filter("is_last").select(
        "file", (F.col("base") + F.size("ends")).alias("document"), start.alias("start"),
        (F.col("stop") - start).alias("n_tokens"), F.lit(False).alias("closed")).filter("n_tokens > 0")
    return closed.unionByName(rest)

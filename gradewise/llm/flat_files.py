"""Byte ranges of flat files, each read by the task that works on it.

Spark's binary source reads a file at a time, which binds a large file to one task and
2 GB.  Here Spark only lists the files, and Python workers open them at the wanted place.
That takes a mounted folder or HDFS with its native library; files in other stores still
come through the binary source, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` that are not empty: ``file, length``.  No content is read."""
    return spark.read.format("binaryFile").load(path).filter("length > 0").select(F.col("path").alias("file"), "length")


def _located(file: str) -> tuple[fs.FileSystem, str]:
    store, _, name = file.partition(":")
    return (fs.LocalFileSystem(), name) if store == "file" else fs.FileSystem.from_uri(quote(file, safe=":/@"))


def _opens(file: str) -> bool:
    try:
        return file.partition(":")[0] in ("file", "hdfs", "viewfs") and bool(_located(file))
    except (OSError, ValueError):
        return False


def with_content(ranges: DataFrame, path: str) -> DataFrame:
    """Add ``content`` to rows that name a range by ``file``, ``start`` and ``size`` in bytes.

    ``path`` is where the files were listed.  A range ends with its file at the latest.
    """
    spark = ranges.sparkSession
    one = list_files(spark, path).first()
    if one and not _opens(one.file):
        whole = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")
        return ranges.join(whole, "file").select(
            *ranges.columns, F.expr("substring(content, cast(start + 1 as int), cast(size as int))").alias("content"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for i, (file, start, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size")))):
                if file != name:
                    if source:
                        source.close()
                    store, place = _located(file)
                    name, source = file, store.open_input_file(place)
                content = pa.array([source.read_at(size, start)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], names=[*batch.schema.names, "content"])
        if source:
            source.close()

    return ranges.mapInArrow(read, StructType([*ranges.schema.fields, StructField("content", BinaryType())]))

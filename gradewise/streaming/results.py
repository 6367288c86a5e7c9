"""Streaming ingest of the result log and a rank table maintained as results arrive.

Both streams hold no state of their own.  Each micro-batch is reduced to the latest row per
``result_id``, cleaned like a table and written to its own folder, which a replay
overwrites, so a restart neither loses nor doubles rows.

* Ingest appends these rows to a change log.  The clean table and the quarantine are the log
  resolved to the greatest ``loaded_at`` per ``result_id``, in whatever order rows arrived.
* The rank table joins the ids of a batch to the rows that they had before.  A newer row adds
  its scores to a counts table and takes back those that it replaces; equal or older rows
  change nothing.  The rank table is derived from the latest counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.operators.ingest import CLEAN_COLUMNS, clean_results, latest_per_key
from gradewise.operators.ranking import rank_from_counts
from gradewise.sources.tables import MARKS, read_papers, read_table, table_path

RANK_MEASURES = MARKS + ["mcq", "total"]


def result_stream(spark: SparkSession, source: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the result log from ``source`` (a folder or glob of Parquet files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def table_source(base_dir: str, name: str = "exam_results") -> str:
    """A glob matching exactly the table's Parquet file or folder, usable as a stream source."""
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _start(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], out: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --------------------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, source: str, schema: T.StructType, papers: DataFrame, out: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the upserting ingest stream writing under ``out``; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = clean_results(batch, papers, with_rules=True)
        _overwrite(rows.select(*CLEAN_COLUMNS, "failed_rules"), f"{out}/changes/batch={batch_id}")

    return _start(result_stream(spark, source, schema, max_files_per_trigger), write_batch, out, available_now)


def _current(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(f"{out}/changes"), "result_id", "loaded_at")


def read_clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The clean table: the latest row per ``result_id`` that has arrived."""
    return _current(spark, out).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Current rows that are not valid, with the rules they fail."""
    return _current(spark, out).where(~F.col("valid")).select(*CLEAN_COLUMNS, "failed_rules")


# ---------------------------------------------------------------------- rank table

def _score_changes(changes: DataFrame) -> DataFrame:
    """``exam_code, measure, score, count``: scores of the ``new`` rows less those of the ``old``."""
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
                    F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))
    rows = changes.select(F.explode(sides).alias("side")).select("side.sign", "side.row.*").where("valid")
    scores = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("score")) for m in RANK_MEASURES])
    return (rows.select("exam_code", "sign", F.explode(scores).alias("s"))
            .groupBy("exam_code", "s.measure", "s.score").agg(F.sum("sign").alias("count")))


def start_rank_stream(spark: SparkSession, source: str, schema: T.StructType, papers: DataFrame, out: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream maintaining score counts under ``out``; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        row = F.struct("loaded_at", "valid", "exam_code",
                       *[F.col("q_total" if m == "total" else m).alias(m) for m in RANK_MEASURES])
        new = clean_results(batch, papers).select("result_id", row.alias("new")).persist()
        counts = _latest_counts(spark, out, before=batch_id)
        if counts is None:
            changes = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
        else:
            log = spark.read.parquet(f"{out}/changes").where(F.col("batch") < batch_id)
            old = (log.join(new.select("result_id"), "result_id", "left_semi")
                   .groupBy("result_id").agg(F.max_by("new", F.col("new.loaded_at")).alias("old")))
            changes = new.join(old, "result_id", "left").where("old is null or new.loaded_at > old.loaded_at")
        written = f"{out}/changes/batch={batch_id}"
        _overwrite(changes, written)
        new.unpersist()
        merged = _score_changes(spark.read.parquet(written))
        if counts is not None:
            merged = merged.unionByName(counts).groupBy("exam_code", "measure", "score").agg(
                F.sum("count").alias("count"))
        _overwrite(merged.where(F.col("count") != 0), f"{out}/counts/v={batch_id}")

    return _start(result_stream(spark, source, schema, max_files_per_trigger), write_batch, out, available_now)


def _versions(spark: SparkSession, out: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/counts")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(int(n[2:]) for n in names if n.startswith("v="))


def _latest_counts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    versions = [v for v in _versions(spark, out) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{out}/counts/v={versions[-1]}")


def read_rank_table(spark: SparkSession, out: str) -> DataFrame:
    counts = _latest_counts(spark, out)
    if counts is None:
        schema = ("exam_code string, measure string, score double, count long, cum_count long, n long, "
                  "cum_pct double, rank long, percentile double")
        return spark.createDataFrame([], schema)
    return rank_from_counts(counts, "exam_code")


def log_schema(spark: SparkSession, base_dir: str) -> T.StructType:
    return read_table(spark, base_dir, "exam_results").schema


def papers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_papers(spark, base_dir)

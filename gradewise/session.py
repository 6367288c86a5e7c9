"""Session helpers: the shared work folder and small plan utilities."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder under the cluster's shared checkpoint location.

    Jobs that write tables, checkpoints or stream state put them here.  The location
    is taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder); it
    must be a folder every executor can reach, so no machine-local default is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running "
                "jobs that write tables or stream state"
            )
        # Single-JVM local mode: every task runs in this process, so a private temporary
        # folder is shared by construction.  Clusters must name a shared folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gradewise-work-"))
        base = spark.sparkContext.getCheckpointDir()
    path = base.rstrip("/")
    for part in parts:
        path = f"{path}/{part.strip('/')}"
    return path


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder under ``work_dir(spark, *parts)``, another one for every call.

    Tables that a job writes and returns go here, so a later run of the job, on the same
    or other data, leaves them readable.
    """
    return work_dir(spark, *parts, f"run-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded plan.

    Used between iterations of iterative fits so plans stay short and a lost executor
    recomputes from the checkpoint rather than from the start.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_dir(df.sparkSession, "rdd-checkpoints"))
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it read back.

    Steps that use it several times then run its plan once and read only the columns they
    need, and Spark knows its size in bytes: a join broadcasts it only below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = run_dir(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` to four tasks per core, by ``keys`` if given.

    For small tables that are much work: Spark joins small partitions by their bytes, and one
    task would then do all of it.
    """
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, *keys)


def round_doubles(df: DataFrame, digits: int = 9) -> DataFrame:
    """Round every double column (also inside arrays and map values) to ``digits`` places.

    Sums of doubles depend on the order in which partitions are combined; rounding the
    final result makes reruns and other engines give identical rows.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, T.DoubleType):
            c = F.round(c, digits)
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.DoubleType):
            c = F.transform(c, lambda x: F.round(x, digits))
        elif isinstance(dt, T.MapType) and isinstance(dt.valueType, T.DoubleType):
            c = F.transform_values(c, lambda _k, v: F.round(v, digits))
        cols.append(c.alias(field.name))
    return df.select(*cols)

"""Reading the corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gradewise.session import work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def driver_table(spark: SparkSession, rows: list[tuple], fields: dict[str, pa.DataType]) -> DataFrame:
    """A small table of rows that the driver worked out.

    It is part of the plan.  A list given to ``createDataFrame`` goes through Python workers of
    their own instead, which stay idle in memory beside those of the other steps.
    """
    columns = list(zip(*rows)) or [[]] * len(fields)
    return spark.createDataFrame(pa.table([pa.array(c, kind) for c, kind in zip(columns, fields.values())], list(fields)))


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared work folder; every call gives another one."""
    return work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def keep(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it read back.

    ``options`` go to the Parquet writer.

    This cuts the lineage: a lost executor reruns a task on the written table, not the
    steps before it.  The table stays, as later plans read it.
    """
    path = work_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

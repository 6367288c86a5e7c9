"""Profiling: column profile, delivery report, summary statistics and group counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, row count, null count, distinct count.

    NaN counts as null for double columns and is excluded from the distinct count.
    Every column has an aggregate of its own, which reads that column alone: a task then
    holds the different values of one column, not of all of them.
    """

    def column_profile(position: int, field: T.StructField) -> DataFrame:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        return df.select(c.alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_distinct("value").alias("distinct"),
        ).select(F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
                 F.lit(field.dataType.simpleString()).alias("spark_type"), "rows", "nulls", "distinct")

    return reduce(DataFrame.unionByName, [column_profile(i, field) for i, field in enumerate(df.schema.fields, 1)])


def delivery_report(raw: DataFrame) -> DataFrame:
    """Per source file: delivered lines, exact repeats, superseded corrections, current ids.

    Exact copies collapse first (partial aggregation before the shuffle); the latest
    delivery per ``result_id`` is then a window over the much smaller pair table.
    """
    pairs = raw.groupBy("source_file", "result_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("loaded_at").over(Window.partitionBy("result_id"))
    pairs = pairs.withColumn("_latest", latest)
    return pairs.groupBy("source_file").agg(
        F.sum("n").alias("delivered"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
        F.count_if(F.col("loaded_at") < F.col("_latest")).alias("superseded"),
        F.count_distinct(F.when(F.col("loaded_at") == F.col("_latest"), F.col("result_id"))).alias("current"),
    )


def describe(df: DataFrame, measures: list[str], by: str) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles, max and span per measure.

    Groups are each value of ``by`` plus ``by = null`` for all rows together.  Quartiles
    are exact (linear interpolation at position p*(n-1)).
    """
    long = df.select(by, *measures).unpivot([by], measures, "measure", "value")
    long = long.where(F.col("value").isNotNull())
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = long.groupingSets([[by, "measure"], ["measure"]], by, "measure").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    )
    return out.select(
        by, "measure", "count", "mean", "sd", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        "max", (F.col("max") - F.col("min")).alias("span"),
    )


def class_frequencies(df: DataFrame, label: str = "programme", by: str = "grade") -> DataFrame:
    """Class counts, shares and rank per ``by`` group, plus ``by = null`` for all rows."""
    counts = df.groupingSets([[by, label], [label]], by, label).agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g")
    )
    w = Window.partitionBy("_g", by)
    ranked = counts.withColumn("share", F.col("rows") / F.sum("rows").over(w)).withColumn(
        "rank", F.row_number().over(w.orderBy(F.col("rows").desc(), F.col(label)))
    )
    return ranked.select(by, label, "rows", "share", F.col("rank").cast("int"))


def group_sizes(df: DataFrame, keys: list[str], distinct_of: str) -> DataFrame:
    """Row count and distinct non-null ``distinct_of`` per observed key combination."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(distinct_of).alias("students")
    )

"""Column scalers fitted on one set of rows and applied to any other.

Each ``fit`` is a single aggregate; the fitted parameters are a handful of numbers per
column, kept on the driver and applied as literal column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _save(spark: SparkSession, path: str, kind: str, payload: dict) -> None:
    doc = json.dumps({"kind": kind, **payload})
    spark.createDataFrame([(doc,)], "model string").coalesce(1).write.mode("overwrite").text(path)


def _load(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def _weighted_mean(value: Column, weight: str) -> Column:
    """The mean of the values that are not null."""
    return F.sum(value * F.col(weight)) / F.sum(F.when(value.isNotNull(), F.col(weight)))


@dataclass
class ZScore:
    """Standardise with the mean and *population* sd; a constant column gets scale 1."""

    columns: list[str]
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    def fit(self, df: DataFrame, weight: str | None = None) -> "ZScore":
        """Fit on ``df``; a row counts ``weight`` times if that column is given."""
        if weight:
            means = df.agg(*[_weighted_mean(F.col(c), weight).alias(f"m_{c}") for c in self.columns])
            # The mean of a constant column can be off in its last digit, which is no spread.
            spreads = [F.when(F.min(c) < F.max(c), F.sqrt(_weighted_mean((F.col(c) - F.col(f"m_{c}")) ** 2, weight))).alias(f"s_{c}")
                       for c in self.columns]
            row = df.crossJoin(F.broadcast(means)).agg(*[F.first(f"m_{c}").alias(f"m_{c}") for c in self.columns], *spreads).first()
        else:
            row = df.agg(*[a for c in self.columns for a in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
        for c in self.columns:
            sd = row[f"s_{c}"]
            self.means[c] = float(row[f"m_{c}"]) if row[f"m_{c}"] is not None else 0.0
            self.scales[c] = float(sd) if sd not in (None, 0.0) else 1.0
        return self

    def column(self, c: str) -> Column:
        return (F.col(c) - F.lit(self.means[c])) / F.lit(self.scales[c])

    def transform(self, df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
        names = names or {c: c for c in self.columns}
        keep = [x for x in df.columns if x not in names.values()]
        return df.select(*keep, *[self.column(c).alias(names[c]) for c in self.columns])

    def vector(self) -> Column:
        return F.array(*[self.column(c) for c in self.columns])

    def save(self, spark: SparkSession, path: str) -> None:
        _save(spark, path, "zscore", {"columns": self.columns, "means": self.means, "scales": self.scales})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ZScore":
        d = _load(spark, path)
        return cls(d["columns"], d["means"], d["scales"])


@dataclass
class MinMax:
    """Scale to [0, 1] with fitted minima and maxima; a constant column maps to 0; no clipping."""

    columns: list[str]
    mins: dict[str, float] = field(default_factory=dict)
    maxs: dict[str, float] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "MinMax":
        aggs = []
        for c in self.columns:
            aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
        row = df.agg(*aggs).first()
        for c in self.columns:
            self.mins[c], self.maxs[c] = float(row[f"lo_{c}"]), float(row[f"hi_{c}"])
        return self

    def column(self, c: str) -> Column:
        lo, hi = self.mins[c], self.maxs[c]
        if hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(lo)) / F.lit(hi - lo)


def l2_norm(columns: list[str]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [F.col(c) * F.col(c) for c in columns]))


def l2_normalised(columns: list[str], norm: Column | None = None) -> list[Column]:
    """Each value divided by the row's Euclidean norm; an all-zero row stays zero.

    A stored ``norm`` keeps expressions over many columns short.
    """
    norm = l2_norm(columns) if norm is None else norm
    return [F.when(norm == 0, F.lit(0.0)).otherwise(F.col(c) / norm) for c in columns]


@dataclass
class OneHotDropFirst:
    """Indicator columns for every fitted level except the first (levels sorted ascending)."""

    columns: list[str]
    levels: dict[str, list] = field(default_factory=dict)
    max_levels: int = 1000

    def fit(self, df: DataFrame) -> "OneHotDropFirst":
        for c in self.columns:
            rows = df.select(c).where(F.col(c).isNotNull()).distinct().limit(self.max_levels + 1).collect()
            if len(rows) > self.max_levels:
                raise ValueError(f"{c} has more than {self.max_levels} levels")
            self.levels[c] = sorted(r[0] for r in rows)
        return self

    def names(self) -> list[str]:
        return [f"{c}_{lv}" for c in self.columns for lv in self.levels[c][1:]]

    def indicators(self) -> list[Column]:
        return [
            (F.col(c) == F.lit(lv)).cast("double").alias(f"{c}_{lv}")
            for c in self.columns
            for lv in self.levels[c][1:]
        ]

    def unseen(self) -> Column:
        """True for rows holding a level (or null) the encoder was not fitted on."""
        bad = [~F.coalesce(F.col(c).isin(*self.levels[c]), F.lit(False)) for c in self.columns]
        return reduce(lambda a, b: a | b, bad)

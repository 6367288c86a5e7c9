"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.tables import keep


def group_labels(linked: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Label ``n`` rows by the smallest one that links lead to.

    ``linked`` tells which of the rows ``left`` are linked with which of the rows ``right``.
    """
    label = np.arange(n)
    while True:
        new = label.copy()
        new[left] = np.minimum(new[left], np.where(linked, new[right][None, :], n).min(axis=1, initial=n))
        new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], n).min(axis=0, initial=n))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction of ``edges`` (``a > b``).

    Every node points its larger (``large``) or smaller neighbours, and then itself, at the
    smallest node that it sees.  Minima are written before they are joined back, so both
    sides of the join are plain exchanges and a hub's rows can be split over tasks.
    """
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        around = around.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = keep(around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "lowest")
    moved = around.join(lowest, "u").filter("v > u" if large else "v < u and v > m").select(
        F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        moved = moved.unionByName(lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return keep(moved.filter("a > b").distinct(), "star-edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (long columns ``a``, ``b``).

    A component is named by its smallest node.  Nodes without an edge are not listed; null
    ends and loops are ignored.  No links give an empty table.
    """
    edges = keep(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = _star(_star(edges, True), False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Exact duplicates by progressive refinement, with built-in functions only.

Texts are told apart by the cheapest property first: byte length and a hash of the first
characters.  Only texts that share both with another row are read in full and hashed with
SHA-256; equal hashes are equal texts.

Defined cases: a null text counts as empty, and empty texts are copies of each other.  Of
a group of copies the row with the largest id stays, a null id ranks lowest.  Rows that
repeat both id and text count as copies; ``drop_duplicates`` leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.tables import keep, read_table

PREFIX_CHARS = 200


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def full_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_unique: bool = False) -> DataFrame:
    """Return ``doc_id, text_sha256, shared`` per row; where ``shared`` is false no copy can exist, and the hash is null.

    ``hash_unique`` fills in the hash of those texts too, for callers that store digests.
    """
    text = _text(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.octet_length(text).alias("n_bytes"),
                       F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix_hash"))
    shared = keep(rows.groupBy("n_bytes", "prefix_hash").count().filter("count > 1")
                  .select("n_bytes", "prefix_hash", F.lit(True).alias("shared")), "shared-prefixes")
    digest = F.sha2("text", 256)
    return (rows.join(shared, ["n_bytes", "prefix_hash"], "left")
            .select("doc_id", (digest if hash_unique else F.when(F.col("shared"), digest)).alias("text_sha256"),
                    F.coalesce("shared", F.lit(False)).alias("shared")))


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    hash_unique: bool = False) -> DataFrame:
    """Return per row ``doc_id, keep_id, group_size, kept, text_sha256``."""
    hashes = keep(full_hashes(docs, id_col, text_col, hash_unique), "text-hashes")
    groups = keep(hashes.filter("shared").groupBy("text_sha256")
                  .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                  .filter("group_size > 1"), "duplicate-groups")
    return hashes.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``docs`` with one row of each group of equal texts and all its columns."""
    names = docs.columns
    found = keep(find_duplicates(docs, id_col, text_col).filter("group_size > 1")
                 .groupBy(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__hash"))
                 .agg(F.first("kept").alias("__kept"), F.count("*").alias("__rows")), "duplicate-rows")
    marked = docs.withColumn("__text_hash", F.sha2(_text(text_col), 256))
    same_row = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    # A merge join at every size: what has to go grows with the documents.  Rows that repeat as a whole are few.
    single = marked.join(found.filter("not __kept or __rows > 1").hint("merge"), same_row, "left_anti")
    repeated = (marked.join(keep(found.filter("__kept and __rows > 1"), "repeated-rows"), same_row, "left_semi")
                .dropDuplicates([id_col, "__text_hash"]))
    return single.unionByName(repeated).select(*[F.col(f"`{c}`") for c in names])


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the text's SHA-256."""
    return find_duplicates(read_table(spark, base_dir, "documents"), hash_unique=True)

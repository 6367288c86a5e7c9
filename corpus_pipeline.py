"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each is a function of the session, the documents
that the stage before it kept, and the folder of the tables; ``run`` writes what each
returns as a table in the shared work folder and reads it back for the next one.

Null texts have no language and go in the first stage; all stages take null labels, sources and
ids, and rows that repeat an id with other texts are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.llm import exact_dedup, language_id, sequence_packing, shingle_join, source_mixing
from gradewise.llm.tables import keep, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters goes.

    Without any label, all texts with a letter stay.
    """
    return language_id.drop_undetermined(docs, language_id.fit(docs))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words are in no group."""
    return shingle_join.drop_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is one of the sources."""
    return source_mixing.apply_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, in pieces with their places in training sequences."""
    return sequence_packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("exact dedup", one_of_equal_texts),
    ("near-duplicate removal", one_of_similar_texts),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

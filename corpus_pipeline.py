"""Prepare a training corpus: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which is stored before the next step reads it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.exact_dedup import exact_duplicates
from demandkit.llm.jobs import mix_documents
from demandkit.llm.language_id import UNKNOWN, identify_languages, learn_languages
from demandkit.llm.mixing import word_count
from demandkit.llm.near_dedup import near_duplicates
from demandkit.llm.packing import pack_documents
from demandkit.llm.storage import bounded, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document the language of its text, and drop those in none: null texts and texts without a letter.

    Labels that were missing or wrong are replaced.
    """
    found = identify_languages(docs, learn_languages(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents that the decisions (``doc_id``, ``kept``) keep."""
    dropped = saved(decisions.where("NOT kept").select("doc_id"), "dropped")
    return docs.join(bounded(dropped), "doc_id", "left_anti").select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts, white space aside."""
    return _without(docs, exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its shingles or more."""
    return _without(docs, near_duplicates(docs, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the mix."""
    copies = mix_documents(docs).where("copies > 0").select("doc_id", "copies")
    return (docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every word of the mix in a training sequence."""
    return pack_documents(docs.select("doc_id", word_count(F.col("text")).alias("size")))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``<sf_dir>/documents.parquet`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

"""Exact duplicates by content-defined chunk recipes, in DataFrame operations only.

Each text, stripped of white space, is cut where its own content says so: at
the first sentence end after ``CHUNK_LEAST`` characters. The ordered list of
chunk identifiers is the text's recipe. Only recipes are grouped, so a long
document crosses the network as a few short identifiers however often it is
compared. A second hash of every chunk verifies that no identifier stands for
two different contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import salted_join, saved

CHUNK_LEAST, CHUNK_MOST = 1024, 16384
_CHUNK = rf"(?s).{{{CHUNK_LEAST},{CHUNK_MOST}}}?[.!?:;]|.{{1,{CHUNK_MOST}}}"
#: Space and the characters 0x09 to 0x0D.
WHITE_SPACE = " \t\n\v\f\r"


def normalised(text: Column) -> Column:
    """The text without any white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Needs columns ``doc_id`` (distinct, not null) and ``text``; others are
    ignored. Returns per document: ``doc_id``; ``keep_id``, the document of its
    group with the most code points in the original text, then the smallest
    ``doc_id``; ``group_size``; and ``kept``, true where both ids agree. Null,
    empty and blank texts are equal to each other. An empty table gives an
    empty result.
    """
    chunks = F.regexp_extract_all(normalised(F.col("text")), F.lit(_CHUNK), F.lit(0))
    cut = saved(docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.transform(chunks, lambda c: F.struct(
            F.sha2(c, 256).alias("identifier"), F.xxhash64(c).alias("witness"))).alias("chunks")), "chunks")
    _verify_identifiers(cut)
    recipes = cut.select("doc_id", "length", F.array_join("chunks.identifier", "").alias("recipe"))
    groups = recipes.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("length", (-F.col("doc_id")).alias("first"))).alias("best"))
    groups = saved(groups.where("group_size > 1").select(
        "recipe", "group_size", (-F.col("best.first")).alias("keep_id")), "groups")
    found = (salted_join(recipes, groups, "recipe", "doc_id", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")))
    return found.withColumn("kept", F.col("keep_id") == F.col("doc_id"))


def _verify_identifiers(cut: DataFrame) -> None:
    """Fail the job if one identifier stands for chunks that a second, independent hash tells apart."""
    clash = (cut.select(F.explode("chunks").alias("chunk")).groupBy("chunk.identifier")
             .agg(F.min("chunk.witness").alias("low"), F.max("chunk.witness").alias("high")).where("low <> high"))
    if not clash.isEmpty():
        raise ValueError("two different chunks share an identifier; their documents can't be told apart")

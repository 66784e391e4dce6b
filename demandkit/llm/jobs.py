"""Whole jobs over a folder of tables: each reads ``<root>/<name>.parquet`` and returns one DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import personal_data
from demandkit.llm.archives import archive_round_trip
from demandkit.llm.chat_trees import in_batches, parse_turn, read_rows, unescape, write_chat_trees
from demandkit.llm.clustering import cluster_vectors
from demandkit.llm.embedding_dedup import near_vectors
from demandkit.llm.exact_dedup import exact_duplicates, normalised
from demandkit.llm.language_id import identify_languages, learn_languages
from demandkit.llm.main_text import extract_main_text
from demandkit.llm.mixing import cyclic_weights, mix_sources, source_targets, word_count
from demandkit.llm.near_dedup import near_duplicates
from demandkit.llm.packing import pack_documents
from demandkit.llm.periodic_runs import periodic_runs
from demandkit.llm.storage import new_folder, saved
from demandkit.llm.token_files import read_token_files, write_token_files

#: Weights of the sources in their order, and the size of the mix and the most any source gives, as shares of the words.
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATED = (3.0, 1.0, 2.0), 1.5, 2.0
#: Id that ends every encoded document.
END_ID = 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document and the one document of each that stays."""
    return near_duplicates(_table(spark, root, "documents"), percent=85)


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents (``doc_id``, ``source``, ``text``) to the standard source weights."""
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SHARE, MOST_REPEATED)
    return mix_sources(sizes, targets)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document, with its source's target."""
    return mix_documents(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's words in training sequences of 1,024 to 8,192 words."""
    return pack_documents(_table(spark, root, "documents").select("doc_id", word_count(F.col("text")).alias("size")))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return archive_round_trip(spark, _table(spark, root, "pages")).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", page("refers_to").alias("refers_to"), "url")


def token_ids(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents to token files and check-sum what the files hold.

    ``tokenizer`` is a byte-level BPE tokenizer file; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_token_files(_table(spark, root, "documents"), new_folder(spark, "tokens"), tokenizer, END_ID)
    return read_token_files(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(_table(spark, root, "embeddings"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of fixed patterns, their digest, and all spans."""
    docs = _table(spark, root, "documents")
    order = F.array_position(F.array(*(F.lit(k) for k in personal_data.KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "stop", "kind")
    fixed = ~F.col("by_context")
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    per_doc = personal_data.personal_data(docs).groupBy(F.col("doc_id").alias("of")).agg(
        *(F.count(F.when(fixed & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in personal_data.KINDS),
        listed(F.collect_list(F.when(fixed, span))).alias("base"), listed(F.collect_list(span)).alias("spans"))
    counts: list[Column] = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return docs.select("doc_id").join(per_doc, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", *counts, F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate group of every document, the one that stays, and a digest of the compared text."""
    docs = _table(spark, root, "documents")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; the rest is held out."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document (``doc_id``, ``text``): number, the most repeated one, and digests.

    The most repeated run has the greatest length for its period, then the
    smallest start, then the smallest period; its columns are null without runs.
    """
    oftener = lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = periodic_runs(docs).withColumn("best", F.reduce("runs", F.get("runs", F.lit(0)), oftener))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, the inertia of the clustering and a digest of each centroid."""
    return cluster_vectors(_table(spark, root, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as prefix trees and check-sum what the files hold.

    ``turns_sha256`` covers role and text of each turn, every one followed by a
    line break; ``loss_sha256`` and ``loss_chars`` the learnt texts. Turns that
    conversations share are read and hashed once.
    """
    spark = conversations.sparkSession
    files = write_chat_trees(conversations, new_folder(spark, "chats"))
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(path: str) -> Iterator[tuple]:
        # What is known after each turn on the way down to the newest segment.
        known = [(hashlib.sha256(), 0, hashlib.sha256(), 0)]
        for row in read_rows(path):
            turns, learnt, losses, length = known[row["depth"]]
            if row["conversation"]:
                yield row["conv_id"], row["depth"], turns.hexdigest(), learnt, losses.hexdigest(), length
                continue
            del known[row["depth"] + 1:]
            turns, losses, segment = turns.copy(), losses.copy(), row["text"]
            turns.update("".join(f"{part}\n" for part in parse_turn(segment)).encode("utf-8", "surrogatepass"))
            loss = unescape(segment[row["loss_start"]:row["loss_stop"]])
            losses.update(loss.encode("utf-8", "surrogatepass"))
            known.append((turns, learnt + len(loss), losses, length + len(segment)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from in_batches(digests(path), schema)

    columns = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")
    return files.select("path").repartition(max(1, min(files.count(), 10_000))).mapInArrow(read, columns)

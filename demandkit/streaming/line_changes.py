"""How arriving sale lines change the daily sums, with every line's counting version in Spark's state store.

A line can be sent again, corrected or repeated. One version of it counts: the
latest or the earliest to arrive. When another version takes over, the old
one's units, cents and line are taken back and the new one's are added. The sum
of all changes therefore equals a roll-up of all lines received so far, however
the deliveries are cut into micro-batches.

State is kept for blocks of ``BLOCK`` consecutive Line_IDs, so that a
micro-batch handles many lines at once and no state grows beyond its block.
Spark commits it together with the stream's progress. Changes and rejected
lines are appended to Parquet tables by Spark's file sink, which shows each
micro-batch exactly once, entirely or not at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from demandkit import schemas
from demandkit.operators.lines import check_lines, line_cents
from demandkit.schemas import LINE_COLUMNS
from demandkit.sources.tables import path_exists

BLOCK = 2_000

CHANGES = T.StructType([
    T.StructField("Day", T.IntegerType()),        # days since 1970-01-01
    T.StructField("Product", T.StringType()),
    T.StructField("Late_Line", T.LongType()),     # Line_ID of a line that came too late to count, else -1
    T.StructField("Units", T.LongType()),
    T.StructField("Cents", T.LongType()),
    T.StructField("Lines", T.LongType()),
])
QUARANTINE = T.StructType([*schemas.LINES.fields, T.StructField("Sale_Date", T.DateType()),
                           T.StructField("Reason", T.StringType())])

_KEY, _SUMS = CHANGES.names[:3], CHANGES.names[3:]
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class CountingVersions(StatefulProcessor):
    """Keeps the counting version of each line of a block and emits the changes to the daily sums."""

    def __init__(self, latest: bool):
        self.latest = latest

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("versions", "arrow binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows, ignore_index=True).drop(columns="Block")
        known = arrived[:0]
        if self.known.exists():
            known = pa.ipc.open_stream(self.known.get()[0]).read_pandas()
        counting = pd.concat([known, arrived], ignore_index=True) if len(known) else arrived
        # Copies of a version are equal, so it doesn't matter which one stays.
        counting = counting.sort_values(["Received", "Batch_ID"], kind="stable").drop_duplicates(
            "Line_ID", keep="last" if self.latest else "first")
        table = pa.Table.from_pandas(counting, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        self.known.update((sink.getvalue().to_pybytes(),))

        ids = arrived["Line_ID"]
        added, removed = counting[counting["Line_ID"].isin(ids)], known[known["Line_ID"].isin(ids)].copy()
        removed[_SUMS] = -removed[_SUMS]
        changes = pd.concat([added, removed] if len(removed) else [added])
        changes = changes[changes["Day"] >= 0].groupby(_KEY, as_index=False)[_SUMS].sum()
        yield changes[(changes[_SUMS] != 0).any(axis=1)]

    def close(self) -> None:
        pass


def _contributions(checked: DataFrame, late: Column) -> DataFrame:
    """What each line adds to its day; rejected lines add nothing and have day -1."""
    valid = F.col("Reason").isNull()
    amount = lambda value: F.when(valid, value).otherwise(0).cast("long")
    return checked.select(
        F.floor(F.col("Line_ID") / BLOCK).alias("Block"), "Line_ID", "Batch_ID",
        F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01")), F.col("Received_At")).alias("Received"),
        F.when(valid, F.unix_date("Sale_Date")).otherwise(-1).alias("Day"),
        F.when(valid, F.col("Product")).otherwise("").alias("Product"),
        F.when(valid & late, F.col("Line_ID")).otherwise(-1).alias("Late_Line"),
        amount(F.col("Units_Sold")).alias("Units"),
        amount(F.col("Units_Sold").cast("long") * line_cents(F.col("Unit_Price"))).alias("Cents"),
        amount(F.lit(1)).alias("Lines"))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Lines that failed a rule, as delivered, with the parsed sale day and the reason."""
    return checked.where(F.col("Reason").isNotNull()).select(
        *[F.col(f"Raw_{c}").alias(c) if c in ("Date", "Product") else F.col(c) for c in LINE_COLUMNS],
        "Sale_Date", "Reason")


def consume(spark: SparkSession, source: str, products: DataFrame, state_root: str, checkpoint: str,
            latest: bool = True, late: Column | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process all delivery files under ``source`` (folder or glob) that are not processed yet.

    Changes and rejected lines are added to the tables below ``state_root``;
    progress and state live below ``checkpoint``. Calling it again with the
    same folders, also after a failure, goes on behind the last committed
    micro-batch. ``latest`` tells which version of a line counts; a line for
    which ``late`` is true is set aside instead of being counted.
    """
    reader = spark.readStream.schema(schemas.LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    checked = check_lines(reader.parquet(source), products)
    changes = _contributions(checked, F.lit(False) if late is None else late).groupBy("Block").transformWithStateInPandas(
        CountingVersions(latest), CHANGES, "Append", "none")

    def start(rows: DataFrame, name: str):
        return (rows.writeStream.format("parquet").outputMode("append").option("path", f"{state_root}/{name}")
                .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())

    provider = spark.conf.get(_STATE_STORE)
    # The one state store that takes state of this kind; a running query keeps the setting it was started with.
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        queries = [start(changes, "changes"), start(rejected_lines(checked), "quarantine")]
    finally:
        spark.conf.set(_STATE_STORE, provider)
    for query in queries:
        query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def daily_sums(spark: SparkSession, state_root: str) -> DataFrame:
    """Date, Product, Units_Sold, Cents and Line_Count over all counted lines; days without lines are left out."""
    changes = _stored(spark, f"{state_root}/changes", CHANGES).where("Late_Line = -1")
    return changes.groupBy(F.date_from_unix_date("Day").alias("Date"), "Product").agg(
        F.sum("Units").alias("Units_Sold"), F.sum("Cents").alias("Cents"), F.sum("Lines").alias("Line_Count"),
    ).where("Line_Count > 0")


def late_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """Lines that came too late to count: Line_ID, Sale_Date, Product and Units_Sold."""
    changes = _stored(spark, f"{state_root}/changes", CHANGES).where("Late_Line <> -1")
    return changes.groupBy(F.col("Late_Line").alias("Line_ID"), F.date_from_unix_date("Day").alias("Sale_Date"), "Product").agg(
        F.sum("Units").alias("Units_Sold"), F.sum("Lines").alias("__lines")).where("__lines > 0").drop("__lines")


def quarantined(spark: SparkSession, state_root: str) -> DataFrame:
    """Every rejected row of the deliveries, with the reason."""
    return _stored(spark, f"{state_root}/quarantine", QUARANTINE)

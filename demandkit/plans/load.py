"""Load jobs: raw sale lines to the daily history table.

``load_daily_history`` rebuilds the history from the lines and replaces the
table; ``merge_daily_history`` upserts the lines' daily roll-up into the
existing history. Both quarantine invalid lines with their reason, check the
rows before the commit and replace the target in one atomic commit, so a
reader sees the old or the new history and a failed run changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit import schemas
from demandkit.operators.lines import (
    VALIDATED_COLUMNS,
    check_lines,
    daily_rollup,
    reason_counts,
    valid_current_lines,
)
from demandkit.operators.upsert import merge_into_history, number_history, to_history_rows
from demandkit.schemas import LINE_COLUMNS, MAX_PRODUCT_LENGTH
from demandkit.sources.tables import DemandTables, committed_versions, create_tables, publish_table, replace_table
from demandkit.sources.writers import check_history_rows

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = [*LINE_COLUMNS, "Sale_Date", "Reason"]


def default_location(spark: SparkSession, name: str) -> str:
    """A table folder under the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/demandkit/" + name


def check_history(df: DataFrame) -> None:
    """Refuse history rows with a NULL Date or id, or a product name over the store's limit."""
    check_history_rows(df)


@dataclass
class LoadResult:
    history: DataFrame
    quarantine: DataFrame
    reasons: dict


def _quarantine(lines: DataFrame, products: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Write every line that breaks a rule, with its reason, and count lines per outcome.

    The counts come from the written quarantine (small) and the line count
    (answered from Parquet metadata), so the lines are validated only once.
    """
    rejected = check_lines(lines, products).where(F.col("Reason").isNotNull()).select(
        *[F.col(f"Raw_{c}").alias(c) if c in ("Date", "Product") else F.col(c) for c in LINE_COLUMNS],
        "Sale_Date", "Reason",
    )
    written = replace_table(rejected, target)
    # One row per rule: the report is bounded by the number of rules.
    reasons = {r["Reason"]: r["Rows"] for r in reason_counts(written).collect()}
    reasons[None] = lines.count() - sum(reasons.values())
    log.info("sale lines per validation outcome (None = valid): %s", reasons)
    return written, reasons


def run_validation(spark: SparkSession, lines: DataFrame, products: DataFrame,
                   quarantine_target: str) -> LoadResult:
    """Check every raw line, write the failures to the quarantine and count lines per outcome.

    ``history`` of the result holds the checked lines (one row per raw line,
    with ``Sale_Date``, trimmed ``Product`` and ``Reason``).
    """
    quarantine, reasons = _quarantine(lines, products, quarantine_target)
    checked = check_lines(lines, products).select(*VALIDATED_COLUMNS)
    return LoadResult(checked, quarantine, reasons)


def validate_demand_lines(spark: SparkSession, root: str, quarantine_target: str | None = None) -> DataFrame:
    """Validate the sale lines under ``root``: quarantine failures, log counts per reason, return every line checked."""
    t = DemandTables(spark, root)
    result = run_validation(spark, t.lines(), t.products(),
                            quarantine_target or default_location(spark, "demand_lines_quarantine"))
    return result.history


def new_history_rows(lines: DataFrame, products: DataFrame) -> DataFrame:
    """History rows (without ids) from raw lines: current versions, valid only, rolled up daily."""
    return to_history_rows(daily_rollup(valid_current_lines(lines, products)))


def run_load(spark: SparkSession, lines: DataFrame, products: DataFrame, target: str,
             quarantine_target: str) -> LoadResult:
    quarantine, reasons = _quarantine(lines, products, quarantine_target)
    rows = number_history(new_history_rows(lines, products))
    history = replace_table(rows, target, check=check_history, sort_within_partitions=["Date", "Product"])
    return LoadResult(history, quarantine, reasons)


def run_merge(spark: SparkSession, history: DataFrame, lines: DataFrame, products: DataFrame,
              target: str, quarantine_target: str, valid_lines: DataFrame | None = None) -> LoadResult:
    """Upsert the lines' daily roll-up into ``history`` and write the outcome to ``target``.

    A caller that has stored the valid current versions of ``lines`` passes them as ``valid_lines``.
    """
    # A merge derived from an older version must not undo another writer's rows.
    based_on = max(committed_versions(spark, target), default=0)
    quarantine, reasons = _quarantine(lines, products, quarantine_target)
    # The roll-up feeds three parts of the upsert; checkpointing it to the
    # shared folder computes it once and survives a lost executor.
    if valid_lines is None:
        valid_lines = valid_current_lines(lines, products)
    new_rows = to_history_rows(daily_rollup(valid_lines)).checkpoint(eager=True)
    merged = merge_into_history(history, new_rows)
    written = replace_table(merged, target, check=check_history, sort_within_partitions=["Date", "Product"],
                            based_on=based_on)
    return LoadResult(written, quarantine, reasons)


def load_daily_history(spark: SparkSession, root: str, target: str | None = None,
                       quarantine_target: str | None = None) -> DataFrame:
    """Rebuild the daily history from the sale lines under ``root`` and replace ``target``."""
    t = DemandTables(spark, root)
    result = run_load(
        spark, t.lines(), t.products(),
        target or default_location(spark, "demand_history"),
        quarantine_target or default_location(spark, "demand_lines_quarantine"),
    )
    return result.history


def merge_daily_history(spark: SparkSession, root: str, target: str | None = None,
                        quarantine_target: str | None = None, valid_lines: DataFrame | None = None) -> DataFrame:
    """Upsert the daily roll-up of the sale lines under ``root`` into its history, written to ``target``.

    ``valid_lines`` are the lines' valid current versions, if they are stored already.
    """
    t = DemandTables(spark, root)
    result = run_merge(
        spark, t.history(), t.lines(), t.products(),
        target or default_location(spark, "demand_history_merged"),
        quarantine_target or default_location(spark, "demand_lines_quarantine"),
        valid_lines,
    )
    return result.history


def create_demand_tables(spark: SparkSession, root: str, database: str = "demand") -> DataFrame:
    """Create the typed history and predictions tables in ``database`` and load the stored rows under ``root``.

    Tables of these names are replaced with all their rows. Rows whose product
    name exceeds the limit go to a set-aside table folder instead; every other
    row is loaded unchanged. Returns one row per column of each table with its
    position, type, and the table's row count and the column's null count.
    """
    t = DemandTables(spark, root)
    create_tables(spark, database)
    reports = []
    for name, rows, schema in (("demand_history", t.history(), schemas.HISTORY),
                               ("demand_predictions", t.predictions(), schemas.PREDICTIONS)):
        fits = F.coalesce(F.char_length("Product") <= MAX_PRODUCT_LENGTH, F.lit(True))
        replace_table(rows.where(~fits), default_location(spark, f"{name}_set_aside"))
        location = default_location(spark, f"{database}_{name}")
        replace_table(rows.where(fits), location)
        table = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        publish_table(spark, table, location, schema)
        counts = spark.table(table).agg(
            F.count(F.lit(1)).alias("Row_Count"),
            F.array(*(F.struct(
                F.lit(i).alias("Position"), F.lit(f.name).alias("Column_Name"),
                F.lit(f.dataType.simpleString()).alias("Data_Type"), F.count_if(F.col(f.name).isNull()).alias("Null_Count"))
                for i, f in enumerate(schema.fields, 1))).alias("columns"))
        reports.append(counts.select(F.lit(name).alias("Table_Name"), "Row_Count", F.inline("columns"))
                       .select("Table_Name", "Position", "Column_Name", "Data_Type", "Row_Count", "Null_Count"))
    return reports[0].unionByName(reports[1])


def _daily_history_rows_sql() -> str:
    from demandkit.operators.lines import DAILY_DEMAND_FROM_LINES_SQL

    return f"""
SELECT Date, Product, CAST(Units_Sold AS INTEGER) AS Units_Sold, Unit_Price,
       CAST(month(Date) = 12 AND day(Date) = 25 AS INTEGER) AS Is_Holiday
FROM ({DAILY_DEMAND_FROM_LINES_SQL}) d
"""


LOAD_DAILY_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY Date, Product) AS Record_ID, Date, Product, Units_Sold, Unit_Price, Is_Holiday
FROM ({_daily_history_rows_sql()}) n
"""

MERGE_DAILY_HISTORY_SQL = f"""
WITH n AS ({_daily_history_rows_sql()}),
     r AS (SELECT h.Date, h.Product, min(h.Record_ID) AS old_id FROM demand_history h JOIN n USING (Date, Product)
           GROUP BY 1, 2),
     m AS (SELECT n.*, r.old_id FROM n LEFT JOIN r USING (Date, Product)),
     top AS (SELECT coalesce(max(Record_ID), 0) AS top_id FROM demand_history)
SELECT h.* FROM demand_history h
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.Date = h.Date AND n.Product = h.Product)
UNION ALL
SELECT old_id, Date, Product, Units_Sold, Unit_Price, Is_Holiday FROM m WHERE old_id IS NOT NULL
UNION ALL
SELECT top_id + row_number() OVER (ORDER BY Date, Product), Date, Product, Units_Sold, Unit_Price, Is_Holiday
FROM m, top WHERE old_id IS NULL
"""

"""Typed writers for the history and predictions tables.

Both coerce their input to the declared types (text dates become DATE,
floating prices become DECIMAL(10,2)), number the rows in date-then-product
order when no id is given, check the rows, and replace the table in one
commit (see ``replace_table``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit import schemas
from demandkit.operators.numbering import with_consecutive_ids
from demandkit.operators.predictions import with_execution_date
from demandkit.sources.tables import TableCheckError, replace_table


def _order() -> list:
    return [F.col("Date").asc_nulls_first(), F.col("Product").asc_nulls_first()]


def _typed(df: DataFrame, schema) -> list:
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            continue
        c = F.col(field.name)
        if field.dataType == schemas.HISTORY["Date"].dataType and dict(df.dtypes)[field.name] == "string":
            c = F.to_date(c, "yyyy-MM-dd")
        cols.append(c.cast(field.dataType).alias(field.name))
    return cols


def check_history_rows(df: DataFrame) -> None:
    bad = df.agg(
        F.count_if(F.col("Date").isNull()).alias("null_dates"),
        F.count_if(F.length("Product") > schemas.MAX_PRODUCT_LENGTH).alias("long_products"),
        F.count_if(F.col("Record_ID").isNull()).alias("null_ids"),
    ).first()
    if bad.null_dates or bad.long_products or bad.null_ids:
        raise TableCheckError(
            f"history rows fail the table rules: {bad.null_dates} NULL dates, {bad.long_products} "
            f"products over {schemas.MAX_PRODUCT_LENGTH} characters, {bad.null_ids} NULL ids"
        )


def write_history(df: DataFrame, target: str) -> DataFrame:
    """Replace the history at ``target`` with ``df``; rows without Record_ID are numbered 1..N."""
    typed = df.select(*_typed(df, schemas.HISTORY))
    if "Record_ID" not in typed.columns:
        typed = with_consecutive_ids(typed, _order(), "Record_ID")
    rows = typed.select(*[F.col(c) if c in typed.columns else F.lit(None).cast(schemas.HISTORY[c].dataType).alias(c)
                          for c in schemas.HISTORY_COLUMNS])
    return replace_table(rows, target, check=check_history_rows, sort_within_partitions=["Date", "Product"])


def write_predictions(df: DataFrame, target: str, at: dt.datetime | None = None) -> DataFrame:
    """Replace the predictions at ``target`` with (Date, Product, Predicted_Units) of ``df``.

    Rows are numbered 1..N by Date, then Product (then ``Record_ID`` when the
    input has it), and every row gets the same ``Execution_Date``: ``at``, or
    the current UTC time of this call.
    """
    keep = ["Date", "Product", "Predicted_Units"] + (["Record_ID"] if "Record_ID" in df.columns else [])
    typed = df.select(*[F.col(c) for c in keep]).select(
        *_typed(df.select(*keep), schemas.PREDICTIONS), *([F.col("Record_ID")] if "Record_ID" in keep else [])
    )
    order = _order() + ([F.col("Record_ID").asc()] if "Record_ID" in keep else [])
    numbered = with_consecutive_ids(typed, order, "Prediction_ID")
    rows = with_execution_date(numbered.select("Prediction_ID", "Date", "Product", "Predicted_Units"), at)
    return replace_table(rows, target, sort_within_partitions=["Date", "Product"])

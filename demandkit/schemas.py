"""Declared schemas of the four demand tables.

Readers always apply these schemas instead of inferring them, so a file whose
column types drift fails at read time rather than producing silently different
results downstream.
"""

from pyspark.sql import types as T

HISTORY = T.StructType(
    [
        T.StructField("Record_ID", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Product", T.StringType()),
        T.StructField("Units_Sold", T.IntegerType()),
        T.StructField("Unit_Price", T.DecimalType(10, 2)),
        T.StructField("Is_Holiday", T.IntegerType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("Prediction_ID", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Product", T.StringType()),
        T.StructField("Predicted_Units", T.IntegerType()),
        T.StructField("Execution_Date", T.TimestampNTZType()),
    ]
)

LINES = T.StructType(
    [
        T.StructField("Line_ID", T.LongType()),
        T.StructField("Batch_ID", T.LongType()),
        T.StructField("Received_At", T.TimestampNTZType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Product", T.StringType()),
        T.StructField("Units_Sold", T.IntegerType()),
        T.StructField("Unit_Price", T.DoubleType()),
        T.StructField("Channel", T.StringType()),
        T.StructField("Order_Ref", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("Product", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Launch_Date", T.DateType()),
        T.StructField("Retired_Date", T.DateType()),
        T.StructField("List_Price", T.DecimalType(10, 2)),
    ]
)

# Longest product name the history table accepts (a VARCHAR(50) column).
MAX_PRODUCT_LENGTH = 50

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
PREDICTION_COLUMNS = [f.name for f in PREDICTIONS.fields]
LINE_COLUMNS = [f.name for f in LINES.fields]

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandkit import schemas
from demandkit.sources.tables import TableCheckError, read_history, read_predictions
from demandkit.sources.writers import write_history, write_predictions
from tests.conftest import d


def test_history_writer_types_and_numbers_rows(spark, scratch):
    # Made-up generated rows with text dates and floating prices.
    rows = [("2024-01-02", "B", 5, 10.456, 0), ("2024-01-01", "B", 3, 100.0, 0), ("2024-01-01", "A", 1, 1999.99, 0)]
    df = spark.createDataFrame(rows, "Date string, Product string, Units_Sold int, Unit_Price double, Is_Holiday int")
    written = write_history(df, f"{scratch}/writers/history")
    assert written.schema == schemas.HISTORY
    got = sorted((r.Record_ID, r.Date, r.Product, str(r.Unit_Price)) for r in read_history(
        spark, f"{scratch}/writers/history").collect())
    assert got == [(1, d("2024-01-01"), "A", "1999.99"), (2, d("2024-01-01"), "B", "100.00"),
                   (3, d("2024-01-02"), "B", "10.46")]


def test_history_writer_refuses_missing_dates(spark, scratch):
    df = spark.createDataFrame([(None, "A", 1, 1.0, 0)],
                               "Date string, Product string, Units_Sold int, Unit_Price double, Is_Holiday int")
    with pytest.raises(TableCheckError):
        write_history(df, f"{scratch}/writers/refused")


def test_predictions_writer_stamps_one_time(spark, scratch):
    at = dt.datetime(2025, 1, 2, 3, 10)
    df = spark.createDataFrame([(d("2024-01-02"), "A", 4.0), (d("2024-01-01"), "B", 2.0), (d("2024-01-01"), "A", 1.0)],
                               "Date date, Product string, Predicted_Units double")
    written = write_predictions(df, f"{scratch}/writers/predictions", at=at)
    assert written.schema == schemas.PREDICTIONS
    got = sorted((r.Prediction_ID, r.Date, r.Product, r.Predicted_Units, r.Execution_Date)
                 for r in read_predictions(spark, f"{scratch}/writers/predictions").collect())
    assert got == [(1, d("2024-01-01"), "A", 1, at), (2, d("2024-01-01"), "B", 2, at), (3, d("2024-01-02"), "A", 4, at)]


def test_views(spark, data_dir):
    from demandkit.sources import DemandTables

    DemandTables(spark, f"{data_dir}/sf0.001").register_views()
    n = spark.sql("SELECT count(*) AS n FROM demand_history h JOIN products p USING (Product)").first().n
    assert n > 0


@pytest.mark.parametrize("name", ["demand_spikes", "month_over_month", "history_quality_report",
                                  "demand_volatility", "history_date_gaps", "approx_demand_quantiles"])
def test_history_reports_do_not_depend_on_partitioning(spark, data_dir, name):
    from demandkit.operators import history
    from demandkit.sources import DemandTables

    h = DemandTables(spark, f"{data_dir}/odd").history()
    shuffled = h.repartition(13).orderBy(F.rand(7))
    from tests.oracle import rows_match

    op = getattr(history, name)
    ok, msg = rows_match([tuple(r) for r in op(h).collect()], [tuple(r) for r in op(shuffled).collect()])
    assert ok, msg

import datetime as dt

from pyspark.sql import functions as F

from demandkit.operators import calendars as C
from demandkit.operators.features import feature_table
from tests.oracle import compare, duck
from tests.sample_data import sample_history


def test_grid_and_baseline_match_sql(spark, data_dir):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/sf0.01"
    products = DemandTables(spark, root).products()
    con = duck(root)
    ok, msg = compare(C.calendar_grid(products, "2023-01-01", 731), con, C.CALENDAR_GRID_SQL)
    assert ok, msg
    ok, msg = compare(C.calendar_baseline(products, "2023-01-01", 731), con, C.CALENDAR_BASELINE_SQL)
    assert ok, msg


def _catalogue(spark, n):
    return spark.createDataFrame([(f"P{i}",) for i in range(n)], "Product string")


def test_default_shape(spark):
    grid = C.calendar_grid(_catalogue(spark, 4), dt.date(2024, 1, 1), 730)
    assert grid.count() == 2920
    assert grid.agg(F.max("Date")).first()[0] == dt.date(2025, 12, 30)


def test_baseline_values(spark):
    rows = {r.Date: r.Baseline for r in C.calendar_baseline(_catalogue(spark, 1), "2024-12-20", 10).collect()}
    assert rows[dt.date(2024, 12, 25)] == 20 + 0.05 * 360 + 20  # a Wednesday holiday
    assert rows[dt.date(2024, 12, 21)] == 20 + 0.05 * 356 + 15  # a Saturday


def test_sample_history_is_partition_independent(spark):
    grid = C.calendar_grid(_catalogue(spark, 3), "2024-01-01", 60)
    a = sorted(tuple(r) for r in sample_history(grid).collect())
    b = sorted(tuple(r) for r in sample_history(grid.repartition(7)).collect())
    assert a == b
    assert all(r[2] >= 1 and 100 <= r[3] < 2000 for r in a)


def test_sample_history_feeds_the_feature_table(spark):
    from pyspark.sql import Window

    grid = C.calendar_grid(_catalogue(spark, 4), "2024-01-01", 730)
    h = sample_history(grid).withColumn(
        "Record_ID", F.row_number().over(Window.orderBy("Date", "Product")).cast("long"))
    assert feature_table(h).count() == 2860

import pytest

from demandkit.operators import features as FE
from tests.conftest import d
from tests.oracle import compare, duck

SQL_CASES = {
    "ordered_series": FE.ORDERED_SERIES_SQL,
    "lag_features": FE.LAG_FEATURES_SQL,
    "rolling_mean_feature": FE.ROLLING_MEAN_FEATURE_SQL,
    "complete_feature_rows": FE.COMPLETE_FEATURE_ROWS_SQL,
    "calendar_features": FE.CALENDAR_FEATURES_SQL,
    "product_indicators": FE.PRODUCT_INDICATORS_SQL,
    "feature_table": FE.FEATURE_TABLE_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_dir, scale, name):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    ok, msg = compare(getattr(FE, name)(DemandTables(spark, root).history()), duck(root), SQL_CASES[name])
    assert ok, msg


def test_ramp_features(ramp):
    rows = FE.feature_table(ramp).orderBy("Product", "Date").collect()
    a = [r for r in rows if r.Product == "A"]
    b = [r for r in rows if r.Product == "B"]
    assert len(a) == len(b) == 5
    first = a[0]
    assert first.Date == d("2024-01-16")
    assert (first.Lag_1, first.Lag_7, first.Lag_15, first.Rolling_Mean_15) == (15, 9, 1, 8.0)
    assert first.Day_Of_Week == 1 and first.Is_Weekend == 0 and first.Month == 1
    assert b[0].Rolling_Mean_15 == 108.0
    assert (first.Product_Index, first.Product_Count, b[0].Product_Index) == (0, 2, 1)


def test_null_unit_removes_row_and_next_fifteen(ramp):
    from pyspark.sql import functions as F

    holed = ramp.withColumn(
        "Units_Sold",
        F.when((F.col("Product") == "A") & (F.col("Date") == F.lit("2024-01-03").cast("date")), None)
        .otherwise(F.col("Units_Sold")),
    )
    a_dates = sorted(r.Date for r in FE.complete_feature_rows(holed).where("Product = 'A'").collect())
    assert a_dates == [d("2024-01-19"), d("2024-01-20")]


def test_features_never_look_ahead(ramp):
    from pyspark.sql import functions as F

    changed = ramp.withColumn(
        "Units_Sold",
        F.when((F.col("Product") == "A") & (F.col("Date") == F.lit("2024-01-18").cast("date")), 999)
        .otherwise(F.col("Units_Sold")),
    )
    cols = ["Record_ID", "Lag_1", "Lag_7", "Lag_15", "Rolling_Mean_15"]
    before = {r.Record_ID: tuple(r) for r in FE.complete_feature_rows(ramp).select(*cols).collect()}
    after = {r.Record_ID: tuple(r) for r in FE.complete_feature_rows(changed).select(*cols).collect()}
    cutoff = ramp.where("Product = 'A' AND Date = '2024-01-18'").first().Record_ID
    a_ids = {r.Record_ID for r in ramp.where("Product = 'A' AND Date <= '2024-01-18'").collect()}
    for rid in a_ids:
        if rid in before:
            assert before[rid] == after[rid], rid
    assert cutoff in a_ids


def test_null_product_rows_get_no_features(spark):
    from demandkit import schemas

    rows = [(i + 1, d("2024-01-01"), None, i, None, 0) for i in range(3)]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    got = FE.lag_features(df).collect() + FE.ordered_series(df).collect()
    assert all(v is None for r in got for k, v in r.asDict().items() if k not in ("Record_ID", "Product", "Date"))


def test_features_do_not_depend_on_partitioning(ramp):
    a = sorted(tuple(r) for r in FE.feature_table(ramp).collect())
    b = sorted(tuple(r) for r in FE.feature_table(ramp.repartition(7)).collect())
    assert a == b

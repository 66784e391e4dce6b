import datetime as dt

import pytest

from demandkit.operators import lines as L
from tests.oracle import compare, duck, rows_match

SQL_CASES = {
    "validate_demand_lines": (lambda t: L.validate_demand_lines(t.lines(), t.products()), L.VALIDATE_DEMAND_LINES_SQL),
    "dedupe_demand_lines": (lambda t: L.dedupe_demand_lines(t.lines()), L.DEDUPE_DEMAND_LINES_SQL),
    "daily_demand_from_lines": (lambda t: L.daily_demand_from_lines(t.lines(), t.products()),
                                L.DAILY_DEMAND_FROM_LINES_SQL),
    "late_line_report": (lambda t: L.late_line_report(t.lines()), L.LATE_LINE_REPORT_SQL),
    "unknown_product_rows": (lambda t: L.unknown_product_rows(t.history(), t.predictions(), t.lines(), t.products()),
                             L.UNKNOWN_PRODUCT_ROWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_dir, scale, name):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    build, sql = SQL_CASES[name]
    ok, msg = compare(build(DemandTables(spark, root)), duck(root), sql)
    assert ok, msg


T0 = dt.datetime(2024, 9, 2, 6, 0)


@pytest.fixture
def odd_lines(spark):
    """Made-up raw lines covering each load rule, repeats, a correction and a late arrival."""
    from demandkit import schemas

    later = T0 + dt.timedelta(hours=6)
    rows = [
        (1, 10, T0, "2024-09-01", "Alpha", 2, 1.005, "web", "o1"),
        (1, 11, later, "2024-09-01", "Alpha", 2, 1.005, "web", "o1"),      # redelivery
        (2, 10, T0, " 2024-09-01 ", " Alpha ", 3, 2.0, "store", "o2"),
        (2, 11, later, "2024-09-01", "Alpha", 5, 2.0, "store", "o2"),      # correction wins
        (3, 10, T0, "01/09/2024", "Alpha", 1, 1.0, None, "o3"),           # bad_date
        (4, 10, T0, "2024-02-30", "Alpha", 1, 1.0, None, "o4"),           # impossible date
        (5, 10, T0, "2024-09-01", "   ", 1, 1.0, None, "o5"),              # bad_product
        (6, 10, T0, "2024-09-01", "Beta", 1, 1.0, None, "o6"),             # unknown_product
        (7, 10, T0, "2024-09-01", "Alpha", None, 1.0, None, "o7"),         # bad_units
        (8, 10, T0, "2024-09-01", "Alpha", 1, float("nan"), None, "o8"),   # bad_price
        (9, 10, T0, "2024-09-01", "ALPHA", 1, 1.0, None, "o9"),            # case matters
        (10, 10, T0, "2024-09-01", "Alpha", -1, 0.0, "phone", "o10"),      # a return at zero price is valid
        (11, 10, T0, "2024-09-01 00:00:00", "Alpha", 1, 1.0, None, "o11"),  # trailing time
        (12, 10, T0, "2024-09-01", "Alpha", 1, 1.0, None, "o12"),
        (12, 11, later, "2024-09-01", "Alpha", None, 1.0, None, "o12"),    # invalid correction drops the line
        (13, 12, dt.datetime(2024, 9, 4, 0, 0), "2024-09-01", "Alpha", 4, 1.0, None, "o13"),  # late
    ]
    return spark.createDataFrame(rows, schemas.LINES)


@pytest.fixture
def catalogue(spark):
    from demandkit import schemas

    return spark.createDataFrame([("Alpha", "Home", None, None, None)], schemas.PRODUCTS)


def test_rules_in_order(odd_lines, catalogue):
    got = {(r.Line_ID, r.Batch_ID): r.Reason for r in L.validate_demand_lines(odd_lines, catalogue).collect()}
    assert got[(3, 10)] == "bad_date" and got[(4, 10)] == "bad_date" and got[(11, 10)] == "bad_date"
    assert got[(5, 10)] == "bad_product" and got[(6, 10)] == "unknown_product" and got[(9, 10)] == "unknown_product"
    assert got[(7, 10)] == "bad_units" and got[(8, 10)] == "bad_price"
    assert got[(2, 10)] is None and got[(10, 10)] is None
    trimmed = L.validate_demand_lines(odd_lines, catalogue).where("Line_ID = 2 AND Batch_ID = 10").first()
    assert trimmed.Product == "Alpha" and trimmed.Sale_Date == dt.date(2024, 9, 1)


def test_dedupe_keeps_latest_version(odd_lines):
    got = {r.Line_ID: (r.Batch_ID, r.Units_Sold) for r in L.dedupe_demand_lines(odd_lines).collect()}
    assert got[1] == (11, 2) and got[2] == (11, 5) and got[12] == (11, None)
    assert len(got) == 13


def test_daily_rollup(odd_lines, catalogue):
    rows = L.daily_demand_from_lines(odd_lines, catalogue).collect()
    assert len(rows) == 1
    r = rows[0]
    # Lines 1 (2 x 1.01), 2 (5 x 2.00), 10 (-1 x 0.00) and 13 (4 x 1.00); line 12's current version is invalid.
    assert (r.Units_Sold, str(r.Revenue), str(r.Unit_Price), r.Line_Count) == (10, "16.02", "1.60", 4)


def test_zero_units_give_null_price(spark, catalogue):
    from demandkit import schemas

    rows = [(1, 1, T0, "2024-09-01", "Alpha", 2, 3.0, None, None),
            (2, 1, T0, "2024-09-01", "Alpha", -2, 3.0, None, None)]
    r = L.daily_demand_from_lines(spark.createDataFrame(rows, schemas.LINES), catalogue).first()
    assert (r.Units_Sold, str(r.Revenue), r.Unit_Price) == (0, "0.00", None)


def test_late_report(odd_lines):
    got = {r.Date: r for r in L.late_line_report(odd_lines).collect()}
    r = got[dt.date(2024, 9, 1)]
    assert r.Late_Lines == 1
    assert r.Max_Delay_Hours == pytest.approx(48.0)


def test_unknown_names(spark, odd_lines, catalogue, tiny_history, tiny_predictions):
    got = {(r.Table_Name, r.Product): r.Rows
           for r in L.unknown_product_rows(tiny_history, tiny_predictions, odd_lines, catalogue).collect()}
    assert got[("demand_lines", "Beta")] == 1 and got[("demand_lines", "ALPHA")] == 1
    assert got[("demand_history", "A")] == 3 and ("demand_lines", "") in got


def test_approx_distinct_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F

    from demandkit.functions import parse_iso_date
    from demandkit.sources import DemandTables

    lines = DemandTables(spark, f"{data_dir}/sf0.01").lines()
    approx = {r.Date: r for r in L.approx_daily_distinct_products(lines).collect()}
    exact = (lines.select(parse_iso_date("Date").alias("Date"), F.trim("Product").alias("p"), "Order_Ref")
             .where("Date IS NOT NULL").groupBy("Date")
             .agg(F.count_distinct("p").alias("Products"), F.count_distinct("Order_Ref").alias("Orders")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[r.Date]
        assert abs(a.Products - r.Products) <= 0.05 * r.Products
        assert abs(a.Orders - r.Orders) <= 0.05 * r.Orders


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejections_match_sql(spark, data_dir, scale):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    ok, msg = compare(L.line_rejections_by_delivery(t.lines(), t.products()), duck(root),
                      L.LINE_REJECTIONS_BY_DELIVERY_SQL)
    assert ok, msg


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_channel_mix_matches_sql(spark, data_dir, scale):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    ok, msg = compare(L.channel_mix_by_month(t.lines(), t.products()), duck(root), L.CHANNEL_MIX_BY_MONTH_SQL)
    assert ok, msg


def test_channel_mix_shares(odd_lines, catalogue):
    rows = L.channel_mix_by_month(odd_lines, catalogue).collect()
    assert sum(r.Unit_Share for r in rows if r.Month == "2024-09") == pytest.approx(1.0)
    assert {r.Channel for r in rows} >= {"web", "store", None}


def test_salted_lookup_equals_broadcast_lookup(spark, data_dir):
    from demandkit.sources import DemandTables

    t = DemandTables(spark, f"{data_dir}/odd")
    broadcast = L.check_lines(t.lines(), t.products()).select(*L.VALIDATED_COLUMNS)
    salted = L.check_lines(t.lines(), t.products(), broadcast_limit=0).select(*L.VALIDATED_COLUMNS)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    ok, msg = rows_match([tuple(r) for r in broadcast.collect()], [tuple(r) for r in salted.collect()])
    assert ok, msg


def test_infinite_prices_are_rejected(spark):
    from demandkit import schemas

    rows = [(i, 1, T0, "2024-09-01", "Alpha", 1, price, None, None) for i, price in enumerate([1.0, float("inf"), float("nan"), -float("inf")])]
    products = spark.createDataFrame([("Alpha", None, None, None, None)], schemas.PRODUCTS)
    checked = L.validate_demand_lines(spark.createDataFrame(rows, schemas.LINES), products).collect()
    assert {r.Line_ID: r.Reason for r in checked} == {0: None, 1: "bad_price", 2: "bad_price", 3: "bad_price"}

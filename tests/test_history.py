from decimal import Decimal

import pytest

from demandkit.operators import history as H
from tests.conftest import d
from tests.oracle import compare, duck

SQL_CASES = {
    "record_count": H.RECORD_COUNT_SQL,
    "history_range": H.HISTORY_RANGE_SQL,
    "volume_by_product": H.VOLUME_BY_PRODUCT_SQL,
    "demand_by_product": H.DEMAND_BY_PRODUCT_SQL,
    "demand_by_holiday": H.DEMAND_BY_HOLIDAY_SQL,
    "top_sales_days": H.TOP_SALES_DAYS_SQL,
    "average_price": H.AVERAGE_PRICE_SQL,
    "monthly_demand": H.MONTHLY_DEMAND_SQL,
    "revenue_by_product": H.REVENUE_BY_PRODUCT_SQL,
    "bottom_products": H.BOTTOM_PRODUCTS_SQL,
    "price_volatility": H.PRICE_VOLATILITY_SQL,
    "null_units_count": H.NULL_UNITS_COUNT_SQL,
    "holiday_effect_by_product": H.HOLIDAY_EFFECT_BY_PRODUCT_SQL,
    "demand_spikes": H.DEMAND_SPIKES_SQL,
    "month_over_month": H.MONTH_OVER_MONTH_SQL,
    "demand_volatility": H.DEMAND_VOLATILITY_SQL,
    "history_date_gaps": H.HISTORY_DATE_GAPS_SQL,
    "weekend_effect_by_product": H.WEEKEND_EFFECT_BY_PRODUCT_SQL,
    "holiday_flags": H.HOLIDAY_FLAGS_SQL,
    "history_quality_report": H.HISTORY_QUALITY_REPORT_SQL,
    "scan_history": H.SCAN_HISTORY_SQL,
    "training_extract": H.TRAINING_EXTRACT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_dir, scale, name):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    df = getattr(H, name)(DemandTables(spark, root).history())
    ok, msg = compare(df, duck(root), SQL_CASES[name])
    assert ok, msg


def test_integer_means_truncate(tiny_history):
    got = {r.Product: r.Average_Daily_Demand for r in H.demand_by_product(tiny_history).collect()}
    assert got == {"A": 2, "B": 0, "C": 7}


def test_integer_mean_truncates_toward_zero(spark):
    from demandkit import schemas

    rows = [(1, d("2024-01-01"), "N", -3, None, 0), (2, d("2024-01-02"), "N", -5, None, 0),
            (3, d("2024-01-03"), "N", 0, None, 0)]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    assert H.demand_by_product(df).first().Average_Daily_Demand == -2


def test_holiday_groups_count_null_units_as_rows(tiny_history):
    got = {r.Is_Holiday: (r.Total_Days, r.Avg_Demand) for r in H.demand_by_holiday(tiny_history).collect()}
    assert got == {0: (6, 1), 1: (1, 7)}


def test_exact_decimals(tiny_history):
    prices = {r.Product: r.Average_Price for r in H.average_price(tiny_history).collect()}
    assert prices["A"] == Decimal("10.010000")
    revenue = [(r.Product, r.Total_Revenue) for r in H.revenue_by_product(tiny_history).collect()]
    assert revenue == [("A", Decimal("80.12")), ("C", Decimal("10.50")), ("B", Decimal("0.00"))]


def test_null_units(tiny_history):
    assert H.null_units_count(tiny_history).first().Null_Units_Sold_Count == 1


def test_spike_threshold_uses_integer_mean(tiny_history):
    spikes = H.demand_spikes(tiny_history).collect()
    assert [r.Record_ID for r in spikes] == [3]
    assert spikes[0].Product_Avg == 2


def test_spike_threshold_is_exact(spark):
    from demandkit import schemas

    # Mean 8 gives threshold 12: 12 is not a spike, 13 is (made-up units).
    units = [12, 13] + [8] * 6 + [4, 3]
    assert sum(units) // len(units) == 8
    rows = [(i + 1, d("2024-01-01"), "S", u, None, 0) for i, u in enumerate(units)]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    assert [r.Units_Sold for r in H.demand_spikes(df).collect()] == [13]


def test_month_over_month_skips_missing_months(tiny_history):
    got = {(r.Product, r.Month): (r.Current_Month_Sales, r.Previous_Month_Sales)
           for r in H.month_over_month(tiny_history).collect()}
    assert got[("A", "2024-03")] == (4, 4)
    assert got[("B", "2024-02")] == (None, 0)
    assert got[("A", "2024-01")] == (4, None)


def test_volatility_guards(tiny_history):
    got = {r.Product: r.Demand_Volatility_Index for r in H.demand_volatility(tiny_history).collect()}
    assert got["A"] == pytest.approx(0.433013, abs=1e-6)
    assert got["B"] is None and got["C"] is None


def test_bottom_products_ranks_null_totals_first(spark):
    from demandkit import schemas

    rows = [(1, d("2024-01-01"), "Z", None, None, 0), (2, d("2024-01-01"), "Y", 5, None, 0),
            (3, d("2024-01-01"), None, 1, None, 0), (4, d("2024-01-01"), "X", 1, None, 0)]
    df = spark.createDataFrame(rows, schemas.HISTORY)
    got = [(r.Product, r.Total_Units) for r in H.bottom_products(df, k=3).collect()]
    assert got == [("Z", None), (None, 1), ("X", 1)]


def test_date_gaps(tiny_history):
    gaps = {(r.Product, r.Date) for r in H.history_date_gaps(tiny_history).collect()}
    assert ("A", d("2024-02-01")) in gaps and ("A", d("2024-02-29")) in gaps
    assert all(p == "A" for p, _ in gaps)
    assert len(gaps) == 29  # every day of February 2024; B has no gap and C has one day


def test_quality_report_counts(spark):
    from demandkit import schemas

    # Made-up rows: a repeated key, a wrong holiday flag, an over-long name and NULLs.
    long_name = "L" * 51
    rows = [
        (1, d("2024-12-25"), "A", 1, None, 0),
        (2, d("2024-12-25"), "A", 2, Decimal("1.00"), 1),
        (3, d("2024-12-25"), "A", -1, Decimal("1.00"), 1),
        (4, d("2024-12-26"), None, None, Decimal("1.00"), None),
        (5, d("2024-12-26"), long_name, 3, Decimal("1.00"), 0),
    ]
    r = H.history_quality_report(spark.createDataFrame(rows, schemas.HISTORY)).first()
    assert (r.Total_Rows, r.Null_Units, r.Null_Price, r.Null_Product, r.Null_Holiday) == (5, 1, 1, 1, 1)
    assert (r.Negative_Units, r.Repeated_Keys, r.Extra_Rows, r.Bad_Holiday, r.Long_Products) == (1, 1, 2, 1, 1)


def test_quantiles_within_rank_error(spark, data_dir):
    from pyspark.sql import functions as F

    from demandkit.sources import DemandTables

    h = DemandTables(spark, f"{data_dir}/sf0.01").history()
    got = H.approx_demand_quantiles(h).collect()
    values = {}
    for r in h.where(F.col("Product").isNotNull() & F.col("Units_Sold").isNotNull()).collect():
        values.setdefault(r.Product, []).append(r.Units_Sold)
    assert {r.Product for r in got} == set(values)
    for r in got:
        vs = values[r.Product]
        n = len(vs)
        assert r.Rows == n
        for q, v in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n

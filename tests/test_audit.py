import pytest

from demandkit.operators import audit as A
from tests.conftest import d
from tests.oracle import compare, duck

PRODUCT = "Kestrune Insulated Bottle 750 ml"
SUMMER = ["2024-06", "2024-07", "2024-08"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, scale):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    h, p = t.history(), t.predictions()
    con = duck(root)
    a = A.actual_vs_forecast(h, p)
    cases = [
        (a, A.ACTUAL_VS_FORECAST_SQL),
        (A.available_products(h), A.AVAILABLE_PRODUCTS_SQL),
        (A.available_months(h), A.AVAILABLE_MONTHS_SQL),
        (A.audit_slice(h, p, PRODUCT, SUMMER), A.audit_slice_sql(PRODUCT, SUMMER)),
        (A.audit_segments(A.audit_slice(h, p, PRODUCT, SUMMER)), A.audit_segments_sql(PRODUCT, SUMMER)),
        (A.audit_mae(A.audit_slice(h, p, PRODUCT, SUMMER)), A.audit_mae_sql(PRODUCT, SUMMER)),
        (A.forecast_audit_report(a), A.FORECAST_AUDIT_REPORT_SQL),
        (A.forecast_accuracy_by_product(a), A.FORECAST_ACCURACY_BY_PRODUCT_SQL),
        (A.forecast_accuracy_by_month(a), A.FORECAST_ACCURACY_BY_MONTH_SQL),
    ]
    for df, sql in cases:
        ok, msg = compare(df, con, sql)
        assert ok, msg


def test_left_join_keeps_every_actual(tiny_history, tiny_predictions):
    rows = A.actual_vs_forecast(tiny_history, tiny_predictions).collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.Forecast is None) == 4


def test_segments_and_mae(tiny_history, tiny_predictions):
    s = A.audit_slice(tiny_history, tiny_predictions, "A", ["2024-01"])
    seg = s.transform(A.audit_segments).collect()
    assert [r.Segment for r in seg] == ["Training", "Training", "Validation"]
    assert {r.Cutoff_Date for r in seg} == {d("2024-01-31")}
    m = A.audit_mae(s).first()
    assert (m.Pairs, m.MAE) == (3, 1.0)


def test_one_row_slice_is_validation(tiny_history, tiny_predictions):
    seg = A.audit_segments(A.audit_slice(tiny_history, tiny_predictions, "C", ["2024-12"])).collect()
    assert [(r.Segment, r.Value, r.Cutoff_Date) for r in seg] == [("Validation", None, d("2024-12-25"))]


def test_slice_defaults_to_latest_month_and_empty_list_selects_nothing(tiny_history, tiny_predictions):
    latest = A.audit_slice(tiny_history, tiny_predictions, "C").collect()
    assert [r.Month_Year for r in latest] == ["2024-12"]
    assert A.audit_slice(tiny_history, tiny_predictions, "A", []).count() == 0
    assert A.audit_slice(tiny_history, tiny_predictions, "A").count() == 0
    m = A.audit_mae(A.audit_slice(tiny_history, tiny_predictions, "C")).first()
    assert (m.Pairs, m.MAE) == (0, None)


def test_month_filter_reaches_the_scan(spark, data_dir):
    from demandkit.sources import DemandTables

    t = DemandTables(spark, f"{data_dir}/sf0.001")
    plan = A.audit_slice(t.history(), t.predictions(), PRODUCT, SUMMER)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(Date" in plan and "EqualTo(Product" in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_coverage_matches_sql(spark, data_dir, scale):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    ok, msg = compare(A.forecast_coverage_by_product(t.history(), t.predictions()), duck(root),
                      A.FORECAST_COVERAGE_BY_PRODUCT_SQL)
    assert ok, msg


def test_coverage_counts_days_once(tiny_history, tiny_predictions):
    got = {r.Product: (r.History_Days, r.Forecast_Days) for r in
           A.forecast_coverage_by_product(tiny_history, tiny_predictions).collect()}
    assert got == {"A": (3, 2), "B": (3, 1), "C": (1, 0)}

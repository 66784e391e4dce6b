import pytest

from demandkit.operators import predictions as P
from tests.conftest import d
from tests.oracle import compare, duck

SQL_CASES = {
    "preview_predictions": (lambda p, h: P.preview_predictions(p), P.PREVIEW_PREDICTIONS_SQL),
    "forecast_range": (lambda p, h: P.forecast_range(p), P.FORECAST_RANGE_SQL),
    "prediction_counts": (lambda p, h: P.prediction_counts(p), P.PREDICTION_COUNTS_SQL),
    "predicted_volume": (lambda p, h: P.predicted_volume(p), P.PREDICTED_VOLUME_SQL),
    "product_forecast": (lambda p, h: P.product_forecast(p, "Kestrune Insulated Bottle 750 ml"),
                         P.PRODUCT_FORECAST_SQL),
    "duplicate_predictions": (lambda p, h: P.duplicate_predictions(p), P.DUPLICATE_PREDICTIONS_SQL),
    "invalid_predictions": (lambda p, h: P.invalid_predictions(p), P.INVALID_PREDICTIONS_SQL),
    "last_execution": (lambda p, h: P.last_execution(p), P.LAST_EXECUTION_SQL),
    "daily_forecast_totals": (lambda p, h: P.daily_forecast_totals(p), P.DAILY_FORECAST_TOTALS_SQL),
    "forecast_distribution": (lambda p, h: P.forecast_distribution(p), P.FORECAST_DISTRIBUTION_SQL),
    "horizon_by_product": (lambda p, h: P.horizon_by_product(p), P.HORIZON_BY_PRODUCT_SQL),
    "incomplete_forecast_dates": (lambda p, h: P.incomplete_forecast_dates(p), P.INCOMPLETE_FORECAST_DATES_SQL),
    "forecast_variance": (lambda p, h: P.forecast_variance(h, p), P.FORECAST_VARIANCE_SQL),
    "orphan_predictions": (lambda p, h: P.orphan_predictions(p, h), P.ORPHAN_PREDICTIONS_SQL),
    "clamp_predictions": (lambda p, h: P.clamp_predictions(p), P.CLAMP_PREDICTIONS_SQL),
    "latest_run_predictions": (lambda p, h: P.latest_run_predictions(p), P.LATEST_RUN_PREDICTIONS_SQL),
    "prediction_integrity_report": (lambda p, h: P.prediction_integrity_report(p, h),
                                    P.PREDICTION_INTEGRITY_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_dir, scale, name):
    from demandkit.sources import DemandTables

    root = f"{data_dir}/{scale}"
    t = DemandTables(spark, root)
    build, sql = SQL_CASES[name]
    ok, msg = compare(build(t.predictions(), t.history()), duck(root), sql)
    assert ok, msg


def test_duplicates(tiny_predictions):
    got = [(r.Date, r.Product, r.Occurrences) for r in P.duplicate_predictions(tiny_predictions).collect()]
    assert got == [(d("2024-01-31"), "A", 2)]


def test_invalid_includes_zero(tiny_predictions):
    assert sorted(r.Prediction_ID for r in P.invalid_predictions(tiny_predictions).collect()) == [2, 5]


def test_incomplete_dates_cannot_see_missing_dates(tiny_predictions):
    got = [(r.Date, r.Product_Count) for r in P.incomplete_forecast_dates(tiny_predictions).collect()]
    assert got == [(d("2024-02-02"), 1)]


def test_variance_multiplies_repeated_keys(tiny_history, tiny_predictions):
    got = P.forecast_variance(tiny_history, tiny_predictions).collect()
    assert len(got) == 4
    assert sorted(r.Variance for r in got) == [-1, 0, 1, 1]
    assert [r.Date for r in got] == sorted((r.Date for r in got), reverse=True)


def test_orphans(tiny_history, tiny_predictions):
    assert [r.Prediction_ID for r in P.orphan_predictions(tiny_predictions, tiny_history).collect()] == [5]


def test_clamp_keeps_null(spark):
    from demandkit import schemas

    rows = [(1, d("2024-01-01"), "A", -4, None), (2, d("2024-01-01"), "B", None, None),
            (3, d("2024-01-01"), "C", 6, None)]
    got = {r.Prediction_ID: r.Predicted_Units
           for r in P.clamp_predictions(spark.createDataFrame(rows, schemas.PREDICTIONS)).collect()}
    assert got == {1: 0, 2: None, 3: 6}


def test_integrity_report_finds_injected_defects(tiny_history, tiny_predictions):
    r = P.prediction_integrity_report(tiny_predictions, tiny_history).first()
    assert (r.Total_Rows, r.Duplicate_Keys, r.Invalid_Rows, r.Null_Predictions) == (5, 1, 2, 0)
    assert (r.Orphan_Rows, r.Incomplete_Dates, r.Stale_Rows) == (1, 1, 0)


def test_latest_run_drops_older_runs(spark):
    import datetime as dt

    from demandkit import schemas

    rows = [(1, d("2024-01-01"), "A", 1, dt.datetime(2024, 9, 2, 3, 5)),
            (2, d("2024-01-01"), "A", 2, dt.datetime(2025, 1, 2, 3, 10)),
            (3, d("2024-01-02"), "A", 2, dt.datetime(2025, 1, 2, 5, 0)),
            (4, d("2024-01-03"), "A", 2, None)]
    got = P.latest_run_predictions(spark.createDataFrame(rows, schemas.PREDICTIONS)).collect()
    assert sorted(r.Prediction_ID for r in got) == [2, 3]


def test_execution_date_is_one_stamp(spark):
    import datetime as dt

    df = spark.range(50).repartition(7)
    at = dt.datetime(2025, 1, 2, 3, 10, 5)
    assert {r.Execution_Date for r in P.with_execution_date(df, at).collect()} == {at}
    assert len({r.Execution_Date for r in P.with_execution_date(df).collect()}) == 1


def test_replenishment_targets(spark):
    """Made-up forecasts of one run: past days give the error spread, days ahead the expected units."""
    import datetime as dt

    from demandkit import schemas

    at = dt.datetime(2024, 6, 10, 3)
    p = [(1, d("2024-06-01"), "A", 10, at), (2, d("2024-06-02"), "A", 10, at), (3, d("2024-06-11"), "A", 99, at),
         (4, d("2024-06-11"), "A", 7, at), (5, d("2024-06-12"), "A", -3, at), (6, d("2024-06-13"), "A", 5, at),
         (7, d("2024-06-11"), "B", 4, at), (8, d("2024-06-10"), "C", 4, at), (9, d("2024-06-11"), "A", None, at)]
    h = [(1, d("2024-06-01"), "A", 12, None, 0), (2, d("2024-06-02"), "A", 8, None, 0), (3, d("2024-06-02"), "A", None, None, 0)]
    products = spark.createDataFrame([("A", d("2024-06-12")), ("B", None), ("C", None)], "Product string, Retired_Date date")
    got = {r.Product: r for r in P.replenishment_targets(
        spark.createDataFrame(p, schemas.PREDICTIONS), spark.createDataFrame(h, schemas.HISTORY), products).collect()}
    assert sorted(got) == ["A", "B"]
    spread = 8 ** 0.5  # errors of 2 and -2
    assert tuple(got["A"])[1:4] == (2, 7, 2)
    assert tuple(got["A"])[4:] == pytest.approx((spread, 1.645 * spread * 2 ** 0.5, 7 + 1.645 * spread * 2 ** 0.5))
    assert tuple(got["B"])[1:] == (1, 4, 0, None, None, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replenishment_targets_match_sql(spark, data_dir, scale):
    from demandkit.plans import reports

    root = f"{data_dir}/{scale}"
    ok, msg = compare(reports.replenishment_targets(spark, root), duck(root), P.REPLENISHMENT_TARGETS_SQL)
    assert ok, msg

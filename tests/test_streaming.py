import datetime as dt

import pytest

from demandkit import schemas
from demandkit.streaming import daily_demand, forecast_audit, line_changes
from tests.conftest import d

T0 = dt.datetime(2024, 9, 1, 12, 0)


def h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up deliveries in arrival order; each inner list arrives as one wave.
WAVES = [
    [
        (1, 1, h(0), "2024-09-01", "Alpha", 2, 1.5, "web", "o1"),
        (2, 1, h(0), "2024-09-01", "Alpha", 3, 1.5, "web", "o2"),
        (3, 1, h(0), "2024-09-01", "Beta", 1, 4.0, "store", "o3"),
        (3, 1, h(0), "2024-09-01", "Beta", 1, 4.0, "store", "o3"),        # repeated inside one delivery
        (4, 1, h(0), "2024-08-31", " Alpha ", 5, 1.5, "web", "o4"),
    ],
    [
        (2, 2, h(6), "2024-09-01", "Alpha", 7, 1.5, "web", "o2"),         # correction
        (1, 2, h(6), "2024-09-01", "Alpha", 2, 1.5, "web", "o1"),         # redelivery
        (5, 2, h(6), "2024-09-01", "Gamma", 1, 1.0, None, "o5"),          # unknown product
        (6, 2, h(6), "N/A", "Alpha", 1, 1.0, None, "o6"),                 # bad date
        (7, 3, h(12), "2024-09-02", "Alpha", 1, 2.0, None, "o7"),
    ],
    [
        (8, 4, h(60), "2024-09-01", "Alpha", 9, 1.5, None, "o8"),         # first arrival, late
        (4, 4, h(60), "2024-08-31", "Alpha", None, 1.5, None, "o4"),      # invalid correction
        (9, 4, h(60), "2024-09-03", "Beta", 2, 4.0, None, "o9"),
    ],
]


@pytest.fixture
def catalogue(spark):
    return spark.createDataFrame([("Alpha", None, None, None, None), ("Beta", None, None, None, None)],
                                 schemas.PRODUCTS)


def _all_lines(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], schemas.LINES)


def test_daily_stream_counts_first_arrivals_once(spark, scratch, catalogue):
    root = f"{scratch}/stream-daily"
    results = []
    for wave in WAVES:
        spark.createDataFrame(wave, schemas.LINES).write.mode("append").parquet(f"{root}/landing")
        out = daily_demand.run(spark, f"{root}/landing", catalogue, f"{root}/state", f"{root}/checkpoint")
        results.append(sorted(tuple(r) for r in out.collect()))
    # A restart with nothing new changes nothing.
    again = daily_demand.run(spark, f"{root}/landing", catalogue, f"{root}/state", f"{root}/checkpoint")
    final = sorted(tuple(r) for r in again.collect())
    assert final == results[-1]
    # First arrivals only: line 2 counts 3 (not the correction 7), line 4 counts 5, line 8 is late.
    assert final == [
        (d("2024-08-31"), "Alpha", 5, 1),
        (d("2024-09-01"), "Alpha", 5, 2),
        (d("2024-09-01"), "Beta", 1, 1),
        (d("2024-09-02"), "Alpha", 1, 1),
        (d("2024-09-03"), "Beta", 2, 1),
    ]
    assert [r.Line_ID for r in line_changes.late_lines(spark, f"{root}/state").collect()] == [8]


def test_daily_stream_equals_one_pass_over_all_lines(spark, scratch, catalogue):
    root = f"{scratch}/stream-daily-once"
    _all_lines(spark).write.parquet(f"{root}/landing")
    once = daily_demand.run(spark, f"{root}/landing", catalogue, f"{root}/state", f"{root}/checkpoint")
    assert len(once.collect()) == 5


def test_forecast_audit_follows_corrections_and_restarts(spark, scratch, catalogue):
    at = dt.datetime(2024, 8, 1)
    forecasts = spark.createDataFrame([
        (1, d("2024-09-01"), "Alpha", 10, at),
        (2, d("2024-09-01"), "Alpha", 20, at),    # repeated forecast, counts twice
        (3, d("2024-09-01"), "Beta", None, at),   # no forecast value
        (4, d("2024-09-02"), "Alpha", 3, at),
        (5, d("2024-09-03"), "Beta", 2, at),
        (6, d("2024-08-31"), "Alpha", 4, at),     # its only line is withdrawn by an invalid correction
        (7, d("2024-09-05"), "Alpha", 1, at),     # no line that day
    ], schemas.PREDICTIONS)
    days = (d("2024-08-01"), d("2024-12-31"))
    root = f"{scratch}/stream-audit"
    seen = []
    for wave in WAVES:
        spark.createDataFrame(wave, schemas.LINES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        out = forecast_audit.run(spark, f"{root}/landing", catalogue, forecasts, f"{root}/state",
                                 f"{root}/checkpoint", *days)
        seen.append(sorted(tuple(r) for r in out.collect()))
    assert seen[0] == [("Alpha", "2024-08", 1, 1.0, 1.0), ("Alpha", "2024-09", 2, 10.0, -10.0)]
    # 2024-09-01 ends at 2 + 7 + 9 = 18 units, 2024-09-02 at 1.
    assert seen[-1] == [("Alpha", "2024-09", 3, 4.0, pytest.approx(4 / 3)), ("Beta", "2024-09", 1, 0.0, 0.0)]
    again = forecast_audit.run(spark, f"{root}/landing", catalogue, forecasts, f"{root}/state",
                               f"{root}/checkpoint", *days)
    assert sorted(tuple(r) for r in again.collect()) == seen[-1]
    once = forecast_audit.run(spark, f"{root}/landing", catalogue, forecasts, f"{root}/state-once",
                              f"{root}/checkpoint-once", *days)
    assert sorted(tuple(r) for r in once.collect()) == seen[-1]
    assert line_changes.quarantined(spark, f"{root}/state").count() == 3

"""Sorted reports come out in their promised order: their sort keys, row by row, equal those of the SQL."""

import pytest

from demandkit.operators import audit, history, predictions
from demandkit.plans import reports
from tests.oracle import duck, rows_match

ORDERED = {
    "monthly_demand": (history.MONTHLY_DEMAND_SQL, ["Month"]),
    "revenue_by_product": (history.REVENUE_BY_PRODUCT_SQL, ["Total_Revenue"]),
    "holiday_effect_by_product": (history.HOLIDAY_EFFECT_BY_PRODUCT_SQL, ["Product", "Is_Holiday"]),
    "demand_spikes": (history.DEMAND_SPIKES_SQL, ["Product", "Units_Sold"]),
    "demand_volatility": (history.DEMAND_VOLATILITY_SQL, ["Demand_Volatility_Index"]),
    "predicted_volume": (predictions.PREDICTED_VOLUME_SQL, ["Total_Predicted_Units"]),
    "product_forecast": (predictions.PRODUCT_FORECAST_SQL, ["Date"]),
    "daily_forecast_totals": (predictions.DAILY_FORECAST_TOTALS_SQL, ["Date"]),
    "incomplete_forecast_dates": (predictions.INCOMPLETE_FORECAST_DATES_SQL, ["Date"]),
    "forecast_variance": (predictions.FORECAST_VARIANCE_SQL, ["Date"]),
    "available_products": (audit.AVAILABLE_PRODUCTS_SQL, ["Product"]),
    "available_months": (audit.AVAILABLE_MONTHS_SQL, ["Month_Year"]),
    "audit_slice": (audit.audit_slice_sql(reports.AUDIT_PRODUCT, reports.AUDIT_MONTHS), ["Date"]),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_order(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    sql, keys = ORDERED[name]
    found = getattr(reports, name)(spark, root).collect()
    stated = duck(root).execute(sql)
    places = [[c[0] for c in stated.description].index(k) for k in keys]
    ok, msg = rows_match([[r[k] for k in keys] for r in found],
                         [[r[i] for i in places] for r in stated.fetchall()], ordered=True)
    assert ok, msg

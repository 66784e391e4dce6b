"""Prices, subtotals, summaries, joint purchases, level shifts and simple forecasts against SQL or plain versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from demandkit import schemas
from demandkit.operators import levels, prices, sales, smoothing
from demandkit.plans import insight, load
from tests.conftest import d
from tests.oracle import compare, duck, rows_match

SQL_CASES = {
    "price_in_effect": prices.PRICE_IN_EFFECT_SQL,
    "demand_cube": sales.DEMAND_CUBE_SQL,
    "history_changes": insight.HISTORY_CHANGES_SQL,
}
LINES = "Line_ID long, Sale_Date date, Product string, Units_Sold int, Unit_Price double, Channel string, Order_Ref string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    ok, msg = compare(getattr(insight, name)(spark, root), duck(root), SQL_CASES[name])
    assert ok, msg


def test_price_in_effect_takes_the_newest_row_of_the_last_day(spark):
    history = spark.createDataFrame([
        (1, d("2024-09-01"), "A", 1, Decimal("2.00"), 0), (3, d("2024-09-03"), "A", 1, Decimal("0.00"), 0),
        (2, d("2024-09-03"), "A", 1, Decimal("9.00"), 0), (4, d("2024-09-04"), "A", 1, None, 0),
        (5, d("2024-09-06"), "A", 1, Decimal("5.00"), 0), (6, d("2024-09-01"), None, 1, Decimal("7.00"), 0)], schemas.HISTORY)
    days = ["2024-08-31", "2024-09-01", "2024-09-02", "2024-09-05", "2024-09-05"]
    lines = spark.createDataFrame([(i, d(day), "A", 1, 1.5, None, None) for i, day in enumerate(days)]
                                  + [(9, d("2024-09-05"), "B", 1, 1.5, None, None)], LINES)
    found = {r.Line_ID: (r.Stored_Price, r.Price_Date) for r in prices.price_in_effect(lines, history).collect()}
    first, third = (Decimal("2.00"), d("2024-09-01")), (Decimal("0.00"), d("2024-09-03"))
    assert found == {0: (None, None), 1: first, 2: first, 3: third, 4: third, 9: (None, None)}


def test_price_periods_picks_the_valid_lines_once(spark, scratch, monkeypatch):
    for name, schema in (("demand_history", schemas.HISTORY), ("demand_lines", schemas.LINES), ("products", schemas.PRODUCTS)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/no-sales/{name}.parquet")
    picked, pick = [], load.valid_current_lines
    for module in (insight, load):
        monkeypatch.setattr(module, "valid_current_lines", lambda *tables: picked.append(tables) or pick(*tables))
    assert insight.price_periods(spark, f"{scratch}/no-sales").isEmpty()
    assert len(picked) == 1


def test_price_periods(spark):
    """A made-up year of drifting prices: the opening price is the measure, not the day before."""
    rng = random.Random(1)
    rows, lines, ids = [], [], itertools.count(1)
    for product in "AB":
        price = 1000
        for day in sorted(rng.sample(range(366), 300)):
            price = max(1, price + rng.choice([-30, -10, 0, 0, 10, 30]))
            for cents in [price] if rng.random() < 0.9 else [price + 400, price]:
                rows.append((next(ids), d("2024-01-01") + dt.timedelta(days=day), product, rng.choice([None, 3, 5]),
                             Decimal(cents) / 100, 0))
    rows += [(next(ids), d("2024-03-03"), "A", 5, Decimal("0.00"), 0), (next(ids), d("2024-03-04"), None, 5, Decimal("1.00"), 0)]
    for line in range(3000):
        lines.append((line, d("2024-01-01") + dt.timedelta(days=rng.randrange(380)), rng.choice("ABC"), 1,
                      rng.randint(800, 1300) / 100, None, None))
    wanted = []
    for product in "AB":
        days = {r[1]: r for r in rows if r[2] == product and r[4] > 0}  # later rows have larger ids
        periods: list[list] = []
        for day in sorted(days):
            cents = int(days[day][4] * 100)
            if not periods or abs(cents - periods[-1][0]) * 100 > 5 * periods[-1][0]:
                periods.append([cents])
            periods[-1].append(days[day])
        for cents, *kept in periods:
            units = [r[3] for r in kept if r[3] is not None]
            held = [round(line[4] * 100) for line in lines if line[2] == product and kept[0][1] <= line[1] <= kept[-1][1]]
            wanted.append((product, kept[0][1], kept[-1][1], Decimal(cents) / 100, len(kept), sum(units) if units else None,
                           len(held), sum(abs(c - cents) * 100 > 5 * cents for c in held)))
    assert len(wanted) > 20
    found = prices.price_periods(spark.createDataFrame(lines, LINES), spark.createDataFrame(rows, schemas.HISTORY))
    ok, msg = rows_match(found.collect(), wanted)
    assert ok, msg


def test_cube_tells_missing_values_from_subtotals(spark):
    lines = spark.createDataFrame([(1, d("2024-09-01"), "A", 2, 1.5, None, None), (2, d("2024-09-01"), "B", -1, 1.0, "web", None)], LINES)
    products = spark.createDataFrame([("A", None, None, None, None), ("B", "Toys", None, None, None)], schemas.PRODUCTS)
    rows = sales.demand_cube(lines, products).collect()
    by_category = {r.Category: (r.Units, r.Revenue) for r in rows if r.Kept == "Category"}
    assert by_category == {None: (2, Decimal("3.00")), "Toys": (-1, Decimal("-1.00"))}
    assert [(r.Lines, r.Units, r.Revenue) for r in rows if r.Kept == ""] == [(2, 1, Decimal("2.00"))]
    assert sales.demand_cube(lines.where("false"), products).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_are_answered_from_stored_summaries(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    periods = defaultdict(list)
    for r in insight._valid_lines(spark, root).collect():
        monday = r.Sale_Date - dt.timedelta(days=r.Sale_Date.weekday())
        for period in (("week", monday), ("month", r.Sale_Date.replace(day=1))):
            periods[period].append((r.Units_Sold * r.Unit_Price, r.Order_Ref))
    found = {(r.Period, r.Start_Date): r for r in insight.demand_sketches(spark, root, f"{scratch}/summaries-{scale}").collect()}
    assert found.keys() == periods.keys()
    for period, lines in periods.items():
        row, values = found[period], np.array([value for value, _ in lines])
        orders, n = len({order for _, order in lines} - {None}), len(lines)
        assert row.Lines == n and abs(row.Orders - orders) <= 0.05 * orders
        for q, value in ((0.5, row.P50), (0.9, row.P90), (0.99, row.P99)):
            assert (values < value).sum() <= (q + 0.01) * n and (values <= value).sum() >= (q - 0.01) * n


def test_bought_together_matches_counting(spark):
    rng, products = random.Random(2), [f"P{i}" for i in range(9)]
    baskets = [set(rng.choices(products, weights=[9, 7, 5, 5, 3, 2, 1, 1, 1], k=rng.randint(1, 6))) for _ in range(300)]
    rows = [(i, p) for i, basket in enumerate(baskets) for p in basket for _ in range(rng.randint(1, 2))]
    lines = [(n, d("2024-09-01"), p, 1, 1.0, None, f"o{i}") for n, (i, p) in enumerate(rows)]
    lines += [(9_000 + i, d("2024-09-01"), "Returned", -1, 1.0, None, f"o{i}") for i in range(50)]
    lines += [(9_100 + i, d("2024-09-01"), "P0", 1, 1.0, None, None) for i in range(50)]
    counts = Counter(s for basket in baskets for k in range(1, 7) for s in itertools.combinations(sorted(basket), k))
    wanted = {s: (n, n / 300 / math.prod(counts[p,] / 300 for p in s)) for s, n in counts.items() if len(s) > 1 and n >= 10}
    df = spark.createDataFrame(lines, LINES)
    found = {tuple(r.Products): (r.Orders, pytest.approx(r.Lift)) for r in sales.bought_together(df).collect()}
    assert len(wanted) > 30 and wanted == found
    assert sales.bought_together(df.where("Order_Ref IS NULL")).count() == sales.bought_together(df.limit(3)).count() == 0


def exact_starts(values):
    """Cheapest cut by trying every start for every beginning, in exact fractions."""
    n = len(values)
    if n < 56:
        return [0]
    noise = Fraction(sum((a - b) ** 2 for a, b in zip(values[7:], values)), 2 * (n - 7))
    penalty = 6 * noise * Fraction(math.log(n))
    sums, squares = ([0, *itertools.accumulate(v ** k for v in values)] for k in (1, 2))
    best = {0: (-penalty, 0, ())}
    for end in range(28, n + 1):
        best[end] = min((best[s][0] + squares[end] - squares[s] - Fraction((sums[end] - sums[s]) ** 2, end - s) + penalty,
                         best[s][1] + 1, (*best[s][2], s)) for s in [0, *range(28, end - 27)])
    return list(best[n][2])


def test_level_shifts_match_exhaustive_search():
    rng = random.Random(3)
    series = [[5] * 100, [1, 2, 3, 4, 5, 6, 7] * 12, [3] * 60 + [9] * 60, [1] * 55, []]
    for _ in range(25):
        values = []
        while len(values) < rng.randint(40, 260):
            level = rng.randint(0, 30)
            values += [max(0, level + rng.randint(-4, 4)) for _ in range(rng.randint(10, 90))]
        series.append(values)
    for values in series:
        assert levels.segment_starts(np.array(values, dtype=float)) == exact_starts(values)


def test_level_shift_rows(spark):
    start = d("2024-01-01")
    rows = [(i + 1, start + dt.timedelta(days=i), "A", 10 + i % 2 + 50 * (i >= 40), None, 0) for i in range(90)]
    rows += [(100 + i, start + dt.timedelta(days=i), None, 500 * (i > 40), None, 0) for i in range(90)]
    row, = levels.demand_level_shifts(spark.createDataFrame(rows, schemas.HISTORY)).collect()
    assert tuple(row) == (41, "A", start + dt.timedelta(days=40), 10.5, 60.5)


def test_smoothing_rules():
    assert smoothing.smooth([10.0, 20.0, 0.0], [0, 1, 2]) == ("seasonal", pytest.approx([9.9, 10.9, 8.8, 9.9, 9.9, 9.9, 9.9]))
    # Sales of 4 and 14 at positions 3 and 8: size 4 + 1, gap 3 + 0.2.
    assert smoothing.smooth([0, 0, 4, 0, 0, 0, 0, 14, 0, 0], list(range(7)) * 2) == ("rare", pytest.approx([5 / 3.2] * 7))
    assert smoothing.smooth([0, 0], [0, 1]) == ("rare", [0.0] * 7)


def test_forecast_keys(spark):
    """15 known rows are needed, and a product leaves the plan after its last day."""
    start = d("2024-12-01")
    counts = {"Kept": 15, "Leaves": 20, "New": 14, "Other": 20}
    rows = [(p, start + dt.timedelta(days=i), u) for p, n in counts.items() for i in range(n) for u in [3]] + [("New", start, None)]
    history = spark.createDataFrame([(i, day, p, u, None, 0) for i, (p, day, u) in enumerate(rows)], schemas.HISTORY)
    products = spark.createDataFrame([("Kept", None, None, None, None), ("Leaves", None, None, d("2025-01-01"), None),
                                      ("New", None, None, None, None)], schemas.PRODUCTS)
    found = smoothing.smoothed_forecast(history, products, d("2024-12-31"), 2, 15).collect()
    assert sorted((r.Product, r.Date, r.Forecast) for r in found) == [
        ("Kept", d("2025-01-01"), 3.0), ("Kept", d("2025-01-02"), 3.0), ("Leaves", d("2025-01-01"), 3.0)]


def test_reconciled_forecasts_are_least_squares(spark):
    rng = np.random.default_rng(4)
    members = {None: ["a"], "X": ["b", "c", "d"], "Y": ["e", "f"]}
    nodes = [("total", None, None), *(("category", c, None) for c in members), *(("product", c, p) for c, ps in members.items() for p in ps)]
    leaves = [n for n in nodes if n[0] == "product"]
    adds = np.array([[level == "total" or (level == "category" and c == lc) or p == lp for _, lc, lp in leaves]
                     for level, c, p in nodes], dtype=float)
    day, bases = d("2025-01-01"), rng.normal(50, 30, len(nodes))
    schema = "Date date, Level string, Category string, Product string, Base double"
    found = {tuple(r)[1:4]: r.Forecast for r in smoothing.reconcile(
        spark.createDataFrame([(day, *node, float(b)) for node, b in zip(nodes, bases)], schema)).collect()}
    best = adds @ np.linalg.lstsq(adds, bases, rcond=None)[0]
    assert [found[n] for n in nodes] == pytest.approx(best.tolist())


def test_coherent_forecasts_add_up(spark, data_dir, scratch):
    rows = insight.coherent_forecasts(spark, f"{data_dir}/sf0.001", f"{scratch}/coherent").collect()
    by_level = defaultdict(float)
    for r in rows:
        by_level[r.Date, r.Level] += r.Forecast
    assert len({r.Date for r in rows}) == 14
    for day in {r.Date for r in rows}:
        assert by_level[day, "product"] == pytest.approx(by_level[day, "total"]) == pytest.approx(by_level[day, "category"])

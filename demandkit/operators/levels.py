"""Days on which a product's usual demand moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest segment in rows, and what each further segment costs in units of the noise times ln(rows).
LEAST_SEGMENT, SEGMENT_COST = 28, 6
_SEASON = 7
_SCHEMA = "Record_ID long, Product string, Shift_Date date, Level_Before double, Level_After double"


def segment_starts(values: np.ndarray) -> list[int]:
    """First position of each segment of the cheapest cut; fewer segments, then earlier starts win ties.

    The best cut of every beginning of the series is found in turn. A start is
    given up once another one is cheaper for all longer beginnings, so the work
    stays near-linear where shifts are common.
    """
    count = len(values)
    if count < 2 * LEAST_SEGMENT:
        return [0]
    noise = np.mean((values[_SEASON:] - values[:-_SEASON]) ** 2) / 2
    penalty = SEGMENT_COST * noise * np.log(count)
    # Values around their mean lose no precision in the sums of squares.
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(centred ** power)]) for power in (1, 2))
    slack = 1e-9 * (squares[-1] + penalty + 1e-9)
    cost = np.full(count + 1, np.inf)
    cost[0] = -penalty
    cuts: dict[int, tuple[int, ...]] = {0: ()}
    starts, until = np.array([0]), {}
    for end in range(LEAST_SEGMENT, count + 1):
        if end >= 2 * LEAST_SEGMENT:
            starts = np.append(starts, end - LEAST_SEGMENT)
        starts = np.array([s for s in starts if until.get(s, end) >= end])
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + inside + penalty
        cost[end] = total.min()
        equal = starts[total <= cost[end] + slack].tolist()
        cuts[end] = min(((*cuts[s], s) for s in equal), key=lambda cut: (len(cut), cut))
        # From LEAST_SEGMENT rows on, a new segment starting here beats these starts.
        for s in starts[cost[starts] + inside > cost[end] + slack].tolist():
            until.setdefault(s, end + LEAST_SEGMENT - 1)
    return list(cuts[count])


def demand_level_shifts(history: DataFrame) -> DataFrame:
    """One row per shift: the first row of the new segment, and the mean units before and after.

    A product's series is its rows with known units by Date, then Record_ID. It is cut
    into segments of at least 28 rows so that the squared distances from the
    segments' means are smallest, where each further segment must save more
    than 6 times the weekly noise times ln(rows). Products are independent, and
    a task holds one product's days.
    """
    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["Date", "Record_ID"], ignore_index=True)
        values = series["Units_Sold"].to_numpy(float)
        starts = segment_starts(values)
        levels = [values[a:b].mean() for a, b in zip(starts, [*starts[1:], len(values)])]
        first = series.loc[starts[1:]]
        return pd.DataFrame({"Record_ID": first["Record_ID"], "Product": first["Product"], "Shift_Date": first["Date"],
                             "Level_Before": levels[:-1], "Level_After": levels[1:]})

    known = history.where(F.col("Product").isNotNull() & F.col("Units_Sold").isNotNull())
    return known.select("Record_ID", "Product", "Date", "Units_Sold").groupBy("Product").applyInPandas(shifts, _SCHEMA)

"""Months in which a team's rating moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: What one more level must save in squared rating points.
LEVEL_COST = 10_000.0


def cut_levels(values: np.ndarray, level_cost: float = LEVEL_COST) -> list[int]:
    """Starts of the stretches that give the least total of squared differences from their means and cost per stretch.

    Ties go to fewer stretches, then to later cuts. Solved from the end: the best cuts of a
    rest of the series do not depend on what comes before it.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (centred, centred ** 2))
    cost, count, end = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for at in range(n - 1, -1, -1):
        stops = np.arange(at + 1, n + 1)
        total = sums[stops] - sums[at]
        costs = squares[stops] - squares[at] - total ** 2 / (stops - at) + level_cost + cost[stops]
        tied = stops[costs <= costs.min() + 1e-6]
        tied = tied[count[tied] == count[tied].min()]
        end[at], cost[at], count[at] = tied[-1], costs[tied[-1] - at - 1], count[tied[-1]] + 1
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def rating_shifts(elo_trend: DataFrame) -> DataFrame:
    """Per team and new level: its first month, and the mean ratings of the level before and of its own.

    `elo_trend` has one row per team and month, so a team's series is bounded by the calendar.
    """

    def shifts(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        values = months["avg_elo"].to_numpy(float)
        starts = cut_levels(values)
        means = [part.mean() for part in np.split(values, starts[1:])]
        return pd.DataFrame({"team_name": months["team_name"].iloc[0], "month": months["month"].to_numpy()[starts[1:]],
                             "rating_before": means[:-1], "rating_after": means[1:]})

    return elo_trend.groupBy("team_name").applyInPandas(
        shifts, "team_name string, month date, rating_before double, rating_after double")

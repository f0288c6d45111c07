"""What drives a store's sales: trend, weekday, season, holidays and promotion.

Each store's open days are fitted by least squares on indicators of the weekday,
the month, the kind of holiday and the promotion, around a trend of straight
lines.  All effects are fitted together, so a promotion that always runs on
Mondays, say, is not counted twice.  A store has at most one row per calendar
day, which bounds the rows that a task fits at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillscope.plans.panel import open_days, panel_analysis

# Greatest move of the trend in a day, as a share of the store's mean sales.
TREND_LIMIT = 0.001
# Shortest stretch, in days, over which the trend is one straight line.
TREND_STRETCH = 365

EFFECTS_SCHEMA = (
    "Store bigint, Date date, Sales bigint, trend double, weekly double, yearly double, holiday double,"
    " promo double, residual double"
)


def _indicators(codes: np.ndarray, none: int | None = None) -> np.ndarray:
    """One 0/1 column per distinct code except ``none``."""
    kinds = np.unique(codes)
    return (codes[:, None] == kinds[kinds != none]).astype(float)


def _trend_lines(day: np.ndarray, n_lines: int) -> np.ndarray:
    """Days spent in each of ``n_lines`` stretches of equal length up to each day."""
    length = max(day.max(), 1) / n_lines
    return np.clip(day[:, None] - length * np.arange(n_lines), 0, length)


def split_effects(days: pd.DataFrame) -> pd.DataFrame:
    """The effects in one store's open days; they and the residual add up to Sales."""
    sales = days["Sales"].to_numpy(float)
    date = pd.to_datetime(days["Date"])
    day = (date - date.min()).dt.days.to_numpy(float)
    state = days["StateHoliday"].fillna("0").map({"0": 0, "a": 1, "b": 2, "c": 3}).to_numpy(int)
    school = days["SchoolHoliday"].eq(1).to_numpy(int)
    parts = {
        "weekly": _indicators(date.dt.dayofweek.to_numpy()),
        "yearly": _indicators(date.dt.month.to_numpy()),
        "holiday": _indicators(2 * state + school, none=0),
        "promo": _indicators(days["Promo"].eq(1).to_numpy(int), none=0),
    }
    effects = np.hstack([np.ones((len(days), 1)), *parts.values()])

    lines = _trend_lines(day, max(1, int(day.max() // TREND_STRETCH)))
    slopes = np.linalg.lstsq(np.hstack([lines, effects]), sales, rcond=None)[0][: lines.shape[1]]
    limit = TREND_LIMIT * sales.mean()
    trend = lines @ np.clip(slopes, -limit, limit)
    # Fitted again around the limited trend, the residuals average 0 on every indicator.
    sizes = np.linalg.lstsq(effects, sales - trend, rcond=None)[0]

    out = days[["Store", "Date", "Sales"]].copy()
    out["trend"] = trend + sizes[0]
    first = 1
    for name, columns in parts.items():
        out[name] = columns @ sizes[first : first + columns.shape[1]]
        first += columns.shape[1]
    for name in ("weekly", "yearly"):
        mean = out[name].mean()
        out[name] -= mean
        out["trend"] += mean
    out["residual"] = sales - out[["trend", *parts]].sum(axis=1)
    return out


@panel_analysis(["Sales", "Open", "Promo", "StateHoliday", "SchoolHoliday"])
def sales_components(p: DataFrame) -> DataFrame:
    """Sales of every open store-day, split into effects in currency units."""
    rows = open_days(p).where("Sales IS NOT NULL").select("Store", "Date", "Sales", "Promo", "StateHoliday", "SchoolHoliday")
    return rows.groupBy("Store").applyInPandas(split_effects, EFFECTS_SCHEMA)

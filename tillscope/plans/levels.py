"""Months in which a store's sales moved to another level, without a cause known beforehand."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.segments import best_starts
from tillscope.plans.panel import open_days, panel_analysis

# Penalty of a break in noise variances, times the logarithm of the number of months.
BREAK_PENALTY = 3.0
LEVEL_BREAKS = "Store long, year int, month int, level_before double, level_after double, change_pct double"


def relative_months(panel: DataFrame) -> DataFrame:
    """Mean open-day sales of each store and month against the whole chain's: (Store, year, month, level)."""
    sold = open_days(panel).where(F.col("Sales").isNotNull())
    months = sold.groupBy("Store", "year", "month").agg(F.sum("Sales").alias("total"), F.count("*").alias("n"))
    chain = months.groupBy("year", "month").agg((F.sum("total") / F.sum("n")).alias("chain"))
    return months.join(chain.where("chain != 0"), ["year", "month"]).select(
        "Store", "year", "month", (F.col("total") / F.col("n") / F.col("chain")).alias("level")
    )


def breaks_of_store(months: pd.DataFrame) -> pd.DataFrame:
    """The breaks in the monthly levels of one store."""
    months = months.sort_values(["year", "month"], ignore_index=True)
    values = months["level"].to_numpy()
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
    starts = best_starts(values, BREAK_PENALTY * noise * math.log(len(values)))
    levels = [run.mean() for run in np.split(values, starts)]
    found = months.loc[starts, ["Store", "year", "month"]]
    found["level_before"], found["level_after"] = levels[:-1], levels[1:]
    before = found["level_before"].where(found["level_before"] != 0)
    found["change_pct"] = (found["level_after"] / before - 1) * 100
    return found


@panel_analysis(["Sales", "Open"])
def sales_level_breaks(panel: DataFrame) -> DataFrame:
    """Every lasting change of a store's sales level against the chain, with the levels on both sides.

    A store has a row for each month only, so its series fits one task with ease.
    """
    found = relative_months(panel).groupBy("Store").applyInPandas(breaks_of_store, LEVEL_BREAKS)
    return found.withColumn("change_pct", F.when(~F.isnan("change_pct"), F.col("change_pct")))

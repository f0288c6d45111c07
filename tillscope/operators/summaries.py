"""Grouped summary statistics and calendar roll-ups.

``describe`` gives the eight-number summary (count, mean, sample standard
deviation, min, interpolated quartiles, max) of a numeric column, optionally per
group, in a single aggregation.  Quartiles use Spark's exact ``percentile``,
which interpolates linearly between neighbouring order statistics; it keeps a
value->count map per group, which stays small for whole-number measures such as
sales and customers.  ``exact=False`` switches to ``percentile_approx`` for
continuous measures with very many distinct values per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions import round_half_even

STATS = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
QUARTILES = [0.25, 0.5, 0.75]


def describe(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    places: int | None = None,
    exact: bool = True,
    few_groups: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """STATS of the non-null values of ``value``, one row per group of ``by``.

    Rows with a null group key are left out.  Without groups the result is one
    row, also for empty input (count 0, other statistics null).  With
    ``places`` every statistic except count is rounded half to even.

    With ``few_groups`` equal values of a group are counted first, spread over all
    tasks, so that the one task of a large group gets each distinct value once.
    Where groups are many and small, that extra shuffle does not pay.
    """
    by = list(by)
    v = F.col(value)
    if exact:
        quart = F.percentile(v, QUARTILES)
    else:
        quart = F.percentile_approx(v, QUARTILES, accuracy).cast("array<double>")
    src = df
    for k in by:
        src = src.where(F.col(k).isNotNull())
    if exact and few_groups:
        # Sums of the values and of their squares give the mean and the deviation.
        src = src.groupBy(*by, value).agg(F.count(v).alias("_n"))
        quart = F.percentile(v, QUARTILES, F.col("_n"))
        x, n = v.cast("double"), F.sum("_n")
        total = F.sum(x * F.col("_n"))
        spread = F.greatest(F.sum(x * x * F.col("_n")) - total * total / n, F.lit(0.0))
        count, mean = F.coalesce(n, F.lit(0)), total / F.when(n > 0, n)
        deviation = F.sqrt(spread / F.when(n > 1, n - 1))
    else:
        count, mean, deviation = F.count(v), F.avg(v), F.stddev_samp(v)
    out = src.groupBy(*by).agg(
        count.alias("count"),
        mean.alias("mean"),
        deviation.alias("std"),
        F.min(v).cast("double").alias("min"),
        quart.alias("_q"),
        F.max(v).cast("double").alias("max"),
    )
    stats = {
        "count": F.col("count"),
        "mean": F.col("mean"),
        "std": F.col("std"),
        "min": F.col("min"),
        "p25": F.col("_q")[0],
        "p50": F.col("_q")[1],
        "p75": F.col("_q")[2],
        "max": F.col("max"),
    }
    cols = [F.col(k) for k in by]
    for name in STATS:
        c = stats[name]
        if name != "count":
            c = c.cast("double")
            if places is not None:
                c = round_half_even(c, places)
        cols.append(c.alias(name))
    return out.select(*cols)


def monthly_flag_count(df: DataFrame, flag: str) -> DataFrame:
    """Rows with ``flag == 1`` per (year, month); months without any are absent."""
    return (
        df.where(F.col(flag) == 1)
        .groupBy("year", "month")
        .agg(F.count(flag).alias(f"count_{flag}"))
    )


def monthly_mean(df: DataFrame, value: str) -> DataFrame:
    """Mean of the non-null ``value`` per (year, month) present in ``df``."""
    return df.groupBy("year", "month").agg(F.avg(value).alias(f"avg_{value}"))

"""Competitor impact against similar stores.

The plain before/after study cannot tell the effect of a new competitor from season
and trend.  Here each store whose competitor opened is compared with stores that sold
about as much before and saw no opening in the same months: the difference in
differences is what the competitor took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.event_study import competitor_opening_by_month
from tillscope.operators.matching import nearest_by_value
from tillscope.plans.competition import PERIODS, store_months
from tillscope.workspace import shared_dir

CONTROLS = 5


def event_windows(months: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Mean sales before and from each month of a store on: (Store, number, opened, before, after).

    ``number`` counts calendar months, ``opened`` is that of the store's own competitor.
    Only months with sales in all ``periods`` months on each side are returned.
    """
    number = (F.col("year") * 12 + F.col("month")).alias("number")
    opening = competitor_opening_by_month()
    opened = (F.year(opening) * 12 + F.month(opening)).alias("opened")
    by_month = Window.partitionBy("Store").orderBy("number")
    before, after = by_month.rangeBetween(-periods, -1), by_month.rangeBetween(0, periods - 1)
    windows = months.select("Store", number, opened, "Sales").select(
        "Store",
        "number",
        "opened",
        F.avg("Sales").over(before).alias("before"),
        F.avg("Sales").over(after).alias("after"),
        (F.count("Sales").over(before) + F.count("Sales").over(after)).alias("n_months"),
    )
    return windows.where(F.col("n_months") == 2 * periods).drop("n_months")


def opened_while_reporting(months: DataFrame) -> DataFrame:
    """Stores that reported both before and after their competitor opened: (Store, number) of the opening month."""
    opening = competitor_opening_by_month()
    return (
        months.groupBy("Store", opening.alias("opening"))
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .where((F.col("first_day") < F.col("opening")) & (F.col("last_day") >= F.col("opening")))
        .select("Store", (F.year("opening") * 12 + F.month("opening")).alias("number"))
    )


def impact_against_controls(months: DataFrame, periods: int = PERIODS, controls: int = CONTROLS) -> DataFrame:
    """Change in sales after a competitor opened, less the change of similar stores.

    ``months`` are monthly rows with store attributes.  Before is the ``periods``
    calendar months ahead of the opening month, after that month and those that follow.
    Controls are the ``controls`` stores with the nearest mean sales before, among
    those with sales in all these months and no opening of their own in them.  A store
    that lacks sales in one of the months, or has no candidates, has no controls.
    """
    studied = opened_while_reporting(months)
    windows = event_windows(months, periods)
    own = studied.join(windows, ["Store", "number"]).select("Store", "number", "before", "after")
    untouched = F.coalesce(~(F.col("opened") - F.col("number")).between(-periods, periods - 1), F.lit(True))
    pool = windows.where(untouched).join(own.select("number").distinct(), "number", "left_semi").drop("opened")
    matched = nearest_by_value(own, pool, "number", "Store", "before", controls)
    mean = lambda side: F.aggregate("nearest", F.lit(0.0), lambda t, x: t + x["row"][side]) / F.size("nearest")
    compared = own.join(matched, ["Store", "number"]).select(
        "Store",
        F.size("nearest").alias("n_controls"),
        F.col("before").alias("mean_sales_before"),
        F.col("after").alias("mean_sales_after"),
        mean("before").alias("control_sales_before"),
        mean("after").alias("control_sales_after"),
    )
    change = F.col("mean_sales_after") - F.col("mean_sales_before")
    usual = F.col("control_sales_after") - F.col("control_sales_before")
    compared = compared.withColumn("effect", change - usual)
    compared = compared.withColumn("effect_pct", F.try_divide(100 * F.col("effect"), F.col("mean_sales_before")))
    return studied.select("Store").join(compared, "Store", "left").fillna(0, ["n_controls"])


def competitor_impact_vs_matched_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of a new competitor on each store's sales, with five similar stores as controls."""
    shared_dir(spark)
    return impact_against_controls(store_months(spark, data_dir).checkpoint())

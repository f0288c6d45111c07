"""Forecasts for stores, store types and the whole chain that add up.

Forecasts of totals, made from the totals' own history, are steadier than the sum of many
store forecasts, yet plans need figures that add up.  The reconciled figures do, and of all
that do they change the forecasts least: squared changes, each divided by its forecast, have
the smallest sum.

The minimum has a closed form.  A type's change is shared among its stores in proportion to
their forecasts.  Shared out like that, a type total X costs (X - c)^2 * p, with its own
forecast B and the sum S of its stores: p = 1/S + 1/B and c = 2/p.  The chain's forecast then
moves all types by m/p, where m is the relative change of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.plans.forecast import forecast_next_days, reported_rows

CHAIN = "chain"


def total_history(rows: DataFrame) -> DataFrame:
    """Daily totals of each store type and of the chain, shaped like the rows of single stores.

    ``StoreType`` holds the type or ``CHAIN``, and ``Store`` a number for it.
    """
    either = F.explode(F.array("StoreType", F.lit(CHAIN)))
    days = rows.withColumn("StoreType", either).groupBy("StoreType", "Date").agg(
        F.sum("Sales").alias("Sales"),
        F.max("Open").alias("Open"),
        F.max("DayOfWeek").alias("DayOfWeek"),
        F.max("month").alias("month"),
    )
    return days.select(
        F.xxhash64("StoreType").alias("Store"),
        "*",
        F.lit(0).alias("Promo"),
        F.lit("0").alias("StateHoliday"),
        F.lit(0).alias("SchoolHoliday"),
    )


def reconciled(stores: DataFrame, types: DataFrame, chain: DataFrame) -> DataFrame:
    """Forecasts of all levels with the nearest ones that add up.

    ``stores`` has Date, StoreType, Store and base_forecast, ``types`` the same
    without Store, ``chain`` only Date and base_forecast.  What has a forecast of 0 keeps it.
    """
    sums = stores.groupBy("Date", "StoreType").agg(F.sum("base_forecast").alias("stores_sum"))
    ahead = types.join(sums, ["Date", "StoreType"]).join(chain.withColumnRenamed("base_forecast", "chain"), "Date")
    counts = (F.col("base_forecast") > 0) & (F.col("stores_sum") > 0) & (F.col("chain") > 0)
    # 1/p of a type; its best total without the chain is twice that.
    room = F.when(counts, 1 / (1 / F.col("stores_sum") + 1 / F.col("base_forecast"))).otherwise(0.0)
    ahead = ahead.withColumn("room", room)
    all_room = F.sum("room").over(Window.partitionBy("Date"))
    change = F.try_divide(2 * all_room - F.col("chain"), F.col("chain") + all_room)
    ahead = ahead.withColumn("forecast", F.col("room") * (2 - F.coalesce(change, F.lit(0.0))))

    share = F.try_divide(F.col("forecast"), F.col("stores_sum")).alias("share")
    of_stores = stores.join(ahead.select("Date", "StoreType", share), ["Date", "StoreType"]).select(
        "Date",
        F.lit("store").alias("level"),
        "StoreType",
        "Store",
        "base_forecast",
        (F.col("base_forecast") * F.coalesce("share", F.lit(0.0))).alias("forecast"),
    )
    no_store = F.lit(None).cast("long").alias("Store")
    of_types = ahead.select("Date", F.lit("type").alias("level"), "StoreType", no_store, "base_forecast", "forecast")
    of_chain = ahead.groupBy("Date").agg(F.max("chain").alias("base_forecast"), F.sum("forecast").alias("forecast"))
    no_type = F.lit(None).cast("string").alias("StoreType")
    return of_stores.union(of_types).union(
        of_chain.select("Date", F.lit("chain").alias("level"), no_type, no_store, "base_forecast", "forecast")
    )


def sales_forecast_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of the coming six weeks for every store, store type and the chain, adding up on each level."""
    rows = reported_rows(spark, data_dir)
    types = rows.groupBy("Store").agg(F.max("StoreType").alias("StoreType"))
    stores = forecast_next_days(rows, stored=True).join(types, "Store").select("Date", "StoreType", "Store", F.col("forecast").alias("base_forecast"))
    totals = forecast_next_days(total_history(rows))
    names = stores.select("StoreType").distinct().union(spark.createDataFrame([(CHAIN,)], "StoreType string"))
    totals = totals.join(names.withColumn("Store", F.xxhash64("StoreType")), "Store").select(
        "Date", "StoreType", F.col("forecast").alias("base_forecast")
    )
    stores, totals = stores.checkpoint(), totals.checkpoint()
    chain = totals.where(F.col("StoreType") == CHAIN).drop("StoreType")
    return reconciled(stores, totals.where(F.col("StoreType") != CHAIN), chain)

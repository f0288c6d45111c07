"""Stores whose sales are spread over the year alike, as peers for comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.neighbours import nearest_neighbours
from tillscope.plans.panel import open_days, panel_analysis
from tillscope.workspace import shared_dir

PEERS = 10


def yearly_profiles(panel: DataFrame) -> DataFrame:
    """Mean open-day sales of each store in the twelve months of the year, over their own mean: (id, point).

    Stores without sales in one of the months, or in all of them, have no profile.
    """
    sold = open_days(panel).where(F.col("Sales").isNotNull())
    months = sold.groupBy("Store", "month").agg(F.avg("Sales").alias("mean"))
    means = F.transform(F.array_sort(F.collect_list(F.struct("month", "mean"))), lambda x: x["mean"])
    stores = months.groupBy(F.col("Store").alias("id")).agg(means.alias("means"), F.avg("mean").alias("level"))
    stores = stores.where((F.size("means") == 12) & (F.col("level") > 0))
    return stores.select("id", F.transform("means", lambda x: x / F.col("level")).alias("point"))


@panel_analysis(["Sales", "Open"])
def similar_sales_patterns(panel: DataFrame, peers: int = PEERS) -> DataFrame:
    """The stores with the most similar yearly profile, for every store that has one."""
    shared_dir(panel.sparkSession)
    found = nearest_neighbours(yearly_profiles(panel).checkpoint(), peers)
    return found.select(F.col("id").alias("Store"), "rank", F.col("other").alias("similar_store"), "distance")

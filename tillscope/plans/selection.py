"""Previews, recent averages and single-store series of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import round_half_even
from tillscope.operators.quality import shape
from tillscope.operators.selection import sample_entity, take_per_group
from tillscope.plans.panel import JOINED_COLUMNS, joined_table, open_days, panel_analysis
from tillscope.plans.sql_statements import rounded, with_panel


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the joined table before the derived columns."""
    return shape(joined_table(spark, data_dir))


PANEL_SHAPE_SQL = with_panel("SELECT CAST(count(*) AS BIGINT) AS n_rows, 18 AS n_columns FROM panel")


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` joined rows by (Store, Date)."""
    return joined_table(spark, data_dir).orderBy("Store", "Date").limit(n)


PANEL_PREVIEW_SQL = with_panel(
    "SELECT " + ", ".join(JOINED_COLUMNS) + " FROM panel ORDER BY Store, Date LIMIT 5"
)


def recent_store_averages_frame(p: DataFrame, n: int = 90) -> DataFrame:
    """Per store, mean sales and customers of its ``n`` latest open rows, to 3 places."""
    recent = take_per_group(open_days(p), by=["Store"], order=["Date"], n=n, latest=True)
    return recent.groupBy("Store").agg(
        round_half_even(F.avg("Sales"), 3).alias("AvgSales"),
        round_half_even(F.avg("Customers"), 3).alias("AvgCustomers"),
        F.max("StoreType").alias("StoreType"),
    )


@panel_analysis(["Customers", "Open", "Sales"])
def recent_store_averages(p: DataFrame, n: int = 90) -> DataFrame:
    """Mean sales and customers over each store's latest 90 open days, with its type."""
    return recent_store_averages_frame(p, n=n)


RECENT_STORE_AVERAGES_SQL = with_panel(
    f"""
SELECT Store, {rounded('avg(Sales)', 3)} AS AvgSales, {rounded('avg(Customers)', 3)} AS AvgCustomers,
       max(StoreType) AS StoreType
FROM (SELECT *, row_number() OVER (PARTITION BY Store ORDER BY Date DESC) AS rn FROM open_panel) t
WHERE rn <= 90 GROUP BY Store
"""
)


def sampled_store_series_frame(p: DataFrame, seed: int = 42, n: int = 90) -> DataFrame:
    """The first ``n`` days (Store, Date, Sales) of one store drawn with ``seed``.

    Candidates are stores with an open day.  The draw is a one-row aggregate, so
    broadcasting it into the semi-join is bounded by construction.
    """
    candidates = open_days(p).select("Store").distinct()
    chosen = sample_entity(candidates, "Store", seed)
    rows = p.join(F.broadcast(chosen), "Store", "left_semi").select("Store", "Date", "Sales")
    return rows.orderBy("Date").limit(n)


@panel_analysis(["Open", "Sales"])
def sampled_store_series(p: DataFrame, seed: int = 42, n: int = 90) -> DataFrame:
    """First 90 days of sales of the store drawn with seed 42, in date order."""
    return sampled_store_series_frame(p, seed=seed, n=n)


SAMPLED_STORE_SERIES_SQL = with_panel(
    """
SELECT Store, Date, Sales FROM panel
WHERE Store = (SELECT Store FROM (SELECT DISTINCT Store FROM open_panel) c
               ORDER BY md5('42:' || CAST(Store AS VARCHAR)) LIMIT 1)
ORDER BY Date LIMIT 90
"""
)

"""Before/after study of an event per entity, on a monthly grain.

The study rolls each store's days up to months, numbers the months a store
has (so missing months are skipped, not filled), finds the *turning month* -
the first month with a day on or after the event - and compares the months
just before it with the months from it on.

The day rows are rolled up to months *before* the store attributes are joined
(``roll_up_months`` then ``attach_store``): the largest day count of a month
is the count of its last day and "has a day before the event" is a test of its
first day, so nothing needs the attributes per day.  The join then moves one
row per store and month instead of one per day, which matters when the store
table is too large to broadcast.  Everything after runs on the monthly table,
which holds at most a few dozen rows per store, partitioned by Store, so the
windows and the final per-store aggregation reuse one partitioning and never
see more than one store's months in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import pct_change, round_half_even, year_month

MONTHLY_COLUMNS = [
    "Store",
    "year",
    "month",
    "year_month",
    "month_index",
    "Sales",
    "Customers",
    "days_to_competitor",
    "CompetitionDistance",
]

IMPACT_COLUMNS = [
    "Store",
    "CompetitionDistance",
    "mean_customers_4m_before",
    "mean_customers_4m_after",
    "mean_sales_4m_before",
    "mean_sales_4m_after",
    "abs_mean_difference",
    "impact_pct",
    "impact_customers_pct",
]


def competitor_opening_by_year() -> Column:
    """Opening date used by the original study: 1 January of the opening year."""
    return F.make_date(F.col("CompetitionOpenSinceYear"), F.lit(1), F.lit(1))


def competitor_opening_by_month() -> Column:
    """Opening date on the first day of its month (January when the month is missing)."""
    return F.make_date(
        F.col("CompetitionOpenSinceYear"),
        F.coalesce(F.col("CompetitionOpenSinceMonth"), F.lit(1)),
        F.lit(1),
    )


STORE_EVENT_COLUMNS = ["CompetitionDistance", "CompetitionOpenSinceMonth", "CompetitionOpenSinceYear"]


def _month_aggregates() -> list[Column]:
    return [
        F.avg("Sales").alias("Sales"),
        F.avg("Customers").alias("Customers"),
        F.min("Date").alias("first_day"),
        F.max("Date").alias("last_day"),
    ]


def roll_up_months(days: DataFrame) -> DataFrame:
    """Per (Store, year, month) of day rows: mean Sales and Customers, first and last day."""
    return days.groupBy("Store", F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        *_month_aggregates()
    )


def attach_store(months: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Inner join of monthly rows to the competitor attributes of their store."""
    return months.join(store_rows.select("Store", *STORE_EVENT_COLUMNS), "Store", "inner")


def months_of_panel(panel: DataFrame) -> DataFrame:
    """Monthly rows with store attributes from a panel that already carries them per day."""
    return panel.groupBy("Store", "year", "month").agg(
        *_month_aggregates(),
        F.min("CompetitionDistance").alias("CompetitionDistance"),
        F.max("CompetitionOpenSinceMonth").alias("CompetitionOpenSinceMonth"),
        F.max("CompetitionOpenSinceYear").alias("CompetitionOpenSinceYear"),
    )


def monthly_series(months: DataFrame, event_date: Column | None = None) -> DataFrame:
    """Each store's months with the day count to the event and a month ordinal.

    ``months`` are monthly rows with store attributes (``attach_store`` or
    ``months_of_panel``).  ``days_to_competitor`` is the month's largest day
    count from the event date (``event_date``, by default 1 January of the
    opening year), that of its last day; ``pre_event`` is true when its first
    day is before the event.  Months are numbered per store from 1 in
    (year, month) order.
    """
    if event_date is None:
        event_date = competitor_opening_by_year()
    ordinal = Window.partitionBy("Store").orderBy("year", "month")
    return months.select(
        "Store",
        "year",
        "month",
        year_month("year", "month").alias("year_month"),
        F.row_number().over(ordinal).cast("int").alias("month_index"),
        "Sales",
        "Customers",
        F.datediff(F.col("last_day"), event_date).cast("int").alias("days_to_competitor"),
        "CompetitionDistance",
        F.coalesce(F.col("first_day") < event_date, F.lit(False)).alias("pre_event"),
    )


def mark_windows(monthly: DataFrame, periods: int = 4) -> DataFrame:
    """Add the turning month and the study windows to a monthly series.

    * ``turn_index``: month_index of the first month whose day count is >= 0
    * ``in_cohort``: the store has a month with a day before the event
    * ``rel_month``: month_index - turn_index (null without a turning month)
    * ``phase``: 'before' for rel_month in [-periods, -1], 'after' for
      [0, periods - 1], else null
    """
    store = Window.partitionBy("Store")
    turn = F.min(F.when(F.col("days_to_competitor") >= 0, F.col("month_index"))).over(store)
    marked = monthly.withColumn("turn_index", turn).withColumn(
        "in_cohort", F.max("pre_event").over(store)
    )
    rel = (F.col("month_index") - F.col("turn_index")).cast("int")
    marked = marked.withColumn("rel_month", rel)
    phase = F.when(F.col("rel_month").between(-periods, -1), F.lit("before")).when(
        F.col("rel_month").between(0, periods - 1), F.lit("after")
    )
    return marked.withColumn("phase", phase)


def event_impact(marked: DataFrame) -> DataFrame:
    """Per cohort store with a turning month: before/after means and impact, to 2 places.

    Means are unweighted means of the monthly means on each side, nulls
    skipped; impact percentages are computed from the unrounded means and are
    null when the baseline is 0 or null.
    """
    studied = marked.where(F.col("in_cohort") & F.col("turn_index").isNotNull())
    before = F.col("phase") == "before"
    after = F.col("phase") == "after"
    out = studied.groupBy("Store").agg(
        F.max(F.when(F.col("rel_month") == 0, F.col("CompetitionDistance"))).alias("_dist"),
        F.avg(F.when(before, F.col("Customers"))).alias("_cb"),
        F.avg(F.when(after, F.col("Customers"))).alias("_ca"),
        F.avg(F.when(before, F.col("Sales"))).alias("_sb"),
        F.avg(F.when(after, F.col("Sales"))).alias("_sa"),
    )
    return out.select(
        "Store",
        round_half_even("_dist", 2).alias("CompetitionDistance"),
        round_half_even("_cb", 2).alias("mean_customers_4m_before"),
        round_half_even("_ca", 2).alias("mean_customers_4m_after"),
        round_half_even("_sb", 2).alias("mean_sales_4m_before"),
        round_half_even("_sa", 2).alias("mean_sales_4m_after"),
        round_half_even(F.abs(F.col("_sa") - F.col("_sb")), 2).alias("abs_mean_difference"),
        round_half_even(pct_change("_sb", "_sa"), 2).alias("impact_pct"),
        round_half_even(pct_change("_cb", "_ca"), 2).alias("impact_customers_pct"),
    )

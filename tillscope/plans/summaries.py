"""Summaries of the panel: eight-number summaries, monthly roll-ups and comparisons.

Each public analysis is called as ``fn(spark, data_dir)`` and returns a lazy
DataFrame; ``fn.of_panel(panel)`` runs it on a panel DataFrame instead.
The ``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import pct_change, round_half_even
from tillscope.operators.summaries import describe, monthly_flag_count, monthly_mean
from tillscope.plans.panel import open_days, panel_analysis
from tillscope.plans.sql_statements import rounded, stats_select, with_panel


# ---------------------------------------------------------------- record counts


def records_per_store_frame(p: DataFrame) -> DataFrame:
    """Per store, the number of its panel rows with a recorded Sales value."""
    return p.groupBy("Store").agg(F.count("Sales").alias("num_records"))


@panel_analysis(["Sales"])
def records_per_store(p: DataFrame) -> DataFrame:
    """Days with a recorded sales value per store, open or closed."""
    return records_per_store_frame(p)


RECORDS_PER_STORE_SQL = with_panel(
    "SELECT Store, CAST(count(Sales) AS BIGINT) AS num_records FROM panel GROUP BY Store"
)


@panel_analysis(["Sales"])
def records_per_store_summary(p: DataFrame) -> DataFrame:
    """Distribution of the per-store record counts, unrounded."""
    return describe(records_per_store_frame(p), "num_records")


RECORDS_PER_STORE_SUMMARY_SQL = with_panel(
    f"""
SELECT {stats_select('num_records', None)}
FROM (SELECT Store, count(Sales) AS num_records FROM panel GROUP BY Store) r
"""
)


# ---------------------------------------------------------------- open-day summaries


@panel_analysis(["Open", "Sales"])
def open_sales_summary(p: DataFrame) -> DataFrame:
    """STATS of daily sales on open store-days, to two decimals."""
    return describe(open_days(p), "Sales", places=2)


OPEN_SALES_SUMMARY_SQL = with_panel(f"SELECT {stats_select('Sales', 2)} FROM open_panel")


def _by_store(p: DataFrame, value: str) -> DataFrame:
    stats = describe(open_days(p), value, by=["Store"], places=2, few_groups=False)
    return stats.orderBy(F.desc_nulls_last("mean"), F.asc("Store"))


@panel_analysis(["Open", "Sales"])
def sales_by_store(p: DataFrame) -> DataFrame:
    """STATS of each store's open-day sales, highest rounded mean first."""
    return _by_store(p, "Sales")


@panel_analysis(["Open", "Customers"])
def customers_by_store(p: DataFrame) -> DataFrame:
    """STATS of each store's open-day customers, highest rounded mean first."""
    return _by_store(p, "Customers")


SALES_BY_STORE_SQL = with_panel(
    f"SELECT Store, {stats_select('Sales', 2)} FROM open_panel GROUP BY Store ORDER BY mean DESC NULLS LAST, Store"
)
CUSTOMERS_BY_STORE_SQL = with_panel(
    f"SELECT Store, {stats_select('Customers', 2)} FROM open_panel GROUP BY Store "
    "ORDER BY mean DESC NULLS LAST, Store"
)


@panel_analysis(["Open", "Sales"])
def sales_by_store_type(p: DataFrame) -> DataFrame:
    """STATS of open-day sales per store type, to two decimals."""
    return describe(open_days(p), "Sales", by=["StoreType"], places=2)


@panel_analysis(["Open", "Customers"])
def customers_by_store_type(p: DataFrame) -> DataFrame:
    """STATS of open-day customers per store type, to two decimals."""
    return describe(open_days(p), "Customers", by=["StoreType"], places=2)


@panel_analysis(["Sales"])
def sales_by_assortment(p: DataFrame) -> DataFrame:
    """STATS of daily sales per assortment over all days, to three decimals."""
    return describe(p, "Sales", by=["Assortment"], places=3)


@panel_analysis(["DayOfWeek", "Open", "Sales"])
def sales_by_day_of_week(p: DataFrame) -> DataFrame:
    """STATS of open-day sales per ISO day of the week, to two decimals."""
    return describe(open_days(p), "Sales", by=["DayOfWeek"], places=2)


@panel_analysis(["Open", "Sales", "StateHoliday"])
def sales_by_state_holiday(p: DataFrame) -> DataFrame:
    """STATS of open-day sales per public holiday code, to two decimals."""
    return describe(open_days(p), "Sales", by=["StateHoliday"], places=2)


def _grouped_stats_sql(key: str, value: str, places: int, source: str) -> str:
    return with_panel(
        f"SELECT {key}, {stats_select(value, places)} FROM {source} WHERE {key} IS NOT NULL GROUP BY {key}"
    )


SALES_BY_STORE_TYPE_SQL = _grouped_stats_sql("StoreType", "Sales", 2, "open_panel")
CUSTOMERS_BY_STORE_TYPE_SQL = _grouped_stats_sql("StoreType", "Customers", 2, "open_panel")
SALES_BY_ASSORTMENT_SQL = _grouped_stats_sql("Assortment", "Sales", 3, "panel")
SALES_BY_DAY_OF_WEEK_SQL = _grouped_stats_sql("DayOfWeek", "Sales", 2, "open_panel")
SALES_BY_STATE_HOLIDAY_SQL = _grouped_stats_sql("StateHoliday", "Sales", 2, "open_panel")


# ---------------------------------------------------------------- monthly roll-ups


@panel_analysis(["SchoolHoliday"])
def school_holidays_by_month(p: DataFrame) -> DataFrame:
    """Store-days with school holidays per calendar month (months with none absent)."""
    return monthly_flag_count(p, "SchoolHoliday")


@panel_analysis(["Promo"])
def promos_by_month(p: DataFrame) -> DataFrame:
    """Store-days with the promotion per calendar month (months with none absent)."""
    return monthly_flag_count(p, "Promo")


@panel_analysis(["Customers"])
def avg_customers_by_month(p: DataFrame) -> DataFrame:
    """Mean daily customers per store-day and calendar month, closed days included."""
    return monthly_mean(p, "Customers")


SCHOOL_HOLIDAYS_BY_MONTH_SQL = with_panel(
    "SELECT year, month, CAST(count(*) AS BIGINT) AS count_SchoolHoliday FROM panel "
    "WHERE SchoolHoliday = 1 GROUP BY year, month"
)
PROMOS_BY_MONTH_SQL = with_panel(
    "SELECT year, month, CAST(count(*) AS BIGINT) AS count_Promo FROM panel WHERE Promo = 1 GROUP BY year, month"
)
AVG_CUSTOMERS_BY_MONTH_SQL = with_panel(
    "SELECT year, month, avg(Customers) AS avg_Customers FROM panel GROUP BY year, month"
)


@panel_analysis(["Open", "Sales"])
def monthly_sales_by_store_type(p: DataFrame) -> DataFrame:
    """Open store-days, total and mean sales per store type and calendar month."""
    p = open_days(p).where(F.col("StoreType").isNotNull())
    return p.groupBy("StoreType", "year", "month").agg(
        F.count(F.lit(1)).alias("n_open_days"),
        F.coalesce(F.sum("Sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.avg("Sales").alias("mean_sales"),
    )


MONTHLY_SALES_BY_STORE_TYPE_SQL = with_panel(
    """
SELECT StoreType, year, month, CAST(count(*) AS BIGINT) AS n_open_days,
       CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales, avg(Sales) AS mean_sales
FROM open_panel WHERE StoreType IS NOT NULL GROUP BY StoreType, year, month
"""
)


# ---------------------------------------------------------------- per-store facts


@panel_analysis(["Open", "Sales"])
def distance_vs_sales(p: DataFrame) -> DataFrame:
    """Competitor distance against daily sales for open store-days with all values."""
    return (
        open_days(p)
        .where(
            F.col("CompetitionDistance").isNotNull()
            & F.col("Sales").isNotNull()
            & F.col("StoreType").isNotNull()
        )
        .select("Store", "Date", "CompetitionDistance", "Sales", "StoreType")
    )


DISTANCE_VS_SALES_SQL = with_panel(
    """
SELECT Store, Date, CompetitionDistance, Sales, StoreType FROM open_panel
WHERE CompetitionDistance IS NOT NULL AND Sales IS NOT NULL AND StoreType IS NOT NULL
"""
)


def store_competition_distance_frame(p: DataFrame) -> DataFrame:
    """Per store: mean competitor distance (null if none) and greatest store type."""
    return p.groupBy("Store").agg(
        F.avg("CompetitionDistance").alias("CompetitionDistance"),
        F.max("StoreType").alias("StoreType"),
    )


@panel_analysis([])
def store_competition_distance(p: DataFrame) -> DataFrame:
    """Each store's competitor distance and store type, one row per store."""
    return store_competition_distance_frame(p)


STORE_COMPETITION_DISTANCE_SQL = with_panel(
    "SELECT Store, avg(CompetitionDistance) AS CompetitionDistance, max(StoreType) AS StoreType "
    "FROM panel GROUP BY Store"
)


@panel_analysis(["Open"])
def open_store_ids(p: DataFrame) -> DataFrame:
    """Distinct stores open on at least one day of the panel."""
    return open_days(p).select("Store").distinct()


OPEN_STORE_IDS_SQL = with_panel("SELECT DISTINCT Store FROM open_panel")


@panel_analysis(["Open"])
def store_coverage(p: DataFrame) -> DataFrame:
    """Each store's reporting span, days reported, open days and days missing."""
    out = p.groupBy("Store").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("Open") == 1, 1)).alias("n_open_days"),
    )
    return out.withColumn(
        "n_missing_days",
        (F.datediff("last_date", "first_date") + 1).cast("bigint") - F.col("n_days"),
    )


STORE_COVERAGE_SQL = with_panel(
    """
SELECT Store, min(Date) AS first_date, max(Date) AS last_date, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE Open = 1) AS BIGINT) AS n_open_days,
       CAST(datediff('day', min(Date), max(Date)) + 1 - count(*) AS BIGINT) AS n_missing_days
FROM panel GROUP BY Store
"""
)


# ---------------------------------------------------------------- comparisons


@panel_analysis(["Open", "Promo", "Sales"])
def promo_effect_by_store_type(p: DataFrame) -> DataFrame:
    """Mean open-day sales with and without the promotion per store type, and the uplift."""
    p = open_days(p).where(
        F.col("Promo").isNotNull() & F.col("StoreType").isNotNull()
    )
    out = p.groupBy("StoreType").agg(
        F.count(F.when(F.col("Promo") == 1, 1)).alias("n_promo_days"),
        F.count(F.when(F.col("Promo") == 0, 1)).alias("n_no_promo_days"),
        F.avg(F.when(F.col("Promo") == 1, F.col("Sales"))).alias("_promo"),
        F.avg(F.when(F.col("Promo") == 0, F.col("Sales"))).alias("_no_promo"),
    )
    return out.select(
        "StoreType",
        "n_promo_days",
        "n_no_promo_days",
        round_half_even("_promo", 2).alias("mean_sales_promo"),
        round_half_even("_no_promo", 2).alias("mean_sales_no_promo"),
        round_half_even(pct_change("_no_promo", "_promo"), 2).alias("uplift_pct"),
    )


PROMO_EFFECT_BY_STORE_TYPE_SQL = with_panel(
    f"""
SELECT StoreType, n_promo_days, n_no_promo_days,
       {rounded('promo', 2)} AS mean_sales_promo,
       {rounded('no_promo', 2)} AS mean_sales_no_promo,
       {rounded('CASE WHEN no_promo <> 0 THEN (promo / no_promo - 1) * 100 END', 2)} AS uplift_pct
FROM (
    SELECT StoreType,
           CAST(count(*) FILTER (WHERE Promo = 1) AS BIGINT) AS n_promo_days,
           CAST(count(*) FILTER (WHERE Promo = 0) AS BIGINT) AS n_no_promo_days,
           avg(Sales) FILTER (WHERE Promo = 1) AS promo,
           avg(Sales) FILTER (WHERE Promo = 0) AS no_promo
    FROM open_panel WHERE Promo IS NOT NULL AND StoreType IS NOT NULL GROUP BY StoreType
) t
"""
)


@panel_analysis(["Customers", "Open", "Sales", "SchoolHoliday"])
def school_holiday_effect(p: DataFrame) -> DataFrame:
    """Open-day sales and customers on school holidays and other days, per store type."""
    p = open_days(p).where(
        F.col("SchoolHoliday").isNotNull() & F.col("StoreType").isNotNull()
    )
    return p.groupBy("StoreType", "SchoolHoliday").agg(
        F.count(F.lit(1)).alias("n_days"),
        round_half_even(F.avg("Sales"), 2).alias("mean_sales"),
        round_half_even(F.avg("Customers"), 2).alias("mean_customers"),
    )


SCHOOL_HOLIDAY_EFFECT_SQL = with_panel(
    f"""
SELECT StoreType, SchoolHoliday, CAST(count(*) AS BIGINT) AS n_days,
       {rounded('avg(Sales)', 2)} AS mean_sales, {rounded('avg(Customers)', 2)} AS mean_customers
FROM open_panel WHERE SchoolHoliday IS NOT NULL AND StoreType IS NOT NULL GROUP BY StoreType, SchoolHoliday
"""
)


@panel_analysis(["Customers", "Open", "Sales"])
def store_type_ranking(p: DataFrame) -> DataFrame:
    """Store types ranked by mean open-day sales and by mean open-day customers.

    The ranking window runs over the per-type aggregate, one row per store
    type, so its single partition holds only a handful of rows.
    """
    p = open_days(p).where(F.col("StoreType").isNotNull())
    out = p.groupBy("StoreType").agg(
        F.count_distinct("Store").alias("n_stores"),
        F.avg("Sales").alias("_sales"),
        F.avg("Customers").alias("_customers"),
    )
    by_sales = Window.orderBy(F.desc_nulls_last("_sales"))
    by_customers = Window.orderBy(F.desc_nulls_last("_customers"))
    return out.select(
        "StoreType",
        "n_stores",
        round_half_even("_sales", 2).alias("mean_sales"),
        round_half_even("_customers", 2).alias("mean_customers"),
        F.rank().over(by_sales).cast("int").alias("sales_rank"),
        F.rank().over(by_customers).cast("int").alias("customers_rank"),
    )


STORE_TYPE_RANKING_SQL = with_panel(
    f"""
SELECT StoreType, n_stores, {rounded('s', 2)} AS mean_sales, {rounded('c', 2)} AS mean_customers,
       CAST(rank() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS sales_rank,
       CAST(rank() OVER (ORDER BY c DESC NULLS LAST) AS INTEGER) AS customers_rank
FROM (
    SELECT StoreType, CAST(count(DISTINCT Store) AS BIGINT) AS n_stores, avg(Sales) AS s, avg(Customers) AS c
    FROM open_panel WHERE StoreType IS NOT NULL GROUP BY StoreType
) t
"""
)


@panel_analysis(["Customers", "Open"])
def store_mean_customers_range(p: DataFrame) -> DataFrame:
    """Lowest and highest per-store mean of open-day customers."""
    per_store = open_days(p).groupBy("Store").agg(F.avg("Customers").alias("_mean"))
    return per_store.agg(
        F.count("_mean").alias("n_stores"),
        round_half_even(F.min("_mean"), 2).alias("min_mean_customers"),
        round_half_even(F.max("_mean"), 2).alias("max_mean_customers"),
    )


STORE_MEAN_CUSTOMERS_RANGE_SQL = with_panel(
    f"""
SELECT CAST(count(m) AS BIGINT) AS n_stores, {rounded('min(m)', 2)} AS min_mean_customers,
       {rounded('max(m)', 2)} AS max_mean_customers
FROM (SELECT Store, avg(Customers) AS m FROM open_panel GROUP BY Store) t
"""
)


# ---------------------------------------------------------------- approximate variants


@panel_analysis(["Open", "Sales"])
def approx_sales_quartiles_by_store(p: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quartiles of each store's open-day sales from a mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` a guarantees a rank error of at most
    n / a; the default 1000 keeps it at 0.1% of each store's values, well inside
    the 1% allowed, while the sketch stays a few kilobytes per group whatever
    the history length.
    """
    rows = open_days(p).where(F.col("Sales").isNotNull())
    out = rows.groupBy("Store").agg(
        F.count("Sales").alias("count"),
        F.percentile_approx("Sales", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return out.select(
        "Store",
        "count",
        F.col("_q")[0].cast("bigint").alias("p25"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p75"),
    )


@panel_analysis(["Open"])
def approx_open_stores_by_month(p: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct open stores per calendar month from HyperLogLog++ sketches.

    With a relative standard deviation of 1% the 5% bound is five standard
    deviations; the open store-day count is exact.
    """
    p = open_days(p)
    return p.groupBy("year", "month").agg(
        F.approx_count_distinct("Store", rsd).alias("n_stores"),
        F.count(F.lit(1)).alias("n_open_days"),
    )

"""The competitor-opening study: cohort, monthly series, turning months and impact.

A store belongs to the cohort when it reported days before its nearest
competitor opened.  For each such store the study compares the four months
before the competitor's opening month with the four months from it on.  The
comparison is descriptive: there is no control group or seasonal adjustment,
and with the opening dated to 1 January it usually sets September-December
against January-April.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import round_half_even
from tillscope.operators.event_study import (
    IMPACT_COLUMNS,
    MONTHLY_COLUMNS,
    attach_store,
    competitor_opening_by_month,
    event_impact,
    mark_windows,
    monthly_series,
    months_of_panel,
    roll_up_months,
)
from tillscope.plans.panel import day_table, stores
from tillscope.plans.sql_statements import rounded, with_panel
from tillscope.workspace import new_run_dir

PERIODS = 4


def store_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rows of every store in the store master, with its competitor attributes."""
    return attach_store(roll_up_months(day_table(spark, data_dir, measures=["Sales", "Customers"])), stores(spark, data_dir))


def monthly_analysis(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an analysis of monthly store rows callable as ``fn(spark, data_dir)``.

    Called that way it rolls the day table up to months before joining the
    store attributes; ``.of_panel(panel, ...)`` runs it on a panel instead,
    like the panel analyses.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
        return fn(store_months(spark, data_dir), **params)

    run.of_panel = lambda p, **params: fn(months_of_panel(p), **params)
    run.of_months = fn
    return run


@monthly_analysis
def late_competitor_stores(months: DataFrame) -> DataFrame:
    """Stores with a reported day in a year before their competitor's opening year."""
    return months.where(F.col("year") < F.col("CompetitionOpenSinceYear")).select("Store").distinct()


LATE_COMPETITOR_STORES_SQL = with_panel(
    "SELECT DISTINCT Store FROM panel WHERE year < CompetitionOpenSinceYear"
)


@monthly_analysis
def monthly_store_series(months: DataFrame) -> DataFrame:
    """Each store's months: mean sales and customers, day count, distance, ordinal."""
    return monthly_series(months).select(*MONTHLY_COLUMNS)


# Monthly series of every store, with cohort flag, turning month and windows.
MONTHLY_CTES = """,
monthly AS (
    SELECT Store, year, month, CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) AS year_month,
           CAST(row_number() OVER (PARTITION BY Store ORDER BY year, month) AS INTEGER) AS month_index,
           avg(Sales) AS Sales, avg(Customers) AS Customers,
           CAST(max(days_to_competitor) AS INTEGER) AS days_to_competitor,
           min(CompetitionDistance) AS CompetitionDistance,
           bool_or(coalesce(year < CompetitionOpenSinceYear, false)) AS pre_event
    FROM panel GROUP BY Store, year, month
),
marked AS (
    SELECT *, CAST(month_index - turn_index AS INTEGER) AS rel_month,
           CASE WHEN month_index - turn_index BETWEEN -4 AND -1 THEN 'before'
                WHEN month_index - turn_index BETWEEN 0 AND 3 THEN 'after' END AS phase
    FROM (
        SELECT *, min(CASE WHEN days_to_competitor >= 0 THEN month_index END) OVER (PARTITION BY Store) AS turn_index,
               bool_or(pre_event) OVER (PARTITION BY Store) AS in_cohort
        FROM monthly
    ) t
),
impact_raw AS (
    SELECT Store,
           max(CASE WHEN rel_month = 0 THEN CompetitionDistance END) AS dist,
           avg(CASE WHEN phase = 'before' THEN Customers END) AS cb,
           avg(CASE WHEN phase = 'after' THEN Customers END) AS ca,
           avg(CASE WHEN phase = 'before' THEN Sales END) AS sb,
           avg(CASE WHEN phase = 'after' THEN Sales END) AS sa
    FROM marked WHERE in_cohort AND turn_index IS NOT NULL GROUP BY Store
),
impact AS (
    SELECT Store, """ + rounded("dist", 2) + """ AS CompetitionDistance,
           """ + rounded("cb", 2) + """ AS mean_customers_4m_before,
           """ + rounded("ca", 2) + """ AS mean_customers_4m_after,
           """ + rounded("sb", 2) + """ AS mean_sales_4m_before,
           """ + rounded("sa", 2) + """ AS mean_sales_4m_after,
           """ + rounded("abs(sa - sb)", 2) + """ AS abs_mean_difference,
           """ + rounded("CASE WHEN sb <> 0 THEN (sa / sb - 1) * 100 END", 2) + """ AS impact_pct,
           """ + rounded("CASE WHEN cb <> 0 THEN (ca / cb - 1) * 100 END", 2) + """ AS impact_customers_pct
    FROM impact_raw
)
"""


def _with_monthly(body: str) -> str:
    return with_panel(body, MONTHLY_CTES)


MONTHLY_STORE_SERIES_SQL = _with_monthly(
    "SELECT Store, year, month, year_month, month_index, Sales, Customers, days_to_competitor, "
    "CompetitionDistance FROM monthly"
)


def _marked(months: DataFrame, periods: int = PERIODS, event_date=None) -> DataFrame:
    return mark_windows(monthly_series(months, event_date), periods)


@monthly_analysis
def competitor_turning_points(months: DataFrame) -> DataFrame:
    """Per cohort store, its first month on or after the competitor's opening."""
    m = _marked(months)
    return m.where(F.col("in_cohort") & (F.col("rel_month") == 0)).select(
        "Store", "year", "month", "year_month", "month_index", "CompetitionDistance"
    )


COMPETITOR_TURNING_POINTS_SQL = _with_monthly(
    "SELECT Store, year, month, year_month, month_index, CompetitionDistance FROM marked "
    "WHERE in_cohort AND rel_month = 0"
)


@monthly_analysis
def competitor_impact_frame(months: DataFrame, periods: int = PERIODS, event_date=None) -> DataFrame:
    """The impact table (not written) for a window of ``periods`` months on each side."""
    return event_impact(_marked(months, periods, event_date)).select(*IMPACT_COLUMNS)


def write_impact_tables(
    spark: SparkSession, data_dir: str, out_dir: str, periods: int = PERIODS
) -> dict[str, str]:
    """Job: write the impact table and the negative-impact list under ``out_dir``."""
    paths = {"impact": f"{out_dir}/competitor_impact", "negative": f"{out_dir}/negative_competitor_impact"}
    competitor_impact_frame(spark, data_dir, periods=periods).write.mode("overwrite").parquet(paths["impact"])
    impact = spark.read.parquet(paths["impact"])
    negative_impact(impact).write.mode("overwrite").parquet(paths["negative"])
    return paths


def competitor_impact(spark: SparkSession, data_dir: str, periods: int = PERIODS) -> DataFrame:
    """Sales and customers ``periods`` months before against as many from the opening.

    Runs the impact job (impact table and negative-impact list) and returns the
    impact table it wrote.
    """
    paths = write_impact_tables(spark, data_dir, new_run_dir(spark, "competitor_impact"), periods)
    return spark.read.parquet(paths["impact"]).select(*IMPACT_COLUMNS)


COMPETITOR_IMPACT_SQL = _with_monthly("SELECT * FROM impact")


def negative_impact(impact: DataFrame) -> DataFrame:
    """Impact rows with a negative rounded sales impact, worst first."""
    return impact.where(F.col("impact_pct") < 0).orderBy(F.asc("impact_pct"), F.asc("Store"))


@monthly_analysis
def negative_competitor_impact(months: DataFrame) -> DataFrame:
    """Cohort stores whose sales fell after the competitor opened, worst first."""
    return negative_impact(competitor_impact_frame.of_months(months))


NEGATIVE_COMPETITOR_IMPACT_SQL = _with_monthly(
    "SELECT * FROM impact WHERE impact_pct < 0 ORDER BY impact_pct, Store"
)


@monthly_analysis
def negative_impact_store_count(months: DataFrame) -> DataFrame:
    """Stores studied and stores with a negative sales impact."""
    return competitor_impact_frame.of_months(months).agg(
        F.count(F.lit(1)).alias("n_studied"),
        F.count(F.when(F.col("impact_pct") < 0, 1)).alias("n_negative"),
    )


NEGATIVE_IMPACT_STORE_COUNT_SQL = _with_monthly(
    "SELECT CAST(count(*) AS BIGINT) AS n_studied, "
    "CAST(count(*) FILTER (WHERE impact_pct < 0) AS BIGINT) AS n_negative FROM impact"
)


def store_impact_timeline_frame(
    spark: SparkSession, data_dir: str, store: int, periods: int = PERIODS
) -> DataFrame:
    """One store's monthly series with its turning month and windows marked."""
    return store_impact_timeline(spark, data_dir, store=store, periods=periods)


@monthly_analysis
def store_impact_timeline(months: DataFrame, store: int = 1001, periods: int = PERIODS) -> DataFrame:
    """Monthly series of one store (by default the flagship 1001) with the study windows marked."""
    one = months.where(F.col("Store") == F.lit(store).cast("bigint"))
    m = mark_windows(monthly_series(one), periods)
    return m.select(
        "Store",
        "year",
        "month",
        "year_month",
        "Sales",
        "days_to_competitor",
        "CompetitionDistance",
        F.coalesce(F.col("rel_month") == 0, F.lit(False)).alias("is_turning_point"),
        "phase",
    )


STORE_IMPACT_TIMELINE_SQL = _with_monthly(
    "SELECT Store, year, month, year_month, Sales, days_to_competitor, CompetitionDistance, "
    "coalesce(rel_month = 0, false) AS is_turning_point, phase FROM marked WHERE Store = 1001"
)


@monthly_analysis
def impact_timelines(months: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Every cohort store's months relative to its turning month, windows marked."""
    m = _marked(months, periods)
    return m.where(F.col("in_cohort")).select(
        "Store",
        "year",
        "month",
        "year_month",
        "month_index",
        "rel_month",
        "phase",
        "Sales",
        "Customers",
        "days_to_competitor",
        "CompetitionDistance",
    )


IMPACT_TIMELINES_SQL = _with_monthly(
    "SELECT Store, year, month, year_month, month_index, rel_month, phase, Sales, Customers, "
    "days_to_competitor, CompetitionDistance FROM marked WHERE in_cohort"
)


@monthly_analysis
def competitor_impact_with_month(months: DataFrame, periods: int = PERIODS) -> DataFrame:
    """The impact study with the opening dated to the first day of its month."""
    return competitor_impact_frame.of_months(months, periods, competitor_opening_by_month())


COMPETITOR_IMPACT_WITH_MONTH_SQL = (
    _with_monthly("SELECT * FROM impact")
    .replace(
        "CAST(max(days_to_competitor) AS INTEGER) AS days_to_competitor",
        "CAST(max(datediff('day', make_date(CompetitionOpenSinceYear, "
        "coalesce(CompetitionOpenSinceMonth, 1), 1), Date)) AS INTEGER) AS days_to_competitor",
    )
    .replace(
        "bool_or(coalesce(year < CompetitionOpenSinceYear, false)) AS pre_event",
        "bool_or(coalesce(Date < make_date(CompetitionOpenSinceYear, "
        "coalesce(CompetitionOpenSinceMonth, 1), 1), false)) AS pre_event",
    )
)


def competitor_impact_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store type: stores studied, stores with negative impact, mean impacts."""
    impact = competitor_impact_frame(spark, data_dir)
    types = stores(spark, data_dir).select("Store", "StoreType")
    joined = impact.join(types, on="Store", how="inner")
    return joined.groupBy("StoreType").agg(
        F.count(F.lit(1)).alias("n_stores"),
        F.count(F.when(F.col("impact_pct") < 0, 1)).alias("n_negative"),
        round_half_even(F.avg("impact_pct"), 2).alias("mean_impact_pct"),
        round_half_even(F.avg("impact_customers_pct"), 2).alias("mean_impact_customers_pct"),
    )


COMPETITOR_IMPACT_BY_STORE_TYPE_SQL = _with_monthly(
    f"""
SELECT s.StoreType, CAST(count(*) AS BIGINT) AS n_stores,
       CAST(count(*) FILTER (WHERE i.impact_pct < 0) AS BIGINT) AS n_negative,
       {rounded('avg(i.impact_pct)', 2)} AS mean_impact_pct,
       {rounded('avg(i.impact_customers_pct)', 2)} AS mean_impact_customers_pct
FROM impact i JOIN store_rows s ON i.Store = s.Store GROUP BY s.StoreType
"""
)

"""The training table of sales forecasts: one row per store-day with what is known six weeks ahead.

Besides the calendar and the store's attributes, a row says whether the nearest
competitor has opened, whether the continuing promotion runs or restarts, and
how the store sold before.  No feature looks at sales of the last six weeks, so
a model trained on the table can forecast that far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.event_study import competitor_opening_by_month
from tillscope.plans.panel import panel_analysis
from tillscope.plans.quality import NO_COMPETITOR_DISTANCE
from tillscope.plans.sql_statements import with_panel
from tillscope.workspace import new_run_dir

# Days before a row's date whose sales its average covers, both included.
AVERAGE_FROM, AVERAGE_TO = 131, 42
# 52 whole weeks, so that the day a year ago is the same weekday.
YEAR_OF_WEEKS = 364


def continuing_promotion_start() -> Column:
    """Monday of the ISO week in which the store joined; null if its year lacks that week."""
    year = F.col("Promo2SinceYear")
    first_monday = F.date_trunc("week", F.make_date(year, F.lit(1), F.lit(4))).cast("date")
    monday = F.date_add(first_monday, (F.col("Promo2SinceWeek") - 1) * 7)
    # A week belongs to the year of its Thursday.
    return F.when(F.year(F.date_add(monday, 3)) == year, monday)


def restarts_in_month(date: str) -> Column:
    """Whether PromoInterval lists the month of ``date``; three letters of a month's name count."""
    months = F.transform(F.split("PromoInterval", ","), lambda name: F.lower(F.substring(F.trim(name), 1, 3)))
    return F.array_contains(months, F.lower(F.date_format(date, "MMM")))


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


@panel_analysis(["DayOfWeek", "Sales", "Open", "Promo", "StateHoliday", "SchoolHoliday"])
def forecast_features_frame(p: DataFrame) -> DataFrame:
    """The features of every row of panel ``p`` (not written)."""
    by_day = Window.partitionBy("Store").orderBy(F.unix_date("Date"))
    running = (F.col("Promo2") == 1) & (F.col("Date") >= continuing_promotion_start())
    return p.select(
        "Store",
        "Date",
        "DayOfWeek",
        "year",
        "month",
        "Sales",
        "Open",
        "Promo",
        "StateHoliday",
        "SchoolHoliday",
        "StoreType",
        "Assortment",
        F.coalesce("CompetitionDistance", F.lit(NO_COMPETITOR_DISTANCE)).alias("CompetitionDistance"),
        _flag(F.col("Date") >= competitor_opening_by_month()).alias("competitor_arrived"),
        _flag(running).alias("promo2_active"),
        _flag(running & restarts_in_month("Date")).alias("promo2_restart"),
        F.avg(F.when(F.col("Open") == 1, F.col("Sales")))
        .over(by_day.rangeBetween(-AVERAGE_FROM, -AVERAGE_TO))
        .alias("avg_sales_90d"),
        F.max("Sales").over(by_day.rangeBetween(-YEAR_OF_WEEKS, -YEAR_OF_WEEKS)).alias("sales_year_ago"),
    )


def write_forecast_features(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Job: write the feature table under ``out_dir``; returns its path."""
    path = f"{out_dir}/forecast_features"
    forecast_features_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table of sales forecasts, written and read back."""
    return spark.read.parquet(write_forecast_features(spark, data_dir, new_run_dir(spark, "forecast_features")))


FORECAST_FEATURES_SQL = with_panel(
    """
SELECT p.Store, p.Date, p.DayOfWeek, p.year, p.month, p.Sales, p.Open, p.Promo, p.StateHoliday, p.SchoolHoliday,
       p.StoreType, p.Assortment, coalesce(p.CompetitionDistance, 200000.0) AS CompetitionDistance,
       CAST(coalesce(p.Date >= make_date(p.CompetitionOpenSinceYear, coalesce(p.CompetitionOpenSinceMonth, 1), 1),
                     false) AS INTEGER) AS competitor_arrived,
       CAST(coalesce(running, false) AS INTEGER) AS promo2_active,
       CAST(coalesce(running AND regexp_matches(p.PromoInterval, '(?i)(^|,) *' || strftime(p.Date, '%b')), false)
            AS INTEGER) AS promo2_restart,
       (SELECT avg(d.Sales) FROM day_rows d WHERE d.Store = p.Store AND d.Open = 1
        AND d.Date BETWEEN p.Date - 131 AND p.Date - 42) AS avg_sales_90d,
       (SELECT max(d.Sales) FROM day_rows d WHERE d.Store = p.Store AND d.Date = p.Date - 364) AS sales_year_ago
FROM (SELECT *, Promo2 = 1 AND Date >= (
          SELECT min(w.Monday) FROM weeks w WHERE w.week = Promo2SinceWeek AND w.year = Promo2SinceYear) AS running
      FROM panel) p
""",
    """,
weeks AS (
    SELECT CAST(day AS DATE) AS Monday, isoyear(day) AS year, weekofyear(day) AS week
    FROM range(TIMESTAMP '1990-01-01', TIMESTAMP '2030-01-01', INTERVAL 7 DAY) days(day)
)
""",
)

"""Data-quality analyses of the report feed, the store master and the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.quality import date_gaps, impute, missing_rows, null_counts, profile
from tillscope.operators.selection import lookup
from tillscope.plans.panel import PANEL_COLUMNS, day_table, panel, panel_analysis, stores
from tillscope.plans.sql_statements import with_panel
from tillscope.sources import read_store_day_reports, read_store_master, table_path
from tillscope.workspace import new_run_dir

COMPETITOR_COLUMNS = ["CompetitionDistance", "CompetitionOpenSinceMonth", "CompetitionOpenSinceYear"]
INSPECT_COLUMNS = ["Store", "Date", "Open", "Sales"] + COMPETITOR_COLUMNS
# Distance, in metres, that stands for "no competitor nearby".
NO_COMPETITOR_DISTANCE = 200000.0


@panel_analysis()
def column_profile(p: DataFrame) -> DataFrame:
    """Position, name, non-null count and type of each panel column."""
    return profile(p.select(*PANEL_COLUMNS))


COLUMN_PROFILE_SQL = with_panel(
    "SELECT * FROM (VALUES "
    + ", ".join(
        f"({i}, '{c}', (SELECT CAST(count({c}) AS BIGINT) FROM panel), '{t}')"
        for i, (c, t) in enumerate(
            zip(
                PANEL_COLUMNS,
                ["bigint", "date", "int", "bigint", "bigint", "int", "int", "string", "int", "string", "string",
                 "double", "int", "int", "int", "int", "int", "string", "int", "int", "int"],
            )
        )
    )
    + ") AS t(position, column_name, non_null_count, data_type)"
)


def report_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of each column of the raw report feed."""
    return null_counts(read_store_day_reports(spark, table_path(data_dir, "store_day_reports")))


REPORT_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct "
    "FROM store_day_reports"
    for i, c in enumerate(
        ["report_id", "Store", "DayOfWeek", "Date", "Sales", "Customers", "Open", "Promo", "StateHoliday",
         "SchoolHoliday", "received_at"]
    )
)


@panel_analysis(["Open", "Sales"])
def missing_distance_rows(p: DataFrame) -> DataFrame:
    """Panel rows whose store has no recorded competitor distance."""
    return missing_rows(p, "CompetitionDistance").select(*INSPECT_COLUMNS)


MISSING_DISTANCE_ROWS_SQL = with_panel(
    "SELECT " + ", ".join(INSPECT_COLUMNS) + " FROM panel WHERE CompetitionDistance IS NULL"
)


def fill_competition(df: DataFrame) -> DataFrame:
    """Fill the competitor columns: a fixed distance, and month and year of the row's Date."""
    return impute(
        df,
        {
            "CompetitionDistance": F.lit(NO_COMPETITOR_DISTANCE),
            "CompetitionOpenSinceMonth": F.month("Date"),
            "CompetitionOpenSinceYear": F.year("Date"),
        },
    )


@panel_analysis(["Open", "Sales"])
def imputed_competition_frame(p: DataFrame) -> DataFrame:
    """The filled competitor feature table of panel ``p`` (not written)."""
    return fill_competition(p.select(*INSPECT_COLUMNS))


def write_filled_competition(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Job: write the filled competitor feature table under ``out_dir``; returns its path."""
    path = f"{out_dir}/imputed_competition"
    imputed_competition_frame(spark, data_dir).write.mode("overwrite").parquet(path)
    return path


def imputed_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its missing competitor columns filled, written and read back."""
    return spark.read.parquet(write_filled_competition(spark, data_dir, new_run_dir(spark, "imputed_competition")))


IMPUTED_COMPETITION_SQL = with_panel(
    """
SELECT Store, Date, Open, Sales, coalesce(CompetitionDistance, 200000.0) AS CompetitionDistance,
       coalesce(CompetitionOpenSinceMonth, CAST(month(Date) AS INTEGER)) AS CompetitionOpenSinceMonth,
       coalesce(CompetitionOpenSinceYear, CAST(year(Date) AS INTEGER)) AS CompetitionOpenSinceYear
FROM panel
"""
)


def spot_check_rows(spark: SparkSession, p: DataFrame, keys: Sequence[tuple] | None = None) -> DataFrame:
    """Rows of the filled table of panel ``p`` for the given (Store, Date) keys.

    Without ``keys``: the four earliest days of the lowest-numbered store whose
    three competitor columns are all missing.
    """
    p = p.select(*INSPECT_COLUMNS)
    filled = fill_competition(p)
    if keys is not None:
        return lookup(spark, filled, keys, ["Store", "Date"])
    unfilled = p.where(
        F.col("CompetitionDistance").isNull()
        & F.col("CompetitionOpenSinceMonth").isNull()
        & F.col("CompetitionOpenSinceYear").isNull()
    )
    first_store = unfilled.agg(F.min("Store").alias("Store")).where(F.col("Store").isNotNull())
    chosen = (
        unfilled.join(F.broadcast(first_store), "Store", "left_semi")
        .select("Store", "Date")
        .orderBy("Date")
        .limit(4)
    )
    return filled.join(F.broadcast(chosen), ["Store", "Date"], "left_semi")


def imputed_spot_check_frame(
    spark: SparkSession, data_dir: str, keys: Sequence[tuple] | None = None
) -> DataFrame:
    """Filled rows of the panel of ``data_dir`` for ``keys`` (default: see ``spot_check_rows``)."""
    return spot_check_rows(spark, panel(spark, data_dir), keys)


@panel_analysis(["Open", "Sales"])
def imputed_spot_check(p: DataFrame, keys: Sequence[tuple] | None = None) -> DataFrame:
    """Filled rows for ``keys``, by default the four earliest days of the first store lacking all competitor data."""
    return spot_check_rows(p.sparkSession, p, keys)


IMPUTED_SPOT_CHECK_SQL = with_panel(
    """
SELECT Store, Date, Open, Sales, coalesce(CompetitionDistance, 200000.0) AS CompetitionDistance,
       coalesce(CompetitionOpenSinceMonth, CAST(month(Date) AS INTEGER)) AS CompetitionOpenSinceMonth,
       coalesce(CompetitionOpenSinceYear, CAST(year(Date) AS INTEGER)) AS CompetitionOpenSinceYear
FROM panel
WHERE (Store, Date) IN (
    SELECT (Store, Date) FROM panel
    WHERE Store = (SELECT min(Store) FROM panel WHERE CompetitionDistance IS NULL
                   AND CompetitionOpenSinceMonth IS NULL AND CompetitionOpenSinceYear IS NULL)
    ORDER BY Date LIMIT 4
)
""",
)


def store_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar days a store did not report, between its first and last day."""
    return date_gaps(day_table(spark, data_dir, measures=[]), "Store", "Date")


STORE_DAY_GAPS_SQL = with_panel(
    """
SELECT Store, prev + 1 AS gap_start, Date - 1 AS gap_end, CAST(Date - prev - 1 AS INTEGER) AS gap_days
FROM (SELECT Store, Date, lag(Date) OVER (PARTITION BY Store ORDER BY Date) AS prev FROM day_rows) t
WHERE Date - prev > 1
"""
)


def first_of_value(column: str) -> Column:
    """Whether a report is the first of its store-day with its value of ``column``; never for null."""
    before = F.lag(column).over(Window.partitionBy("Store", "Date").orderBy(column))
    return F.col(column).isNotNull() & ~F.col(column).eqNullSafe(before)


def duplicate_store_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days that received two or more distinct reports."""
    reports = read_store_day_reports(spark, table_path(data_dir, "store_day_reports"))
    # Both counts come from sorted store-days: the reports go through one shuffle, and are not multiplied.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = reports.repartition(partitions, "Store", "Date").withColumns({"_id": first_of_value("report_id"), "_sales": first_of_value("Sales")})
    out = out.groupBy("Store", "Date").agg(
        F.count_if("_id").alias("n_reports"),
        F.count_if("_sales").alias("n_sales_values"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return out.where(F.col("n_reports") >= 2)


DUPLICATE_STORE_DAY_REPORTS_SQL = """
SELECT Store, Date, CAST(count(DISTINCT report_id) AS BIGINT) AS n_reports,
       CAST(count(DISTINCT Sales) AS BIGINT) AS n_sales_values,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM store_day_reports GROUP BY Store, Date HAVING count(DISTINCT report_id) >= 2
"""


def unmatched_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with day rows but no store master row, which the panel join drops."""
    days = day_table(spark, data_dir, measures=[])
    known = stores(spark, data_dir).select("Store")
    missing = days.join(known, "Store", "left_anti")
    return missing.groupBy("Store").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


UNMATCHED_STORE_DAYS_SQL = with_panel(
    """
SELECT Store, CAST(count(*) AS BIGINT) AS n_days, min(Date) AS first_date, max(Date) AS last_date
FROM day_rows WHERE Store NOT IN (SELECT Store FROM store_rows) GROUP BY Store
"""
)


def store_master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store numbers occurring in more than one store master row."""
    master = read_store_master(spark, table_path(data_dir, "store_master"))
    whole_row = F.struct(*[F.col(c) for c in master.columns])
    out = master.groupBy("Store").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(whole_row).alias("n_distinct_rows"),
    )
    return out.where(F.col("n_rows") >= 2)


STORE_MASTER_DUPLICATES_SQL = """
SELECT Store, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (StoreType, Assortment, CompetitionDistance, CompetitionOpenSinceMonth,
                            CompetitionOpenSinceYear, Promo2, Promo2SinceWeek, Promo2SinceYear,
                            PromoInterval)) AS BIGINT) AS n_distinct_rows
FROM store_master GROUP BY Store HAVING count(*) >= 2
"""


def open_sales_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day rows whose open flag contradicts their sales or customers."""
    days = day_table(spark, data_dir, measures=["Open", "Sales", "Customers"])
    kind = F.when((F.col("Open") == 1) & (F.col("Sales") == 0), F.lit("open_no_sales")).when(
        (F.col("Open") == 0) & ((F.col("Sales") > 0) | (F.col("Customers") > 0)),
        F.lit("closed_with_sales"),
    )
    return (
        days.select("Store", "Date", "Open", "Sales", "Customers", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


OPEN_SALES_MISMATCHES_SQL = with_panel(
    """
SELECT Store, Date, Open, Sales, Customers,
       CASE WHEN Open = 1 AND Sales = 0 THEN 'open_no_sales' ELSE 'closed_with_sales' END AS kind
FROM day_rows
WHERE (Open = 1 AND Sales = 0) OR (Open = 0 AND (Sales > 0 OR Customers > 0))
"""
)


def lateness_by_day(reports: DataFrame) -> DataFrame:
    """Per arrival date: distinct reports, on-time (lag 0 or 1) and late ones, longest lag.

    Copies of a report share its report_id; they are dropped first with a
    shuffle on report_id (which spreads any hot store or day), after which the
    per-day aggregation combines partially before its own small shuffle.
    """
    once = reports.select("report_id", "Date", "received_at").dropDuplicates(["report_id"])
    lag = F.datediff(F.to_date(F.col("received_at")), F.col("Date"))
    return (
        once.withColumn("_lag", lag)
        .groupBy(F.to_date(F.col("received_at")).alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count(F.when(F.col("_lag").isin(0, 1), 1)).alias("n_on_time"),
            F.count(F.when(F.col("_lag") > 1, 1)).alias("n_late"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def report_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival monitoring of the report feed per calendar day of receipt."""
    return lateness_by_day(read_store_day_reports(spark, table_path(data_dir, "store_day_reports")))


REPORT_LATENESS_BY_DAY_SQL = """
SELECT received_date, CAST(count(*) AS BIGINT) AS n_reports,
       CAST(count(*) FILTER (WHERE lag IN (0, 1)) AS BIGINT) AS n_on_time,
       CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS n_late,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
    SELECT DISTINCT report_id, CAST(received_at AS DATE) AS received_date,
           datediff('day', Date, CAST(received_at AS DATE)) AS lag
    FROM store_day_reports
) t GROUP BY received_date
"""

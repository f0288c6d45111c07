"""Validation and "latest report wins" resolution of the report feed.

A store sends one report per day, but the feed also holds repeated deliveries
(same report_id, same values) and later corrections (new report_id).  The
current value of a store-day is the valid report received last, ties broken by
the higher report_id.

Resolution is one aggregation keyed by (Store, Date) whose aggregate is the
maximum of a struct ordered (received_at, report_id, values...).  Most store-days
have a single report, so aggregating before the shuffle would sort all rows, often
on disk, to save few of them.  The reports are dealt out by key first and sorted
once, in partitions that stay small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import iso_weekday, nan_to_null

# Allowed codes of the StateHoliday column: none, public holiday, Easter, Christmas.
STATE_HOLIDAY_CODES = ["0", "a", "b", "c"]
# Allowed store formats and assortment levels in the store master.
STORE_TYPES = ["a", "b", "c", "d"]
ASSORTMENTS = ["a", "b", "c"]
# Rows (about 200 bytes each) that a task sorts in memory, without a copy on disk.
ROWS_PER_TASK = 1_000_000


def _flag_ok(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).isin(0, 1)


def report_problem(weekday_required: bool = True) -> Column:
    """Reason a report is invalid (first rule broken), or null if it is valid.

    A missing DayOfWeek breaks a rule only if ``weekday_required``.
    """
    rules = [
        (~_flag_ok("Open"), "Open is not 0 or 1"),
        (~_flag_ok("Promo"), "Promo is not 0 or 1"),
        (~_flag_ok("SchoolHoliday"), "SchoolHoliday is not 0 or 1"),
        (
            ~(F.col("StateHoliday").isNull() | F.col("StateHoliday").isin(*STATE_HOLIDAY_CODES)),
            "StateHoliday is not 0, a, b or c",
        ),
        (F.coalesce(F.col("Sales") < 0, F.lit(False)), "Sales is negative"),
        (F.coalesce(F.col("Customers") < 0, F.lit(False)), "Customers is negative"),
        (
            F.coalesce(F.col("DayOfWeek") != iso_weekday("Date"), F.lit(weekday_required)),
            "DayOfWeek does not match Date",
        ),
    ]
    expr = None
    for bad, reason in rules:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def split_reports(reports: DataFrame, weekday_required: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid reports, quarantined reports with a ``reason`` column)."""
    tagged = reports.withColumn("reason", report_problem(weekday_required))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def sorting_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Tasks that can sort ``n_rows`` rows in memory, or None if as many as usual can.

    Shuffles and scans are cut by bytes.  Well compressed rows take many times their
    bytes in memory, so a task could get far more rows than it can sort there.
    """
    usual = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    needed = math.ceil(n_rows / ROWS_PER_TASK)
    return needed if needed > usual else None


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_distinct: str | None = None,
    count_name: str = "n_reports",
    by_range: bool = False,
    partitions: int | None = None,
    dealt_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Output columns keep the input order.  With ``count_distinct``, a bigint
    column ``count_name`` counts the distinct values of that column per key.
    With ``by_range`` each task gets a range of keys instead of scattered ones.
    ``partitions`` fixes the number of tasks, which adaptive execution chooses otherwise.
    ``dealt_by`` names the keys that bring rows to a task, by default all.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    aggs = [F.max(F.struct(*order, *rest)).alias("_latest")]
    if count_distinct is not None:
        aggs.append(F.count_distinct(count_distinct).alias(count_name))
    deal = df.repartitionByRange if by_range else df.repartition
    places = keys if dealt_by is None else list(dealt_by)
    dealt = deal(*places) if partitions is None else deal(partitions, *places)
    out = dealt.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns]
    if count_distinct is not None:
        cols.append(F.col(count_name))
    return out.select(*cols)


def current_day_rows(
    valid_reports: DataFrame,
    with_count: bool = True,
    partition_columns: Sequence[str] = (),
    partitions: int | None = None,
    by_store: bool = False,
) -> DataFrame:
    """The day table: per (Store, Date) the valid report received last.

    ``n_reports`` (when ``with_count``) is the number of distinct report_ids
    for the store-day; repeated deliveries of one report count once.  With
    ``partition_columns``, which follow from Store and Date, each task gets the rows of a
    few table partitions, ready to be written.  With ``by_store`` all days of a store are in one task.
    """
    return latest_per_key(
        valid_reports,
        keys=[*partition_columns, "Store", "Date"],
        order=["received_at", "report_id"],
        count_distinct="report_id" if with_count else None,
        by_range=bool(partition_columns),
        partitions=partitions,
        dealt_by=["Store"] if by_store else None,
    )


def master_problem(values_required: bool = True) -> Column:
    """Reason a store master row is invalid, or null if it is valid.

    A missing StoreType, Assortment or Promo2 breaks a rule only if ``values_required``.
    """
    if_null = F.lit(not values_required)
    rules = [
        (~F.coalesce(F.col("StoreType").isin(*STORE_TYPES), if_null), "StoreType is not a to d"),
        (~F.coalesce(F.col("Assortment").isin(*ASSORTMENTS), if_null), "Assortment is not a to c"),
        (~F.coalesce(F.col("Promo2").isin(0, 1), if_null), "Promo2 is not 0 or 1"),
        (
            F.coalesce(~F.col("CompetitionOpenSinceMonth").between(1, 12), F.lit(False)),
            "CompetitionOpenSinceMonth is outside 1 to 12",
        ),
        (
            F.coalesce(~F.col("Promo2SinceWeek").between(1, 53), F.lit(False)),
            "Promo2SinceWeek is outside 1 to 53",
        ),
        (F.coalesce(F.col("CompetitionDistance") < 0, F.lit(False)), "CompetitionDistance is negative"),
    ]
    expr = None
    for bad, reason in rules:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def clean_master(master: DataFrame) -> DataFrame:
    """Store master with NaN distances as null and identical repeated rows once."""
    return master.withColumn("CompetitionDistance", nan_to_null("CompetitionDistance")).dropDuplicates()


def split_master(master: DataFrame, values_required: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid store dimension, one row per Store; quarantined rows with ``reason``)."""
    tagged = clean_master(master).withColumn("reason", master_problem(values_required))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine

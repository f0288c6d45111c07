"""The panel: current store-day rows joined to store attributes.

Most analyses read the panel.  Each names the measures it uses, and only these
go through the shuffle that finds the current report of a store-day.  The scan
also reads the columns that decide whether a report is valid.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.current import clean_master, current_day_rows, sorting_tasks, split_reports
from tillscope.operators.merge import (
    DEFAULT_BUCKETS,
    PARTITION_COLUMNS,
    read_by_tasks,
    read_partitioned,
    with_partition_fields,
    with_partitions,
    write_partitioned,
)
from tillscope.plans.sql_statements import with_panel
from tillscope.sources import (
    MASTER_COLUMNS,
    read_store_day_reports,
    read_store_master,
    table_path,
)
from tillscope.sources.tables import DAY_COLUMNS
from tillscope.workspace import new_run_dir

# Columns of the joined table before derived columns: nine daily, nine store.
JOINED_COLUMNS = DAY_COLUMNS + [c for c in MASTER_COLUMNS if c != "Store"]
DERIVED_COLUMNS = ["year", "month", "days_to_competitor"]
PANEL_COLUMNS = JOINED_COLUMNS + DERIVED_COLUMNS
# Store rows (about 100 bytes each) that are sent to every task at most.
SENT_STORES = 500_000


def day_table(
    spark: SparkSession,
    data_dir: str,
    with_count: bool = False,
    measures: Sequence[str] | None = None,
    by_store: bool = False,
) -> DataFrame:
    """Current day rows of the valid reports in ``data_dir``, with all measures or the named ones.

    With ``by_store`` all days of a store are in one task.
    """
    reports = read_store_day_reports(spark, table_path(data_dir, "store_day_reports"))
    valid, _ = split_reports(reports)
    partitions = None
    if measures is not None:
        valid = valid.select("Store", "Date", "received_at", "report_id", *measures)
        if not measures:
            # Bare keys shrink so much in a shuffle that adaptive execution would leave millions to a task.
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return current_day_rows(valid, with_count=with_count, partitions=partitions, by_store=by_store)


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store master with identical repeated rows once and NaN distances as null."""
    return clean_master(read_store_master(spark, table_path(data_dir, "store_master")))


def join_stores(days: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Inner join of day rows and store rows on Store, in the joined column order.

    Measures that the day rows lack are absent from the result.

    No broadcast hint: the store table grows with the chain, so the planner
    broadcasts it only while its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
    beyond that.  The day table holds at most one row per store and day, so a
    shuffle on Store cannot concentrate more than one store's calendar in a task.
    """
    joined = days.join(store_rows, on="Store", how="inner")
    return joined.select(*[c for c in JOINED_COLUMNS if c in joined.columns])


def sent_if_few(store_rows: DataFrame) -> tuple[DataFrame, bool]:
    """Store rows, marked for broadcast if there are at most ``SENT_STORES``, and whether they are.

    Day rows then stay in the tasks, and so in the table partitions, where they are.
    """
    few = store_rows.count() <= SENT_STORES
    return (F.broadcast(store_rows) if few else store_rows), few


def add_derived(joined: DataFrame) -> DataFrame:
    """Add year, month and days_to_competitor.

    days_to_competitor counts days from 1 January of CompetitionOpenSinceYear
    to Date (negative before it, null when the year is null); the opening month
    is deliberately ignored, as in the original study.
    """
    opened = F.make_date(F.col("CompetitionOpenSinceYear"), F.lit(1), F.lit(1))
    return joined.select(
        "*",
        F.year("Date").alias("year"),
        F.month("Date").alias("month"),
        F.datediff(F.col("Date"), opened).alias("days_to_competitor"),
    )


def build_panel(days: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Panel from day rows and store rows: join, then derive calendar columns."""
    return add_derived(join_stores(days, store_rows))


def joined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined day and store rows, before the derived columns."""
    return join_stores(day_table(spark, data_dir), stores(spark, data_dir))


def panel(spark: SparkSession, data_dir: str, measures: Sequence[str] | None = None) -> DataFrame:
    """The panel of the tables in ``data_dir`` (lazy, not written), with all measures or the named ones."""
    return build_panel(day_table(spark, data_dir, measures=measures), stores(spark, data_dir))


def write_panel_table(spark: SparkSession, data_dir: str, out_dir: str, buckets: int = DEFAULT_BUCKETS) -> str:
    """Job: write the panel under ``out_dir``, partitioned by month and ``buckets`` store buckets; returns its path."""
    path = f"{out_dir}/sales_panel"
    reports = read_store_day_reports(spark, table_path(data_dir, "store_day_reports"))
    valid, _ = split_reports(reports)
    placed = with_partitions(valid, "Date", "Store", buckets)
    tasks = sorting_tasks(spark, reports.count())
    days = current_day_rows(placed, with_count=False, partition_columns=PARTITION_COLUMNS, partitions=tasks)
    store_rows, sent = sent_if_few(stores(spark, data_dir))
    rows = with_partitions(build_panel(days, store_rows), "Date", "Store", buckets)
    with read_by_tasks(spark, tasks):
        write_partitioned(rows, path, together=sent)
    return path


def sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel, written as a table and read back."""
    schema = with_partition_fields(panel(spark, data_dir).schema)
    path = write_panel_table(spark, data_dir, new_run_dir(spark, "sales_panel"))
    return read_partitioned(spark, path, schema)


SALES_PANEL_SQL = with_panel("SELECT * FROM panel")


def panel_analysis(measures: Sequence[str] | None = None) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Make an analysis of the panel callable as ``fn(spark, data_dir)``.

    The decorated function builds the panel of ``data_dir`` and passes it on.
    ``measures`` names the day columns that the analysis uses besides Store and
    Date; by default it gets all.  The undecorated form stays available as
    ``.of_panel(panel, ...)``, so a job can run the analysis on a panel it has
    already written.
    """

    def decorate(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(fn)
        def run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
            return fn(panel(spark, data_dir, measures), **params)

        run.of_panel = fn
        return run

    return decorate


def open_days(df: DataFrame) -> DataFrame:
    """Rows with Open = 1; a null Open is not open."""
    return df.where(F.col("Open") == 1)

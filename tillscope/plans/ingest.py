"""Ingest jobs: the day table, the store dimension, and merging later batches.

``write_day_table`` and ``write_store_dimension`` are the batch jobs a
pipeline runs: they read a raw table with its declared schema, quarantine the
rows that break the validation rules (with the reason), and write the clean
table.  The analysis functions of the same names run the job into a fresh
folder under the session's shared folder and return the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators.current import (
    current_day_rows,
    sorting_tasks,
    split_master,
    split_reports,
)
from tillscope.operators.merge import (
    DEFAULT_BUCKETS,
    PARTITION_COLUMNS,
    PARTITION_FIELDS,
    read_by_rows,
    read_partitioned,
    upsert_partitions,
    with_partitions,
    write_partitioned,
)
from tillscope.plans.sql_statements import with_panel
from tillscope.sources import MASTER_SCHEMA, read_store_day_reports, read_store_master, table_path
from tillscope.workspace import new_run_dir

DAY_TABLE_KEYS = ["Store", "Date"]
DAY_TABLE_ORDER = ["received_at", "report_id"]
# Reports received from this moment on form the later batch of the merge example.
UPSERT_CUT = "2015-07-01 00:00:00"


@dataclass(frozen=True)
class IngestResult:
    """Where an ingest job wrote its clean table and its quarantine."""

    table: str
    quarantine: str


def day_table_schema(with_count: bool) -> T.StructType:
    """Schema of the day table as written, partition column included."""
    fields = [
        T.StructField("Store", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Sales", T.LongType()),
        T.StructField("Customers", T.LongType()),
        T.StructField("Open", T.IntegerType()),
        T.StructField("Promo", T.IntegerType()),
        T.StructField("StateHoliday", T.StringType()),
        T.StructField("SchoolHoliday", T.IntegerType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    if with_count:
        fields.append(T.StructField("n_reports", T.LongType()))
    return T.StructType(fields + PARTITION_FIELDS)


DAY_TABLE_COLUMNS = [f.name for f in day_table_schema(False).fields if f not in PARTITION_FIELDS]


def resolve_day_rows(
    reports: DataFrame, with_count: bool = True, buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(day rows in the day table's column order, quarantined reports).

    With ``buckets`` the day rows also have their partition columns and are dealt out
    by them, ready to be written.
    """
    valid, quarantine = split_reports(reports)
    places, tasks = [], None
    if buckets is not None:
        valid, places = with_partitions(valid, "Date", "Store", buckets), PARTITION_COLUMNS
        tasks = sorting_tasks(reports.sparkSession, reports.count())
    days = current_day_rows(valid, with_count=with_count, partition_columns=places, partitions=tasks)
    cols = DAY_TABLE_COLUMNS + (["n_reports"] if with_count else [])
    return days.select(*cols, *places), quarantine


def write_day_table(
    spark: SparkSession, reports_path: str, out_dir: str, buckets: int = DEFAULT_BUCKETS
) -> IngestResult:
    """Job: resolve the report feed at ``reports_path`` into a day table under ``out_dir``.

    The table is partitioned by month and by ``buckets`` hash buckets of Store.
    """
    reports = read_store_day_reports(spark, reports_path)
    days, quarantine = resolve_day_rows(reports, with_count=True, buckets=buckets)
    result = IngestResult(table=f"{out_dir}/day_table", quarantine=f"{out_dir}/report_quarantine")
    with read_by_rows(spark, reports):
        write_partitioned(days, result.table, together=True)
    quarantine.write.mode("overwrite").parquet(result.quarantine)
    return result


def ingest_store_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per store and day, written as the day table and read back."""
    out = new_run_dir(spark, "ingest_store_day_reports")
    result = write_day_table(spark, table_path(data_dir, "store_day_reports"), out)
    return read_partitioned(spark, result.table, day_table_schema(True))


def write_store_dimension(spark: SparkSession, master_path: str, out_dir: str) -> IngestResult:
    """Job: validate the store extract at ``master_path`` into a store dimension."""
    valid, quarantine = split_master(read_store_master(spark, master_path))
    result = IngestResult(table=f"{out_dir}/store_dimension", quarantine=f"{out_dir}/store_quarantine")
    valid.repartition("Store").sortWithinPartitions("Store").write.mode("overwrite").parquet(result.table)
    quarantine.write.mode("overwrite").parquet(result.quarantine)
    return result


def ingest_store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated row per store, written as the store dimension and read back."""
    out = new_run_dir(spark, "ingest_store_master")
    result = write_store_dimension(spark, table_path(data_dir, "store_master"), out)
    return spark.read.schema(MASTER_SCHEMA).parquet(result.table)


def merge_reports(
    spark: SparkSession,
    table: str,
    reports: DataFrame,
    staging: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> list[tuple[str, int]]:
    """Merge a batch of raw reports into the day table at ``table``.

    Invalid reports never enter; a batch report replaces a row only if it is
    later by (received_at, report_id).  Returns the (month, store bucket)
    partitions rewritten.
    """
    valid, _ = split_reports(reports)
    return upsert_partitions(
        spark,
        table,
        valid.select(*DAY_TABLE_COLUMNS),
        DAY_TABLE_KEYS,
        DAY_TABLE_ORDER,
        date_col="Date",
        bucket_col="Store",
        buckets=buckets,
        staging=staging,
    )


def upsert_store_days_frame(
    spark: SparkSession, data_dir: str, cut: str = UPSERT_CUT, repeat: bool = True
) -> DataFrame:
    """Build the day table from reports before ``cut``, merge the rest in, read it back."""
    reports = read_store_day_reports(spark, table_path(data_dir, "store_day_reports"))
    ts = F.to_timestamp_ntz(F.lit(cut))
    earlier = reports.where(F.col("received_at") < ts)
    later = reports.where(F.col("received_at") >= ts)
    table = f"{new_run_dir(spark, 'upsert_store_days')}/day_table"
    days, _ = resolve_day_rows(earlier, with_count=False, buckets=DEFAULT_BUCKETS)
    with read_by_rows(spark, reports):
        write_partitioned(days, table, together=True)
        merge_reports(spark, table, later)
        if repeat:
            merge_reports(spark, table, later)
    return read_partitioned(spark, table, day_table_schema(False))


def upsert_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day table built from reports before 2015-07-01, then merged with the later ones."""
    return upsert_store_days_frame(spark, data_dir)


INGEST_STORE_DAY_REPORTS_SQL = with_panel("SELECT * FROM day_rows")

UPSERT_STORE_DAYS_SQL = with_panel(
    "SELECT Store, Date, DayOfWeek, Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday, "
    "report_id, received_at FROM day_rows"
)

MONTHLY_STORE_SALES_SQL = with_panel(
    """
SELECT Store, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       CAST(coalesce(sum(Sales), 0) AS BIGINT) AS total_sales,
       CAST(count(*) FILTER (WHERE Open = 1) AS BIGINT) AS n_open_days
FROM day_rows GROUP BY Store, year(Date), month(Date)
"""
)

INGEST_STORE_MASTER_SQL = with_panel(
    """
SELECT * FROM store_rows
WHERE coalesce(StoreType IN ('a', 'b', 'c', 'd'), false)
  AND coalesce(Assortment IN ('a', 'b', 'c'), false)
  AND coalesce(Promo2 IN (0, 1), false)
  AND coalesce(CompetitionOpenSinceMonth BETWEEN 1 AND 12, true)
  AND coalesce(Promo2SinceWeek BETWEEN 1 AND 53, true)
  AND coalesce(CompetitionDistance >= 0, true)
"""
)

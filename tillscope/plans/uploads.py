"""Analyses of the CSV uploads: parsed daily rows, parsed store rows, rejects, and
the day table that uploads and reports make together.

Each parses the kind of files it needs, writes its table and the quarantine of
unparsable lines into a fresh folder under the shared folder, and returns the
table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import iso_weekday
from tillscope.operators.current import latest_per_key, sorting_tasks, split_reports
from tillscope.operators.merge import (
    DEFAULT_BUCKETS,
    PARTITION_COLUMNS,
    read_by_rows,
    read_partitioned,
    with_partitions,
    write_partitioned,
)
from tillscope.sources import read_csv_uploads, read_store_day_reports, table_path
from tillscope.sources.csv_uploads import ParsedUploads, parse_daily_uploads, parse_store_uploads, write_rejects
from tillscope.sources.tables import DAY_COLUMNS
from tillscope.workspace import new_run_dir

# What decides between rows of one store-day: the arrival, then a report before an
# upload, then the greater id and the greater line number.
ARRIVAL_ORDER = ["arrived_at", "source_rank", "source_id", "line_no"]


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_csv_uploads(spark, table_path(data_dir, "csv_uploads"))


def _written(spark: SparkSession, parsed: ParsedUploads) -> DataFrame:
    """The parsed rows, written together with their rejects and read back."""
    out = new_run_dir(spark, "csv_uploads")
    parsed.rows.write.parquet(f"{out}/rows")
    parsed.rejects.write.parquet(f"{out}/upload_rejects")
    return spark.read.parquet(f"{out}/rows")


def parse_daily_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store-day rows of the valid lines of uploaded daily files."""
    return _written(spark, parse_daily_uploads(_uploads(spark, data_dir)))


def parse_store_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store rows of the valid lines of uploaded store files."""
    return _written(spark, parse_store_uploads(_uploads(spark, data_dir)))


def csv_upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of the uploads that cannot be parsed, written as the quarantine table."""
    path = f"{new_run_dir(spark, 'csv_uploads')}/upload_rejects"
    write_rejects(_uploads(spark, data_dir), path)
    return spark.read.parquet(path)


def combine_days(reports: DataFrame, uploads: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per store and day of valid ``reports`` and parsed ``uploads``: the one that arrived last.

    The choice depends on the rows alone, so uploads merged again or in another
    order give the same table.  With ``buckets`` the rows also have their partition columns
    and are dealt out by them, ready to be written.
    """
    measures = [c for c in DAY_COLUMNS if c != "DayOfWeek"]
    reported = reports.select(
        *measures,
        F.col("received_at").alias("arrived_at"),
        F.lit(1).alias("source_rank"),
        F.col("report_id").alias("source_id"),
        F.lit(0).alias("line_no"),
    )
    uploaded = uploads.select(
        *measures,
        F.col("uploaded_at").alias("arrived_at"),
        F.lit(0).alias("source_rank"),
        F.col("upload_id").alias("source_id"),
        "line_no",
    )
    rows, places, tasks = reported.unionByName(uploaded), [], None
    if buckets is not None:
        tasks = sorting_tasks(rows.sparkSession, rows.count())
        rows, places = with_partitions(rows, "Date", "Store", buckets), PARTITION_COLUMNS
    latest = latest_per_key(rows, [*places, "Store", "Date"], ARRIVAL_ORDER, by_range=bool(places), partitions=tasks)
    return latest.withColumn("DayOfWeek", iso_weekday("Date")).select(
        *DAY_COLUMNS,
        F.when(F.col("source_rank") == 1, "report").otherwise("upload").alias("source"),
        "arrived_at",
        *places,
    )


def write_combined_days(spark: SparkSession, data_dir: str, out_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Job: write the combined day table and the quarantine of uploaded rows under ``out_dir``.

    Uploaded rows follow the value rules of reports, but may lack their weekday.
    Returns the written table.
    """
    reports, _ = split_reports(read_store_day_reports(spark, table_path(data_dir, "store_day_reports")))
    uploads, quarantine = split_reports(parse_daily_uploads(_uploads(spark, data_dir)).rows, weekday_required=False)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/upload_quarantine")
    days = combine_days(reports, uploads, buckets)
    with read_by_rows(spark, reports):
        write_partitioned(days, f"{out_dir}/combined_days", together=True)
    return read_partitioned(spark, f"{out_dir}/combined_days", days.schema)


def merge_uploaded_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete day table of the report feed and the uploaded files, written and read back."""
    return write_combined_days(spark, data_dir, new_run_dir(spark, "merge_uploaded_store_days"))

"""Store attributes as they were known on each day.

The store master tells only what holds now.  Stores also upload their attributes from
time to time; with these, an analysis of a past day need not use what was learned later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.as_of import attach_as_of
from tillscope.operators.current import latest_per_key, split_master
from tillscope.plans.panel import day_table
from tillscope.sources import MASTER_COLUMNS, read_csv_uploads, read_store_master, table_path
from tillscope.sources.csv_uploads import parse_store_uploads
from tillscope.workspace import new_run_dir

ATTRIBUTES = [c for c in MASTER_COLUMNS if c != "Store"]


def attributes_by_day(uploads: DataFrame) -> DataFrame:
    """Last upload of each store and calendar day: (Store, Date, known), known with all attributes and their time."""
    dated = uploads.withColumn("Date", F.to_date("uploaded_at"))
    latest = latest_per_key(dated, ["Store", "Date"], ["uploaded_at", "upload_id", "line_no"])
    known = F.struct(*ATTRIBUTES, F.col("uploaded_at").alias("attributes_at"))
    return latest.select("Store", "Date", known.alias("known"))


def date_attributes(days: DataFrame, uploads: DataFrame, master: DataFrame) -> DataFrame:
    """``days`` with the store attributes last uploaded on or before their Date.

    Days before a store's first upload have its ``master`` row, without a time.  All
    attributes come from one row, nulls included.
    """
    now = F.struct(*ATTRIBUTES, F.lit(None).cast("timestamp_ntz").alias("attributes_at"))
    dated = attach_as_of(days, attributes_by_day(uploads), "Store", "Date", "known")
    dated = dated.join(master.select("Store", now.alias("now")), "Store", "left")
    return dated.withColumn("known", F.coalesce("known", "now")).select(*days.columns, "known.*")


def write_dated_attributes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Job: write the days with dated attributes, and the quarantine of uploaded rows, under ``out_dir``.

    Uploaded rows follow the value rules of the store master but may lack any value.
    Returns the written table.
    """
    parsed = parse_store_uploads(read_csv_uploads(spark, table_path(data_dir, "csv_uploads"))).rows
    uploads, quarantine = split_master(parsed, values_required=False)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/upload_quarantine")
    master, _ = split_master(read_store_master(spark, table_path(data_dir, "store_master")))
    days = day_table(spark, data_dir, measures=["Sales", "Customers", "Open"]).select(
        "Store", "Date", "Sales", "Customers", "Open"
    )
    table = date_attributes(days, uploads, master)
    table.write.mode("overwrite").parquet(f"{out_dir}/dated_days")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/dated_days")


def store_days_with_dated_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store-day with the store attributes known on that day."""
    return write_dated_attributes(spark, data_dir, new_run_dir(spark, "store_days_with_dated_attributes"))

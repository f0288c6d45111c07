"""Streaming jobs over the report feed.

Every job reads the feed with ``readStream`` and handles each micro-batch in
``foreachBatch`` by merging it into month-partitioned tables (see
``tillscope.operators.merge``).  The merges keep the latest report per key, so
they are idempotent: when a job stops and restarts from its checkpoint, the
batch that was in flight is replayed and merged again without double
counting.  No watermark is used, because reports may arrive months late and
none may be dropped; the state that grows is the tables themselves, which
live in the shared folder, not in executor memory.

Derived tables (monthly totals, panel, arrival monitoring) are recomputed for
the (month, key bucket) partitions a batch touched, from the merged table, so
a correction replaces the earlier value instead of adding to it, and a batch
of late reports rewrites only the small slices it falls into.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators.current import split_reports
from tillscope.operators.merge import (
    DEFAULT_BUCKETS,
    PARTITION_COLUMNS,
    path_exists,
    read_partitioned,
    replace_partitions,
    restrict_to,
    upsert_partitions,
    with_partition_fields,
    with_partitions,
)
from tillscope.plans.ingest import day_table_schema, merge_reports
from tillscope.plans.panel import PANEL_COLUMNS, build_panel, sent_if_few
from tillscope.sources import REPORT_SCHEMA


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming job under its output folder, and its tables' bucket count."""

    root: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def day_table(self) -> str:
        return f"{self.root}/day_table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/report_quarantine"

    def staging(self, table: str, batch_id: int) -> str:
        return f"{self.root}/_staging/{table}/batch_id={batch_id}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The stream source lists a folder or a glob.  A trailing ``[x]`` character
    class turns the path into a glob that matches exactly that file or folder.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_report_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The report feed at ``path`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _merge_day_batch(spark: SparkSession, layout: StreamLayout, batch: DataFrame, batch_id: int) -> list[str]:
    _, quarantine = split_reports(batch)
    quarantine.write.mode("overwrite").parquet(f"{layout.quarantine}/batch_id={batch_id}")
    return merge_reports(
        spark,
        layout.day_table,
        batch,
        staging=layout.staging("day_table", batch_id),
        buckets=layout.buckets,
    )


def _touched_days(spark: SparkSession, layout: StreamLayout, touched: list) -> DataFrame:
    days = spark.read.schema(day_table_schema(False)).parquet(layout.day_table)
    return restrict_to(spark, days, touched)


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    layout: StreamLayout,
    handler: Callable[[SparkSession, StreamLayout, DataFrame, int], None],
    available_now: bool = True,
    output_mode: str = "append",
):
    """Start ``handler`` on every micro-batch of ``stream`` with the layout's checkpoint.

    With ``available_now`` the call returns once everything available has been
    processed; otherwise the running query is returned.
    """
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: handler(spark, layout, df, bid))
        .outputMode(output_mode)
        .option("checkpointLocation", layout.checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# ---------------------------------------------------------------- handlers


def day_table_handler(spark: SparkSession, layout: StreamLayout, batch: DataFrame, batch_id: int) -> None:
    """Merge the batch into the day table."""
    _merge_day_batch(spark, layout, batch, batch_id)


def monthly_sales_handler(spark: SparkSession, layout: StreamLayout, batch: DataFrame, batch_id: int) -> None:
    """Merge the batch, then recompute the store-month totals of the partitions it touched."""
    touched = _merge_day_batch(spark, layout, batch, batch_id)
    if not touched:
        return
    days = _touched_days(spark, layout, touched)
    monthly = days.groupBy(
        "Store", F.year("Date").alias("year"), F.month("Date").alias("month"), *PARTITION_COLUMNS
    ).agg(
        F.coalesce(F.sum("Sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count(F.when(F.col("Open") == 1, 1)).alias("n_open_days"),
    )
    replace_partitions(monthly, layout.table("monthly_store_sales"), together=False)


def sales_panel_handler_for(stores: DataFrame):
    """Handler that keeps the panel current, joining merged days to ``stores``."""
    store_rows, sent = sent_if_few(stores)

    def handler(spark: SparkSession, layout: StreamLayout, batch: DataFrame, batch_id: int) -> None:
        touched = _merge_day_batch(spark, layout, batch, batch_id)
        if not touched:
            return
        days = _touched_days(spark, layout, touched)
        rows = with_partitions(
            build_panel(days.drop(*PARTITION_COLUMNS), store_rows), "Date", "Store", layout.buckets
        )
        replace_partitions(rows, layout.table("sales_panel"), together=sent)

    return handler


RECEIPT_SCHEMA = with_partition_fields(
    T.StructType(
        [
            T.StructField("report_id", T.LongType()),
            T.StructField("Date", T.DateType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("received_date", T.DateType()),
        ]
    )
)


def lateness_handler(spark: SparkSession, layout: StreamLayout, batch: DataFrame, batch_id: int) -> None:
    """Record each report once (by report_id), then recompute the touched arrival partitions.

    Receipts are partitioned by arrival month and report_id bucket.  The
    monitoring table holds, per arrival day and bucket, the counts and the
    longest lag of that bucket's reports; buckets split the report ids, so the
    day's figures are the sums (and the maximum) over its buckets.
    """
    receipts = batch.select(
        "report_id", "Date", "received_at", F.to_date("received_at").alias("received_date")
    )
    receipts_table = layout.table("receipts")
    touched = upsert_partitions(
        spark,
        receipts_table,
        receipts,
        keys=["report_id"],
        order=["received_at"],
        date_col="received_date",
        bucket_col="report_id",
        buckets=layout.buckets,
        staging=layout.staging("receipts", batch_id),
    )
    if not touched:
        return
    logged = restrict_to(spark, spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_table), touched)
    lag = F.datediff(F.col("received_date"), F.col("Date"))
    parts = logged.withColumn("_lag", lag).groupBy("received_date", *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("_lag").isin(0, 1), 1)).alias("n_on_time"),
        F.count(F.when(F.col("_lag") > 1, 1)).alias("n_late"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
    replace_partitions(parts, layout.table("report_lateness"), together=False)


# ---------------------------------------------------------------- results


def read_day_table(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_partitioned(spark, layout.day_table, day_table_schema(False))


MONTHLY_SALES_SCHEMA = with_partition_fields(
    T.StructType(
        [
            T.StructField("Store", T.LongType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("total_sales", T.LongType()),
            T.StructField("n_open_days", T.LongType()),
        ]
    )
)

LATENESS_PARTS_SCHEMA = with_partition_fields(
    T.StructType(
        [
            T.StructField("received_date", T.DateType()),
            T.StructField("n_reports", T.LongType()),
            T.StructField("n_on_time", T.LongType()),
            T.StructField("n_late", T.LongType()),
            T.StructField("max_lag_days", T.IntegerType()),
        ]
    )
)


def read_table(spark: SparkSession, layout: StreamLayout, name: str, schema: T.StructType) -> DataFrame:
    return read_partitioned(spark, layout.table(name), schema)


def read_lateness(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Arrival monitoring per day: the per-bucket figures added up."""
    parts = read_partitioned(spark, layout.table("report_lateness"), LATENESS_PARTS_SCHEMA)
    return parts.groupBy("received_date").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_on_time").alias("n_on_time"),
        F.sum("n_late").alias("n_late"),
        F.max("max_lag_days").alias("max_lag_days"),
    )


def read_panel_table(spark: SparkSession, layout: StreamLayout, panel_schema: T.StructType) -> DataFrame:
    path = layout.table("sales_panel")
    if not path_exists(spark, path):
        return spark.createDataFrame([], panel_schema)
    return read_partitioned(spark, path, with_partition_fields(panel_schema)).select(*PANEL_COLUMNS)

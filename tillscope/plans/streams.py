"""Streaming analyses: each runs its stream over the report feed and returns its table.

The stream runs with an available-now trigger, so the call returns when the whole
feed has been processed; the returned DataFrame reads the table the stream keeps
current.  ``folder`` holds the table and the checkpoint: a later call with the same
folder goes on where the last one ended, however it ended.  Without it the stream
gets a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.merge import read_by_rows
from tillscope.plans.panel import panel, stores
from tillscope.sources import read_store_day_reports, table_path
from tillscope.streaming.jobs import (
    MONTHLY_SALES_SCHEMA,
    StreamLayout,
    day_table_handler,
    lateness_handler,
    monthly_sales_handler,
    read_day_table,
    read_lateness,
    read_panel_table,
    read_report_stream,
    read_table,
    run_stream,
    sales_panel_handler_for,
)
from tillscope.streaming.silences import read_alerts, silences_handler, store_silences
from tillscope.workspace import new_run_dir


#: Files of the feed in one micro-batch of the alerts, so that a long backlog comes in parts.
FILES_PER_BATCH = 200


def _layout(spark: SparkSession, name: str, folder: str | None) -> StreamLayout:
    return StreamLayout(folder or new_run_dir(spark, name))


def _reports(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The report feed; without ``files_per_batch`` a backlog comes as one batch.

    A merge rewrites the table partitions that its batch touches.  Each part of a long backlog
    may touch all of them, so merging it in parts would write the table again and again.
    """
    return read_report_stream(spark, table_path(data_dir, "store_day_reports"), files_per_batch)


def _merge_feed(spark: SparkSession, data_dir: str, layout: StreamLayout, handler: Callable[..., None]) -> None:
    """Run a stream whose ``handler`` merges the report feed, read by as many tasks as its rows need."""
    with read_by_rows(spark, read_store_day_reports(spark, table_path(data_dir, "store_day_reports"))):
        run_stream(spark, _reports(spark, data_dir), layout, handler)


def stream_store_day_reports(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Day table kept current by a stream of the report feed."""
    layout = _layout(spark, "stream_store_day_reports", folder)
    _merge_feed(spark, data_dir, layout, day_table_handler)
    return read_day_table(spark, layout)


def stream_monthly_store_sales(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store-month sales totals and open days kept current by a stream."""
    layout = _layout(spark, "stream_monthly_store_sales", folder)
    _merge_feed(spark, data_dir, layout, monthly_sales_handler)
    return read_table(spark, layout, "monthly_store_sales", MONTHLY_SALES_SCHEMA)


def stream_report_lateness(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-arrival-day report monitoring kept current by a stream."""
    layout = _layout(spark, "stream_report_lateness", folder)
    _merge_feed(spark, data_dir, layout, lateness_handler)
    return read_lateness(spark, layout)


def stream_sales_panel(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The panel kept current by a stream of reports joined to the store master."""
    layout = _layout(spark, "stream_sales_panel", folder)
    store_rows = stores(spark, data_dir)
    _merge_feed(spark, data_dir, layout, sales_panel_handler_for(store_rows))
    return read_panel_table(spark, layout, panel(spark, data_dir).schema)


def silent_store_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One alert for each time that a store reported no new day for more than a week, written as a table."""
    layout = _layout(spark, "silent_store_alerts", folder)
    reports = _reports(spark, data_dir, FILES_PER_BATCH)
    run_stream(spark, store_silences(reports), layout, silences_handler, output_mode="update")
    alerts = read_alerts(spark, layout)
    alerts.write.mode("overwrite").parquet(layout.table("alerts"))
    return spark.read.schema(alerts.schema).parquet(layout.table("alerts"))

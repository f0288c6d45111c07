"""Each report goes through a single shuffle, and fits work on lists that repeated days do not lengthen."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.fixtures import report_rows, write_tables
from tillscope.operators import current, merge
from tillscope.operators.current import latest_per_key
from tillscope.operators.quality import null_counts
from tillscope.plans import forecast, ingest, panel, quality, streams, uploads
from tillscope.sources import REPORT_SCHEMA, read_store_day_reports, table_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up sales of two stores on 100 days, the same on each weekday."""
    first = dt.date(2014, 1, 6)
    days = [
        (store, (first + dt.timedelta(i)).isoformat(), 100 * store * (1 + i % 7), 10, 1, 0, 0)
        for store in (1, 2)
        for i in range(100)
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("days")), reports=report_rows(days))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_rows_take_one_shuffle(spark, folder):
    reports = read_store_day_reports(spark, table_path(folder, "store_day_reports"))
    days, _ = ingest.resolve_day_rows(reports, with_count=True, buckets=4)
    assert plan(days).count("Exchange") == 1
    assert days.count() == 200


def test_repeated_reports_take_one_shuffle_and_are_not_multiplied(spark, folder):
    found = plan(quality.duplicate_store_day_reports(spark, folder))
    assert found.count("Exchange") == 1 and "Expand" not in found


def test_bare_store_days_are_spread_over_all_tasks(spark, folder):
    """Otherwise adaptive execution joins them into few tasks, each with a large table of keys."""
    days = panel.day_table(spark, folder, measures=[])
    assert days.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_merge_shuffles_the_rows_once(spark, scratch, monkeypatch):
    plans = []
    write = merge._write

    def seen(df, path, dynamic, together):
        plans.append(plan(df))
        assert together
        write(df, path, dynamic, together)

    monkeypatch.setattr(merge, "_write", seen)
    rows = [(i % 5, dt.date(2015, 1, 1 + i % 5), i) for i in range(20)]
    rows = spark.createDataFrame(rows, "k long, d date, t long")
    merge.upsert_partitions(spark, f"{scratch}/table", rows, ["k"], ["t"], "d", "k")
    assert [p.count("Exchange") for p in plans] == [1, 0]
    got = merge.read_partitioned(spark, f"{scratch}/table", merge.with_partition_fields(rows.schema)).collect()
    assert sorted((r.k, r.t) for r in got) == [(i, 15 + i) for i in range(5)]


@pytest.mark.parametrize("many", [0, 1000])
def test_distinct_values_are_counted_column_by_column(spark, many):
    rows = [(i, i % 3 or None, "x") for i in range(50)] * 2
    counts = null_counts(spark.createDataFrame(rows, "a long, b int, c string"), many)
    assert "Expand" not in plan(counts)
    assert sorted(map(tuple, counts.collect())) == [(0, "a", 100, 0, 50), (1, "b", 100, 34, 2), (2, "c", 100, 0, 1)]


def test_latest_row_of_each_key_by_range(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("t"))
    got = latest_per_key(rows, ["k"], ["t"], by_range=True, partitions=3).collect()
    assert sorted(map(tuple, got)) == sorted((t % 7, t) for t in range(93, 100))


def test_trees_learn_from_kinds_of_day(spark, folder):
    """100 days of a store have 7 weekdays in at most 4 months; the forecast still follows the weekday."""
    rows = forecast.checkpointed_rows(panel.panel(spark, folder, forecast.MODEL_MEASURES))
    model = forecast.fit_baseline(rows)
    examples = forecast.tree_examples(model, rows)
    assert examples.count() <= 2 * 7 * 4 and examples.agg(F.sum("n")).first()[0] == 200
    fitted = forecast.fit_trees(examples, 3, 5)
    assert forecast.overall_smape(forecast.predict_trees(fitted, model, rows)) < 5


def test_baseline_has_the_mean_ratio_of_each_weekday(spark, folder):
    rows = forecast.checkpointed_rows(panel.panel(spark, folder, forecast.MODEL_MEASURES))
    got = {r.Store: r for r in forecast.fit_baseline(rows)["stores"].collect()}
    sales = [1 + i % 7 for i in range(100)]
    level = sum(sales) / 100
    for store in (1, 2):
        assert got[store].level == pytest.approx(100 * store * level)
        assert got[store].f_week == {d: pytest.approx(d / level) for d in range(1, 8)}



def test_days_are_summed_up_once_for_several_periods(spark, folder):
    rows = forecast.reported_rows(spark, folder)
    cut = dt.date(2014, 2, 3)
    early, whole = forecast.histories(rows, [cut, None])
    assert "Exchange" not in plan(early) + plan(whole)
    for found, days in ((early, rows.where(F.col("Date") < F.lit(cut))), (whole, rows)):
        assert_same_rows(forecast.kinds_of_day(found).collect(), forecast.kinds_of_day(days).collect())
    assert forecast.kinds_of_day(early).agg(F.sum("n")).first()[0] == 2 * 28


def test_days_of_a_store_come_together_when_reports_are_resolved(spark, folder):
    days = panel.day_table(spark, folder, measures=forecast.MODEL_MEASURES, by_store=True)
    assert plan(days.groupBy("Store").agg(F.sum("Sales"))).count("Exchange") == 1
    assert days.count() == 200


def test_days_of_reports_and_uploads_take_one_shuffle(spark, folder):
    reports = read_store_day_reports(spark, table_path(folder, "store_day_reports"))
    lines = reports.limit(0).withColumns({"uploaded_at": F.col("received_at"), "upload_id": F.col("report_id"), "line_no": F.lit(1)})
    days = uploads.combine_days(reports, lines, buckets=4)
    assert plan(days).count("Exchange") == 1
    assert days.count() == 200


def test_a_long_backlog_is_merged_at_once(spark, scratch):
    """Each of the many files touches the same table partition."""
    data = write_tables(spark, f"{scratch}/data", reports=[])
    feed = table_path(data, "store_day_reports")
    days = [(1, f"2015-01-{1 + i % 28:02d}", 100 + i, 10, 1, 0, 0) for i in range(201)]
    part = spark.createDataFrame(report_rows(days), REPORT_SCHEMA)
    part.repartition(201).write.option("maxRecordsPerFile", 1).mode("append").parquet(feed)
    out = f"{scratch}/stream"
    assert streams.stream_store_day_reports(spark, data, folder=out).count() == 28
    assert [p.name for p in Path(f"{out}/report_quarantine").iterdir()] == ["batch_id=0"]


def test_merges_have_tasks_for_their_rows_and_not_only_their_bytes(spark, folder, scratch, monkeypatch):
    """Repeated days take few bytes, so the 200 rows would come to a few tasks."""
    monkeypatch.setattr(current, "ROWS_PER_TASK", 2)
    setting, tasks, replace = "spark.sql.files.minPartitionNum", [], merge.replace_partitions

    def seen(df, path):
        tasks.append(int(spark.conf.get(setting)))
        replace(df, path)

    monkeypatch.setattr(merge, "replace_partitions", seen)
    reports = read_store_day_reports(spark, table_path(folder, "store_day_reports"))
    for _ in range(2):
        ingest.merge_reports(spark, f"{scratch}/table", reports)
    assert tasks == [100, 200]
    assert spark.conf.get(setting, None) is None
    assert merge.read_partitioned(spark, f"{scratch}/table", ingest.day_table_schema(False)).count() == 200


def test_streams_read_the_feed_by_tasks_for_its_rows(spark, folder, monkeypatch):
    """A task with too many rows would sort them on disk before it deals them out."""
    monkeypatch.setattr(current, "ROWS_PER_TASK", 2)
    tasks, handler = [], streams.lateness_handler

    def seen(spark, layout, batch, batch_id):
        tasks.append(batch.rdd.getNumPartitions())
        handler(spark, layout, batch, batch_id)

    monkeypatch.setattr(streams, "lateness_handler", seen)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = streams.stream_report_lateness(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(tasks) == 1 and tasks[0] >= 100
    assert_same_rows(got, quality.report_lateness_by_day(spark, folder).collect())


def test_day_rows_have_tasks_for_their_number(spark, folder, monkeypatch):
    monkeypatch.setattr(current, "ROWS_PER_TASK", 2)
    reports = read_store_day_reports(spark, table_path(folder, "store_day_reports"))
    days, _ = ingest.resolve_day_rows(reports, with_count=False, buckets=4)
    assert days.rdd.getNumPartitions() == 100
    assert days.count() == 200


def test_panel_is_written_by_tasks_for_its_rows(spark, folder, scratch, monkeypatch):
    monkeypatch.setattr(current, "ROWS_PER_TASK", 2)
    tasks, write = [], panel.write_partitioned

    def seen(df, path, together):
        tasks.append(df.rdd.getNumPartitions())
        write(df, path, together)

    monkeypatch.setattr(panel, "write_partitioned", seen)
    path = panel.write_panel_table(spark, folder, scratch)
    assert tasks == [100]
    assert spark.read.parquet(path).count() == spark.read.parquet(path).select("Store", "Date").distinct().count() > 0

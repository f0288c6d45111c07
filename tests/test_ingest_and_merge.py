"""Day-table resolution, validation, partitioned merges and the streaming jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.fixtures import write_tables
from tillscope.operators import merge
from tillscope.operators.current import split_master, split_reports
from tillscope.operators.merge import read_partitioned
from tillscope.plans import ingest
from tillscope.plans.quality import lateness_by_day
from tillscope.sources import MASTER_SCHEMA, REPORT_SCHEMA, read_store_day_reports, table_path
from tillscope.streaming.jobs import (
    StreamLayout,
    day_table_handler,
    lateness_handler,
    read_day_table,
    read_lateness,
    read_report_stream,
    run_stream,
)

D = dt.date(2014, 3, 3)  # a Monday


def at(hour: int, day: dt.date = D) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, 0))


# Made-up reports: a repeated delivery, a later correction, intraday running
# totals of a live store, a tie on received_at, and rule-breaking rows.
REPORTS = [
    (1, 10, 1, D, 100, 10, 1, 0, "0", 0, at(21)),
    (1, 10, 1, D, 100, 10, 1, 0, "0", 0, at(21)),
    (2, 10, 1, D, 120, 12, 1, 0, "0", 0, at(23)),
    (3, 1001, 1, D, 50, 5, 1, 1, None, 0, at(12)),
    (4, 1001, 1, D, 90, 9, 1, 1, None, 0, at(15)),
    (5, 1001, 1, D, 140, 14, 1, 1, None, 0, at(20)),
    (6, 20, 1, D, 70, 7, 1, 0, "a", 1, at(22)),
    (7, 20, 1, D, 75, 8, 1, 0, "a", 1, at(22)),
    (8, 30, 2, D, 10, 1, 1, 0, "0", 0, at(22)),
    (9, 30, 1, D, -5, 1, 1, 0, "0", 0, at(22)),
    (10, 30, 1, D, 10, 1, 2, 0, "0", 0, at(22)),
    (11, 30, 1, D, 10, 1, 1, 0, "x", 0, at(22)),
    (12, 40, 1, D, None, None, None, None, None, None, at(9, D + dt.timedelta(days=40))),
]


def test_latest_valid_report_wins(spark):
    valid, bad = split_reports(spark.createDataFrame(REPORTS, REPORT_SCHEMA))
    days, _ = ingest.resolve_day_rows(spark.createDataFrame(REPORTS, REPORT_SCHEMA))
    got = {r.Store: r for r in days.collect()}
    assert (got[10].Sales, got[10].n_reports, got[10].report_id) == (120, 2, 2)
    assert (got[1001].Sales, got[1001].n_reports, got[1001].StateHoliday) == (140, 3, None)
    assert (got[20].report_id, got[20].Sales) == (7, 75)
    assert 30 not in got
    assert got[40].Sales is None and got[40].Open is None
    reasons = sorted(r.reason for r in bad.collect())
    assert len(reasons) == 4 and all(reasons)


def test_resolution_ignores_input_order(spark):
    df = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    a, _ = ingest.resolve_day_rows(df)
    b, _ = ingest.resolve_day_rows(df.repartition(7, F.rand(1)).orderBy(F.rand(2)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_master_validation(spark):
    rows = [
        (1, "a", "a", float("nan"), 3, 2010, 0, None, None, None),
        (1, "a", "a", float("nan"), 3, 2010, 0, None, None, None),
        (2, "e", "a", 10.0, None, None, 0, None, None, None),
        (3, "b", "c", -1.0, None, None, 1, 60, 2012, "Jan,Apr,Jul,Oct"),
        (4, "b", "c", 5.0, 13, None, 1, 10, 2012, "Jan,Apr,Jul,Oct"),
    ]
    valid, bad = split_master(spark.createDataFrame(rows, MASTER_SCHEMA))
    kept = valid.collect()
    assert [(r.Store, r.CompetitionDistance) for r in kept] == [(1, None)]
    assert sorted(r.Store for r in bad.collect()) == [2, 3, 4]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_equals_full_ingest_and_is_idempotent(spark, sample_dir):
    full = ingest.ingest_store_day_reports(spark, sample_dir).drop("n_reports")
    merged = ingest.upsert_store_days_frame(spark, sample_dir, repeat=True)
    assert _same(merged, full)


def test_merge_in_pieces_in_any_order(spark, sample_dir, scratch):
    reports = read_store_day_reports(spark, table_path(sample_dir, "store_day_reports"))
    pieces = [reports.where(F.col("report_id") % 3 == k) for k in range(3)]
    expected = ingest.resolve_day_rows(reports, with_count=False)[0]
    for name, order in (("forward", [0, 1, 2]), ("backward", [2, 1, 0, 2])):
        table = f"{scratch}/{name}"
        for k in order:
            ingest.merge_reports(spark, table, pieces[k])
        got = read_partitioned(spark, table, ingest.day_table_schema(False))
        assert _same(got, expected)


def _split_feed(spark, sample_dir, folder, n_files=4):
    reports = read_store_day_reports(spark, table_path(sample_dir, "store_day_reports"))
    files = []
    for k in range(n_files):
        path = f"{folder}/part{k}.parquet"
        reports.where(F.col("report_id") % n_files == k).coalesce(1).write.parquet(path)
        files.append(path)
    return reports, files


def test_stream_restarts_from_checkpoint(spark, sample_dir, scratch):
    reports, files = _split_feed(spark, sample_dir, f"{scratch}/parts")
    source = f"{scratch}/feed"
    layout = StreamLayout(f"{scratch}/job")
    # First run sees half of the files, then stops.
    for path in files[:2]:
        spark.read.parquet(path).write.mode("append").parquet(source)
    run_stream(spark, read_report_stream(spark, source, max_files_per_trigger=1), layout, day_table_handler)
    # The rest arrives, with a repeated delivery of an early file; the job resumes.
    for path in files[2:] + files[:1]:
        spark.read.parquet(path).write.mode("append").parquet(source)
    run_stream(spark, read_report_stream(spark, source, max_files_per_trigger=1), layout, day_table_handler)
    expected = ingest.resolve_day_rows(reports, with_count=False)[0]
    assert _same(read_day_table(spark, layout), expected)


def test_lateness_stream_counts_repeats_once(spark, sample_dir, scratch):
    reports, files = _split_feed(spark, sample_dir, f"{scratch}/parts", n_files=3)
    source = f"{scratch}/feed"
    layout = StreamLayout(f"{scratch}/job")
    for path in files + files[1:2]:
        spark.read.parquet(path).write.mode("append").parquet(source)
    run_stream(spark, read_report_stream(spark, source, max_files_per_trigger=1), layout, lateness_handler)
    got = read_lateness(spark, layout)
    assert _same(got, lateness_by_day(reports))


def test_stream_reads_a_table_stored_as_one_folder(spark, scratch):
    folder = write_tables(spark, scratch)
    layout = StreamLayout(f"{scratch}/job")
    run_stream(spark, read_report_stream(spark, table_path(folder, "store_day_reports")), layout, day_table_handler)
    assert read_day_table(spark, layout).count() == 20


def test_merge_interrupted_while_replacing_can_be_run_again(spark, data_root, scratch, monkeypatch):
    """The first attempt dies when a single row of the rewritten partitions is in place."""
    reports = read_store_day_reports(spark, f"{data_root}/sf0.001/store_day_reports.parquet")
    first, later = reports.where("report_id % 3 != 0"), reports.where("report_id % 3 = 0")
    tables = [f"{scratch}/{name}/day_table" for name in ("whole", "interrupted")]
    for table in tables:
        ingest.merge_reports(spark, table, first)
    ingest.merge_reports(spark, tables[0], later)

    replace = merge.replace_partitions

    def die(df, path):
        replace(df.where("date_month = '2014-03'").limit(1), path)
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(merge, "replace_partitions", die)
        with pytest.raises(RuntimeError):
            ingest.merge_reports(spark, tables[1], later)
    broken = read_partitioned(spark, tables[1], ingest.day_table_schema(False)).count()
    ingest.merge_reports(spark, tables[1], later)
    whole, mended = (read_partitioned(spark, t, ingest.day_table_schema(False)).collect() for t in tables)
    assert broken < len(whole)
    assert_same_rows(mended, whole)

"""Column names and order of written tables, parameters of the analyses, and restarts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.fixtures import report_rows, write_tables
from tillscope.operators.summaries import describe
from tillscope.plans import competition, density, forecast, ingest, panel, quality, streams, summaries, uploads
from tillscope.sources import REPORT_SCHEMA
from tillscope.sources.csv_uploads import clean_line

DAY = ["Store", "Date", "DayOfWeek", "Sales", "Customers", "Open", "Promo", "StateHoliday", "SchoolHoliday"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


def test_date_comes_before_weekday(spark, folder):
    assert panel.panel(spark, folder).columns[:9] == DAY
    assert ingest.ingest_store_day_reports(spark, folder).columns[:9] == DAY
    profile = quality.column_profile(spark, folder).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in profile[:3]] == [
        ("Store", "bigint"),
        ("Date", "date"),
        ("DayOfWeek", "int"),
    ]


def test_window_length_and_keys_are_parameters(spark, folder):
    five, four = (competition.competitor_impact(spark, folder, **p).where("Store = 1").first() for p in ({"periods": 5}, {}))
    assert five.mean_sales_4m_before != four.mean_sales_4m_before
    assert competition.competitor_impact_with_month(spark, folder, periods=1).count() > 0
    phases = competition.impact_timelines(spark, folder, periods=1).where("phase = 'before' and Store = 1")
    assert phases.count() == 1
    day = dt.date(2013, 12, 2)
    assert [r.Date for r in quality.imputed_spot_check(spark, folder, keys=[(4, day)]).collect()] == [day]


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "line string")
    assert [r[0] for r in lines.select(clean_line(F.col("line"))).collect()] == ["a", "a\r", "a"]


def test_rejects_are_read_from_a_written_table(spark, data_root):
    rejects = uploads.csv_upload_rejects(spark, f"{data_root}/sf0.001")
    assert any("upload_rejects" in f for f in rejects.inputFiles())


def test_counted_values_give_the_same_summary(spark):
    rows = [("a", 3), ("a", 3), ("a", 8), ("a", None), ("b", 5), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    for by in ([], ["k"]):
        counted, direct = (describe(df, "v", by=by, few_groups=few).collect() for few in (True, False))
        assert_same_rows(counted, direct)
    assert_same_rows(describe(df.limit(0), "v").collect(), describe(df.limit(0), "v", few_groups=False).collect())


def _curves(values: dict[str, list[float]]) -> dict[tuple[str, int], float]:
    """Direct evaluation of the densities of the groups' values on their grids."""
    total, found = sum(map(len, values.values())), {}
    for group, v in values.items():
        if len(v) > 1 and np.std(v) > 0:
            h = np.std(v, ddof=1) * len(v) ** -0.2
            x = np.linspace(min(v) - 3 * h, max(v) + 3 * h, 200)
            y = np.exp(-0.5 * ((x[:, None] - np.array(v)) / h) ** 2).sum(1) / (total * h * np.sqrt(2 * np.pi))
            found |= {(group, i): d for i, d in enumerate(y)}
    return found


@pytest.mark.parametrize("name", ["sales", "approx_sales", "distance"])
def test_densities_match_a_direct_evaluation(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    rows = panel.open_days(panel.panel(spark, folder)).select("StoreType", "Sales")
    if name == "distance":
        rows = summaries.store_competition_distance(spark, folder).select("StoreType", "CompetitionDistance")
    values: dict[str, list[float]] = {}
    for group, value in rows.collect():
        if value is not None:
            values.setdefault(group, []).append(value)
    got = getattr(density, f"{name}_density_by_store_type")(spark, folder).collect()
    want = _curves(values)
    assert {(r.StoreType, r.grid_index) for r in got} == set(want)
    near = 0.01 * max(want.values()) if name == "approx_sales" else 1e-12
    assert all(abs(r.density - want[r.StoreType, r.grid_index]) <= near for r in got)


def test_missing_promotion_keeps_what_is_left_to_explain(spark):
    """Made-up sales: holidays sell double, and their promotion flag is missing."""
    start = dt.date(2015, 1, 5)
    rows = []
    for i in range(140):
        holiday = i % 10 == 0
        rows.append((1, start + dt.timedelta(i), 1, "a", 1, None if holiday else 0, "a" if holiday else "0", 0, 1, 200 if holiday else 100))
    kinds = (
        "Store long, Date date, DayOfWeek int, StoreType string, month int, Promo int, StateHoliday string,"
        " SchoolHoliday int, Open int, Sales long"
    )
    train = spark.createDataFrame(rows, kinds)
    model = forecast.fit_baseline(train)
    factors = {r.StateHoliday: r.f_holiday for r in model["f_holiday"].collect()}
    assert factors["a"] > 1.7 * factors["0"]
    new_store = train.limit(1).withColumn("Store", F.lit(2).cast("long"))
    assert forecast.predict_baseline(model, new_store).first().forecast > 50


def test_streams_go_on_in_their_folder(spark, scratch):
    """The feed grows between two runs of each stream; the result equals that of the whole feed."""
    rows = report_rows()
    data = write_tables(spark, f"{scratch}/data", reports=rows[:12])
    queries = (streams.stream_store_day_reports, streams.stream_sales_panel, streams.stream_monthly_store_sales, streams.stream_report_lateness)
    for query in queries:
        query(spark, data, folder=f"{scratch}/{query.__name__}")
    spark.createDataFrame(rows[12:], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{data}/store_day_reports.parquet")
    for query in queries:
        resumed = query(spark, data, folder=f"{scratch}/{query.__name__}").collect()
        assert_same_rows(resumed, query(spark, data).collect())
    assert_same_rows(streams.stream_sales_panel(spark, data).collect(), panel.panel(spark, data).collect())


def test_empty_feed(spark, scratch):
    data = write_tables(spark, f"{scratch}/data", reports=[])
    assert streams.stream_store_day_reports(spark, data).count() == 0
    assert streams.stream_report_lateness(spark, data).count() == 0
    assert summaries.open_sales_summary(spark, data).first()["count"] == 0

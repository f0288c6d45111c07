"""The forecasting job from raw tables to published forecasts, on made-up sales and uploads."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import report_rows, write_tables
from tests.test_forecast_and_study import LEVELS, WEEK, synthetic_days
from tillscope.plans import forecast_run

UPLOAD = [
    "Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday",
    "2,4,2015-01-01,2850,285,1,0,0,0",
    "2,5,2015-01-02,100,10,7,0,0,0",
    "2,6,2015-01-03,many,10,1,0,0,0",
]
MODELS = {
    "seasonal_baseline": forecast_run.MODELS["seasonal_baseline"],
    "gradient_boosted_trees": (forecast_run.learn_trees, [{"depth": 1, "iterations": 1}]),
}


def write_inputs(spark, folder: str, days: list, stores: list, lines: list[str] = UPLOAD) -> str:
    uploads = [(1, "daily_1.csv", i, line, dt.datetime(2015, 1, 5)) for i, line in enumerate(lines, start=1)]
    schema = "upload_id long, file_name string, line_no int, line string, uploaded_at timestamp_ntz"
    spark.createDataFrame(uploads, schema).write.parquet(f"{folder}/csv_uploads.parquet")
    return write_tables(spark, folder, reports=report_rows(days), stores=stores)


def test_job_publishes_the_better_model(spark, tmp_path):
    """Store 4 stopped long ago; an upload brings the latest day; store 5 has a type that does not exist."""
    days = [d for d in synthetic_days() if d[0] != 3] + [(4, "2014-03-03", 100, 10, 1, 0, 0), (1, "2014-12-31", -5, 1, 1, 0, 0)]
    stores = [(s, t, "a", 100.0, 1, 2010) for s, (t, _) in LEVELS.items()]
    data = write_inputs(spark, str(tmp_path), days, [*stores, (4, "a", "a", 1.0, 1, 2010), (5, "x", "a", 1.0, 1, 2010)])
    out = f"{tmp_path}/run"
    rows = forecast_run.write_forecasts(spark, data, out, MODELS).collect()

    first = dt.date(2015, 1, 2)
    assert {(r.Store, r.Date) for r in rows} == {(s, first + dt.timedelta(i)) for s in (1, 2) for i in range(42)}
    counts = {t: spark.read.parquet(f"{out}/{t}_quarantine").count() for t in ("report", "upload", "store")}
    assert counts == {"report": 1, "upload": 1, "store": 1}
    assert [r.line_no for r in spark.read.parquet(f"{out}/upload_rejects").collect()] == [4]
    assert spark.read.parquet(f"{out}/tuning_trials").groupBy("model").count().count() == 2
    scores = {r.model: r.holdout_smape for r in spark.read.parquet(f"{out}/model_scores").collect()}
    assert scores["seasonal_baseline"] < min(5, scores["gradient_boosted_trees"])
    assert {(r.model, r.holdout_smape) for r in rows} == {("seasonal_baseline", scores["seasonal_baseline"])}

    for r in rows:
        weekday = r.Date.isoweekday()
        if weekday == 7:
            assert r.forecast == 0
        else:  # a third of the days had a promotion that lifted sales by 30 %
            assert r.forecast == pytest.approx(LEVELS[r.Store][1] * WEEK[weekday] * 1.1, rel=0.08)


def test_job_without_enough_days_to_learn(spark, tmp_path):
    """The only days are a week of one store, all of them among those that models are scored on."""
    days = [(1, f"2015-03-0{i}", 100, 10, 1, 0, 0) for i in range(1, 8)]
    data = write_inputs(spark, str(tmp_path), days, [(1, "a", "a", 1.0, 1, 2010)], UPLOAD[:1])
    rows = forecast_run.write_forecasts(spark, data, f"{tmp_path}/run", MODELS).collect()
    assert len(rows) == 42 and {r.holdout_smape for r in rows} == {200.0}
    assert all(r.forecast == pytest.approx(100) for r in rows)


def test_job_without_any_days(spark, tmp_path):
    data = write_inputs(spark, str(tmp_path), [], [], [])
    assert forecast_run.write_forecasts(spark, data, f"{tmp_path}/run", MODELS).collect() == []

"""Effects in past sales, forecasts of coming weeks, and days combined with uploads."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fixtures import report_rows, write_tables
from tillscope.plans import effects, features, forecast, panel, uploads

EFFECTS = ["trend", "weekly", "yearly", "holiday", "promo"]
START = dt.date(2013, 1, 7)


def made_up_days(n: int, store: int = 1, until: dt.date | None = None) -> list[tuple]:
    """Made-up sales of a store that is closed on Sundays, grows slowly and sells more on Mondays, in December and in promotions."""
    days = []
    for i in range(n):
        date = START + dt.timedelta(days=i)
        if until and date > until:
            break
        promo, school = int(i % 14 < 5), int(date.month == 8)
        sales = 1000 + i // 4 + 300 * (date.weekday() == 0) + 400 * (date.month == 12) + 250 * promo - 100 * school
        is_open = int(date.weekday() < 6)
        days.append((store, date.isoformat(), sales * is_open, 10 * is_open, is_open, promo, school))
    return days


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    days = made_up_days(1000) + made_up_days(1000, store=2, until=dt.date(2014, 6, 30))
    return write_tables(spark, str(tmp_path_factory.mktemp("models")), reports=report_rows(days))


def test_effects_are_found_and_add_up(spark, folder):
    got = effects.sales_components(spark, folder).toPandas()
    assert not got.isna().any().any()
    assert np.allclose(got[[*EFFECTS, "residual"]].sum(axis=1), got["Sales"])
    store = got[got["Store"] == 1].copy()
    date = pd.to_datetime(store["Date"])
    assert abs(store.loc[store["promo"] != 0, "promo"].mean() - 250) < 10
    weekly = store.groupby(date.dt.dayofweek)["weekly"].agg(["min", "max"])
    assert np.allclose(weekly["min"], weekly["max"])
    assert abs(weekly["min"][0] - weekly["min"][1] - 300) < 10
    for by in (date.dt.dayofweek, date.dt.month, store["promo"] != 0):
        assert store.groupby(by)["residual"].mean().abs().max() < 1e-6 * store["Sales"].mean()
    assert abs(store["weekly"].mean()) < 1e-6 and abs(store["yearly"].mean()) < 1e-6


@pytest.mark.parametrize("n_days", [1, 2, 40, 400])
def test_trend_moves_slowly_at_any_length(n_days):
    """Made-up sales that jump a hundredfold in the middle."""
    dates = [START + dt.timedelta(days=i) for i in range(n_days)]
    sales = [100 if 2 * i < n_days else 10_000 for i in range(n_days)]
    days = pd.DataFrame({"Store": 1, "Date": dates, "Sales": sales, "Promo": None, "StateHoliday": None, "SchoolHoliday": None})
    got = effects.split_effects(days)
    assert not got.isna().any().any()
    assert got["trend"].diff().abs().max() <= 0.01 * np.mean(sales) or n_days == 1
    assert (got[["holiday", "promo"]] == 0).all().all()


def test_coming_weeks_of_reporting_stores(spark, folder):
    got = forecast.upcoming_sales_forecast(spark, folder).toPandas()
    last = START + dt.timedelta(days=999)
    assert set(got["Store"]) == {1}  # store 2 went silent long before
    assert sorted(got["Date"]) == [last + dt.timedelta(days=i) for i in range(1, 43)]
    assert (got["DayOfWeek"] == pd.to_datetime(got["Date"]).dt.dayofweek + 1).all()
    assert ((got["forecast"] == 0) == (got["DayOfWeek"] == 7)).all()


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_coming_weeks_beat_the_store_mean(spark, data_root, data):
    p = panel.panel(spark, f"{data_root}/{data}").checkpoint()
    cut = F.lit(p.agg(F.max("Date")).first()[0] - dt.timedelta(days=42))
    past, actual = p.where(F.col("Date") <= cut), p.where(F.col("Date") > cut).select("Store", "Date", "Open", "Sales")
    found = forecast.forecast_next_days(past).select("Store", "Date", "forecast")
    assert found.where("forecast is null or isnan(forecast) or forecast < 0").isEmpty()
    mean = past.where("Open = 1").groupBy("Store").agg(F.avg("Sales").alias("mean"))
    both = actual.join(found, ["Store", "Date"]).join(mean, "Store")
    ours, theirs = (forecast.smape_terms(both, forecast=c).agg(F.avg("_smape")).first()[0] for c in ("forecast", "mean"))
    assert ours < theirs


def test_last_arrival_wins_between_reports_and_uploads(spark):
    """Made-up rows of six store-days, each a different way to decide."""
    day, early, late = START, dt.datetime(2013, 2, 1), dt.datetime(2013, 3, 1)
    reports = [(s, day, 1, s, at) for s, at in ((1, early), (2, late), (3, early), (4, early))]
    sent = [(1, 7, 2, late), (2, 7, 3, early), (3, 7, 4, early), (5, 7, 5, early), (5, 8, 2, early), (6, 7, 5, early), (6, 7, 6, early)]
    rest = ", cast(null as int) Customers, 1 Open, 0 Promo, '0' StateHoliday, cast(null as int) SchoolHoliday"
    reported = spark.createDataFrame(reports, "Store long, Date date, Sales long, report_id long, received_at timestamp_ntz")
    uploaded = spark.createDataFrame(
        [(s, day, 10 * i + n, i, n, at) for s, i, n, at in sent],
        "Store long, Date date, Sales long, upload_id long, line_no int, uploaded_at timestamp_ntz",
    )
    reported, uploaded = (x.selectExpr("*", *rest[2:].split(", ")) for x in (reported, uploaded))
    got = uploads.combine_days(reported, uploaded.union(uploaded)).orderBy("Store").collect()
    assert [(r.Store, r.source, r.Sales) for r in got] == [
        (1, "upload", 72),
        (2, "report", 1),
        (3, "report", 1),
        (4, "report", 1),
        (5, "upload", 82),
        (6, "upload", 76),
    ]
    assert {r.DayOfWeek for r in got} == {1} and got[0].Customers is None


def test_uploaded_days_follow_the_rules_of_reports(spark, data_root, scratch):
    data = f"{data_root}/sf0.01"
    got = uploads.write_combined_days(spark, data, scratch)
    parsed = uploads.parse_daily_csv_uploads(spark, data)
    quarantine = spark.read.parquet(f"{scratch}/upload_quarantine")
    assert quarantine.where("reason is null").isEmpty()
    keys = panel.day_table(spark, data).select("Store", "Date").union(
        parsed.join(quarantine, ["upload_id", "line_no"], "left_anti").select("Store", "Date")
    )
    assert got.count() == keys.distinct().count() == got.select("Store", "Date").distinct().count()


def test_no_reports_at_all(spark, scratch):
    data = write_tables(spark, f"{scratch}/data", reports=[])
    for analysis in (features.forecast_features, effects.sales_components, forecast.upcoming_sales_forecast):
        assert analysis(spark, data).count() == 0

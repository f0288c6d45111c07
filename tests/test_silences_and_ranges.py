"""Silent stores in a stream, forecast ranges, and forecasts that add up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.plans import forecast_levels, forecast_ranges, streams
from tillscope.sources import REPORT_SCHEMA

WEEK = dt.timedelta(days=7)


def _silences(rows: list[tuple]) -> set[tuple]:
    """Silences in rows of store, day, arrival and id, from a walk through each store's reports."""
    stores, clock = defaultdict(list), max(r[2] for r in rows)
    for store, day, received, report in rows:
        stores[store].append((received, report, day))
    found = set()
    for store, reports in stores.items():
        fresh: list[tuple] = []
        for received, _, day in sorted(reports):
            if not fresh or day > fresh[-1][1]:
                fresh.append((received, day))
        ends = [received for received, _ in fresh[1:]] + [None]
        for (since, day), end in zip(fresh, ends):
            if (end or clock) - since > WEEK:
                found.add((store, day, since, since + WEEK, end))
    return found


def _reports() -> list[tuple]:
    """Made-up reports: gaps of exactly a week and just over, late and repeated ones, and intraday ones."""
    at = lambda day, hour=20, second=0: dt.datetime(2014, 1, 1, hour, 0, second) + dt.timedelta(days=day)
    day = lambda n: dt.date(2014, 1, 1) + dt.timedelta(days=n)
    rows = [(1, day(i), at(i)) for i in (0, 1, 2, 9, 10, 30)]
    rows += [(2, day(0), at(0)), (2, day(7), at(7, second=1)), (2, day(3), at(12)), (2, day(8), at(8)), (2, day(8), at(25))]
    rows += [(3, day(5), at(5, hour)) for hour in range(20)] + [(3, day(20), at(6)), (3, day(15), at(14)), (3, day(21), at(31))]
    return [(*r, i) for i, r in enumerate(rows)] + [(*rows[0], 0)]


def test_one_alert_for_each_silence_in_any_order_and_after_restarts(spark, scratch):
    rows = _reports()
    want = _silences(rows)
    assert len(want) == 4
    folder = f"{scratch}/in/store_day_reports.parquet"
    for part in (rows[1::3], rows[::3], rows[2::3]):
        reports = [(i, s, d.isoweekday(), d, 1, 1, 1, 0, "0", 0, received) for s, d, received, i in part]
        spark.createDataFrame(reports, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        got = streams.silent_store_alerts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    again = streams.silent_store_alerts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(got) == len(again) == len(want)
    assert {tuple(r) for r in got} == {tuple(r) for r in again} == want


@pytest.fixture(scope="module")
def ranges(spark, data_root):
    return forecast_ranges.sales_forecast_ranges(spark, f"{data_root}/sf0.01").toPandas()


def test_ranges_hold_four_fifths_of_held_out_sales(ranges):
    assert not ranges[["forecast", "lower", "upper"]].isna().any().any()
    assert ((0 <= ranges["lower"]) & (ranges["lower"] <= ranges["upper"])).all()
    assert (ranges.loc[ranges["Open"] == 0, ["lower", "upper"]] == 0).all().all()
    scored = ranges[(ranges["Open"] == 1) & ranges["Sales"].notna()]
    assert len(scored) > 1000
    assert 0.7 <= scored["Sales"].between(scored["lower"], scored["upper"]).mean() <= 0.9


def test_ranges_without_known_errors(spark):
    days = [(1, dt.date(2015, 1, 1), None, None, 10.0, "a"), (2, dt.date(2015, 1, 1), 5, 0, 0.0, "b")]
    days = spark.createDataFrame(days, "Store long, Date date, Sales long, Open int, forecast double, StoreType string")
    ratios = spark.createDataFrame([], "Store long, StoreType string, ratio double")
    got = forecast_ranges.with_ranges(days, ratios).orderBy("Store").collect()
    assert [(r.lower, r.upper) for r in got] == [(0.0, 20.0), (0.0, 0.0)]


def test_reconciled_forecasts_equal_least_squares(spark):
    """Made-up forecasts of one day; type c has a forecast of 0, and so has one store of type a."""
    stores = [("a", 1, 10.0), ("a", 2, 30.0), ("a", 3, 0.0), ("b", 4, 25.0), ("c", 5, 8.0)]
    types, total = [("a", 50.0), ("b", 20.0), ("c", 0.0)], 90.0
    day = F.lit(dt.date(2016, 1, 1)).alias("Date")
    got = forecast_levels.reconciled(
        spark.createDataFrame(stores, "StoreType string, Store long, base_forecast double").select(day, "*"),
        spark.createDataFrame(types, "StoreType string, base_forecast double").select(day, "*"),
        spark.createDataFrame([(total,)], "base_forecast double").select(day, "*"),
    ).collect()
    adds_up = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 0], [0, 0, 1], [1, 1, 1]])  # stores 1, 2 and 4
    base = np.array([10, 30, 25, 50, 20, total])
    best = np.linalg.lstsq(adds_up / np.sqrt(base)[:, None], np.sqrt(base), rcond=None)[0]
    found = {(r.level, r.StoreType, r.Store): r.forecast for r in got}
    assert [found["store", t, s] for t, s, _ in stores] == pytest.approx([best[0], best[1], 0, best[2], 0])
    assert [found["type", t, None] for t, _ in types] == pytest.approx([best[0] + best[1], best[2], 0])
    assert found["chain", None, None] == pytest.approx(best.sum())
    assert len(got) == 9


def test_levels_have_every_store_and_type(spark, data_root):
    got = forecast_levels.sales_forecast_by_level(spark, f"{data_root}/sf0.001").toPandas()
    assert not got[["base_forecast", "forecast"]].isna().any().any()
    sums = got.groupby(["Date", "level"])["forecast"].sum().unstack()
    assert np.allclose(sums["store"], sums["chain"]) and np.allclose(sums["type"], sums["chain"])
    assert len(sums) == 42

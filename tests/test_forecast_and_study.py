"""Held-out accuracy of the baseline forecaster, and the end-to-end study run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import report_rows, write_tables
from tillscope.plans import forecast, study, summaries

WEEK = {1: 1.2, 2: 1.0, 3: 0.9, 4: 0.95, 5: 1.1, 6: 1.4}
LEVELS = {1: ("a", 1000.0), 2: ("b", 3000.0), 3: ("a", 500.0)}


def synthetic_days():
    """Made-up daily sales with a known weekly profile and promotion lift; closed on Sundays."""
    days = []
    start = dt.date(2014, 1, 1)
    for store, (_, level) in LEVELS.items():
        for i in range(365):
            d = start + dt.timedelta(days=i)
            dow = d.isoweekday()
            promo = 1 if d.day <= 10 else 0
            if dow == 7:
                days.append((store, d.isoformat(), 0, 0, 0, promo, 0))
                continue
            sales = round(level * WEEK[dow] * (1.3 if promo else 1.0))
            days.append((store, d.isoformat(), sales, sales // 10, 1, promo, 0))
    return days


@pytest.fixture(scope="module")
def synthetic(spark, tmp_path_factory):
    stores = [(s, t, "a", 100.0, 1, 2010) for s, (t, _) in LEVELS.items()]
    return write_tables(spark, str(tmp_path_factory.mktemp("fc")), reports=report_rows(synthetic_days()), stores=stores)


def test_baseline_beats_store_mean_on_held_out_weeks(spark, synthetic):
    scores = forecast.forecast_smape(spark, synthetic)
    overall = scores.where(F.col("level") == "overall").first()
    assert overall.n_days == 3 * 36  # six weeks of open days for three stores
    train, test, _ = forecast.split_period(spark, synthetic)
    means = train.where("Open = 1").groupBy("Store").agg(F.avg("Sales").alias("forecast"))
    naive = test.join(means, "Store").withColumn("forecast", F.when(F.col("Open") == 1, F.col("forecast")).otherwise(0.0))
    naive_score = forecast.smape_report(naive, "store_mean").where(F.col("level") == "overall").first().smape
    assert overall.smape < 5.0
    assert overall.smape < 0.5 * naive_score


def test_closed_days_forecast_zero(spark, synthetic):
    rows = forecast.store_sales_forecast(spark, synthetic).where("Open = 0").collect()
    assert rows and all(r.forecast == 0.0 for r in rows)


def test_models_are_tuned_and_compared_on_the_same_days(spark, synthetic):
    """Sales are a level times a weekly profile and a promotion lift, which the baseline can state exactly."""
    rows = {r.model: r for r in forecast.forecast_model_comparison(spark, synthetic, grid=((1, 1), (4, 8))).collect()}
    assert set(rows) == {"seasonal_baseline", "gradient_boosted_trees"}
    baseline, trees = rows["seasonal_baseline"], rows["gradient_boosted_trees"]
    overall = forecast.forecast_smape(spark, synthetic).where(F.col("level") == "overall").first()
    assert baseline.test_smape == pytest.approx(overall.smape) and baseline.test_smape < 5
    assert trees.chosen == "maxDepth=4,maxIter=8" and trees.test_smape < 10


def test_study_steps_match_the_analyses(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("study")))
    steps = {r.analysis: r for r in study.store_sales_eda_run(spark, folder).collect()}
    assert len(steps) == len(study.STEPS) + 1
    assert steps["sales_panel"].n_rows == 19
    assert steps["sales_by_store_type"].n_rows == summaries.sales_by_store_type(spark, folder).count()
    assert steps["competitor_impact"].n_rows == 3
    written = spark.read.parquet(steps["negative_competitor_impact"].path).collect()
    assert [r.Store for r in written] == [1]

"""Numeric building blocks: summary statistics, rounding and percent change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillscope.functions import pct_change, round_half_even, year_month
from tillscope.operators.summaries import describe


def test_summary_interpolates_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in (10, 20, 30, 100)], "v long")
    row = describe(df, "v").first()
    assert row["count"] == 4 and row["mean"] == 40.0
    assert row["std"] == pytest.approx(40.824829, abs=1e-6)
    assert (row["min"], row["p25"], row["p50"], row["p75"], row["max"]) == (10.0, 17.5, 25.0, 47.5, 100.0)


def test_summary_of_one_value_and_of_nothing(spark):
    one = describe(spark.createDataFrame([(5,)], "v long"), "v").first()
    assert one["count"] == 1 and one["std"] is None and one["p50"] == 5.0
    empty = describe(spark.createDataFrame([(None,)], "v long"), "v").first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["p25"] is None


def test_summary_groups_skip_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 7), ("b", None)], "k string, v long")
    rows = {r.k: r for r in describe(df, "v", by=["k"]).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["b"]["count"] == 0 and rows["b"]["mean"] is None


def test_round_half_even_on_scaled_doubles(spark):
    df = spark.createDataFrame([(v,) for v in (0.125, 0.545, 0.575, 1.005, -0.004)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [0.12, 0.55, 0.57, 1.0, 0.0]
    assert str(got[-1]) == "0.0"


def test_pct_change_and_label(spark):
    df = spark.createDataFrame([(100.0, 80.0), (0.0, 5.0), (None, 1.0)], "b double, a double")
    got = [r[0] for r in df.select(pct_change("b", "a")).collect()]
    assert got[0] == pytest.approx(-20.0) and got[1:] == [None, None]
    label = spark.range(1).select(year_month(F.lit(2014), F.lit(1))).first()[0]
    assert label == "2014-1"

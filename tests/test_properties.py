"""Properties that must hold for any input: summaries against NumPy, order independence."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillscope.operators.current import latest_per_key
from tillscope.operators.quality import date_gaps
from tillscope.operators.summaries import describe

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.integers(min_value=-1000, max_value=100000), min_size=1, max_size=60))
def test_summary_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    row = describe(df, "v").first()
    arr = np.asarray(values, dtype=float)
    assert row["count"] == len(values)
    assert np.isclose(row["mean"], arr.mean())
    for name, q in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert np.isclose(row[name], np.percentile(arr, q))
    assert row["min"] <= row["p25"] <= row["p50"] <= row["p75"] <= row["max"]
    if len(values) > 1:
        assert np.isclose(row["std"], arr.std(ddof=1))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 5), st.integers(0, 20), st.integers(0, 9)),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 6),
)
def test_latest_per_key_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, t int, id int, v int")
    a = latest_per_key(df, ["k"], ["t", "id"]).collect()
    b = latest_per_key(df.repartition(parts, F.rand(parts)), ["k"], ["t", "id"]).collect()
    assert sorted(a) == sorted(b)
    best = {}
    for k, t, i, v in rows:
        if k not in best or (t, i, v) > best[k]:
            best[k] = (t, i, v)
    assert sorted(tuple(r) for r in a) == sorted((k, *best[k]) for k in best)


@SETTINGS
@given(st.sets(st.integers(0, 60), min_size=1, max_size=30))
def test_gaps_cover_exactly_the_missing_days(spark, offsets):
    import datetime as dt

    start = dt.date(2014, 1, 1)
    days = sorted(start + dt.timedelta(days=o) for o in offsets)
    df = spark.createDataFrame([(1, d) for d in days], "Store long, Date date")
    gaps = date_gaps(df, "Store", "Date").collect()
    missing = set()
    for g in gaps:
        assert g.gap_days == (g.gap_end - g.gap_start).days + 1
        missing |= {g.gap_start + dt.timedelta(days=i) for i in range(g.gap_days)}
    span = {days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)}
    assert missing == span - set(days)

"""Kernel densities against a direct NumPy evaluation of the formula."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillscope.operators.density import binned_kde, kde


def brute_force(groups: dict, grid_size: int = 200, cut: float = 3.0) -> dict:
    total = sum(len(v) for v in groups.values())
    out = {}
    for g, values in groups.items():
        xs = np.asarray(values, dtype=float)
        if len(xs) < 2 or xs.std(ddof=1) == 0:
            continue
        h = xs.std(ddof=1) * len(xs) ** -0.2
        lo, width = xs.min() - cut * h, xs.max() - xs.min() + 2 * cut * h
        for i in range(grid_size):
            x = lo + i * width / (grid_size - 1)
            out[(g, i)] = (x, np.exp(-0.5 * ((x - xs) / h) ** 2).sum() / (total * h * math.sqrt(2 * math.pi)))
    return out


def test_single_group_vector(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (10, 20, 30, 100)], "g string, v double")
    rows = {r.grid_index: r for r in kde(df, "v", ["g"]).collect()}
    assert len(rows) == 200
    assert rows[0].x == pytest.approx(-82.818305, abs=1e-6)
    assert rows[199].x == pytest.approx(192.818305, abs=1e-6)
    assert rows[0].density == pytest.approx(5.287867e-05, rel=1e-6)
    assert rows[100].density == pytest.approx(6.179941e-03, rel=1e-6)
    assert rows[199].density == pytest.approx(3.581443e-05, rel=1e-6)


def _groups_df(spark):
    rng = np.random.default_rng(3)
    data = {
        "a": list(rng.integers(0, 50, 300)) + [5000],
        "b": list(np.round(rng.normal(200, 30, 120), 1)),
        "c": [7, 7, 7],
        "d": [1],
    }
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [(None, 3.0), ("a", None)]
    clean = {g: [float(v) for v in vs] for g, vs in data.items()}
    return spark.createDataFrame(rows, "g string, v double"), clean


def test_exact_matches_brute_force_with_repeats_and_outliers(spark):
    df, groups = _groups_df(spark)
    expected = brute_force(groups)
    got = {(r.g, r.grid_index): (r.x, r.density) for r in kde(df, "v", ["g"]).collect()}
    assert set(got) == set(expected)
    for k, (x, d) in expected.items():
        assert got[k][0] == pytest.approx(x, rel=1e-12, abs=1e-9)
        assert got[k][1] == pytest.approx(d, rel=1e-9, abs=1e-300)


def test_binned_within_one_percent_of_peak(spark):
    df, groups = _groups_df(spark)
    expected = brute_force(groups)
    peak = {}
    for (g, _), (_, d) in expected.items():
        peak[g] = max(peak.get(g, 0.0), d)
    got = {(r.g, r.grid_index): (r.x, r.density) for r in binned_kde(df, "v", ["g"]).collect()}
    assert set(got) == set(expected)
    for k, (x, d) in expected.items():
        assert got[k][0] == pytest.approx(x, rel=1e-9)
        assert abs(got[k][1] - d) <= 0.01 * peak[k[0]]


def test_areas_add_up_to_about_one(spark):
    df, _ = _groups_df(spark)
    rows = kde(df.where("g = 'b'"), "v", ["g"]).orderBy("grid_index").collect()
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.01)

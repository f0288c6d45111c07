"""Matched controls, dated attributes, level breaks, peers and sketches on made-up stores."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import report_rows, write_tables
from tillscope.operators.as_of import attach_as_of
from tillscope.operators.matching import nearest_by_value
from tillscope.operators.neighbours import nearest_neighbours
from tillscope.operators.segments import best_starts
from tillscope.plans import dated_attributes, levels, matched_impact, peers, sketches
from tillscope.plans.panel import panel

SEASON = [0, 0, 30, 60, 90, 120, 90, 60, 30, 0, 50, 200]


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Twelve stores with a common season; a competitor takes 100 a day from store 1 from June 2014 on."""
    days = []
    for store in range(1, 13):
        for i in range(0, 730, 5):
            date = dt.date(2013, 1, 1) + dt.timedelta(days=i)
            sales = 1000 + 10 * store + SEASON[date.month - 1] - 100 * (store == 1 and date >= dt.date(2014, 6, 1))
            days.append((store, date.isoformat(), sales, 10, 1, 0, 0))
    opened = {1: (6, 2014), 2: (4, 2014), 3: (1, 2030)}
    stores = [(s, "a", "a", 100.0, *opened.get(s, (None, None))) for s in range(1, 13)]
    return write_tables(spark, str(tmp_path_factory.mktemp("chain")), reports=report_rows(days), stores=stores)


def test_planted_effect_is_recovered(spark, chain):
    got = {r.Store: r for r in matched_impact.competitor_impact_vs_matched_stores(spark, chain).collect()}
    assert set(got) == {1, 2}
    # Store 2 saw an opening in these months itself, so stores 3 to 7 are the nearest controls.
    assert got[1].n_controls == 5
    assert got[1].effect == pytest.approx(-100)
    assert got[1].control_sales_before - got[1].mean_sales_before == pytest.approx(40)
    assert got[1].effect_pct == pytest.approx(-10_000 / got[1].mean_sales_before)
    assert got[2].effect == pytest.approx(0)


def test_stores_without_all_months_have_no_controls(spark, scratch):
    days = [(1, f"2014-{m:02}-01", 100, 1, 1, 0, 0) for m in (1, 2, 4, 5, 6, 7, 8)]
    data = write_tables(spark, scratch, reports=report_rows(days), stores=[(1, "a", "a", 1.0, 5, 2014)])
    assert [tuple(r) for r in matched_impact.competitor_impact_vs_matched_stores(spark, data).collect()] == [
        (1, 0, None, None, None, None, None, None)
    ]


@pytest.mark.parametrize("rows_per_range", [1_000_000, 7])
def test_nearest_by_value_equals_comparing_all(spark, rows_per_range):
    draw = np.random.default_rng(4)
    pool = [(int(g), k, float(v)) for k, (g, v) in enumerate(zip(draw.integers(0, 3, 90), draw.integers(0, 20, 90)))]
    wanted = [(g, 1000 + k, float(v)) for g in range(4) for k, v in enumerate((-5, 0, 7, 7.5, 19, 40))]
    frames = (spark.createDataFrame(x, "g int, id long, v double") for x in (wanted, pool))
    got = nearest_by_value(*frames, "g", "id", "v", 5, rows_per_range).collect()
    want = {(g, i): sorted((abs(v - x), k) for h, k, x in pool if h == g)[:5] for g, i, v in wanted if g < 3}
    assert {(r.g, r.id): [(x.distance, x.key) for x in r.nearest] for r in got} == want


def test_as_of_join_takes_the_last_earlier_version(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("a", 4), ("b", 9), ("c", 1)], "k string, t int")
    versions = spark.createDataFrame([("a", 2, 20), ("a", 3, 30), ("b", 10, 1), ("d", 1, 1)], "k string, t int, v int")
    got = attach_as_of(rows, versions, "k", "t", "v").orderBy("k", "t").collect()
    assert [tuple(r) for r in got] == [("a", 1, None), ("a", 2, 20), ("a", 4, 30), ("b", 9, None), ("c", 1, None)]


def test_later_uploads_leave_earlier_days_alone(spark):
    """Two uploads of store 1 on one day and one later; store 2 has a master row only, store 3 nothing."""
    names = ["Store", *dated_attributes.ATTRIBUTES]
    kinds = "Store long, StoreType string, Assortment string, CompetitionDistance double, CompetitionOpenSinceMonth int"
    kinds += ", CompetitionOpenSinceYear int, Promo2 int, Promo2SinceWeek int, Promo2SinceYear int, PromoInterval string"
    row = lambda store, kind: (store, kind, *[None] * (len(names) - 2))
    sent = [(10, 8, "b"), (10, 9, "c"), (20, 7, None)]
    uploads = spark.createDataFrame(
        [(*row(1, kind), 5, 2, dt.datetime(2014, 1, day, hour)) for day, hour, kind in sent],
        f"{kinds}, upload_id long, line_no int, uploaded_at timestamp_ntz",
    )
    master = spark.createDataFrame([row(1, "a"), row(2, "d")], kinds)
    days = [(s, dt.date(2014, 1, d)) for s, d in ((1, 9), (1, 10), (1, 19), (1, 20), (2, 10), (3, 10))]
    got = dated_attributes.date_attributes(spark.createDataFrame(days, "Store long, Date date"), uploads, master)
    assert [(r.Store, r.Date.day, r.StoreType, r.attributes_at and r.attributes_at.hour) for r in got.orderBy("Store", "Date").collect()] == [
        (1, 9, "a", None),
        (1, 10, "c", 9),
        (1, 19, "c", 9),
        (1, 20, None, 7),
        (2, 10, "d", None),
        (3, 10, None, None),
    ]


def test_invalid_uploads_are_quarantined(spark, data_root, scratch):
    got = dated_attributes.write_dated_attributes(spark, f"{data_root}/odd", scratch)
    assert got.select("Store", "Date").distinct().count() == got.count()
    assert spark.read.parquet(f"{scratch}/upload_quarantine").where("reason is null").isEmpty()


def test_segmentation_equals_exhaustive_search():
    draw = np.random.default_rng(8)
    for _ in range(150):
        n = int(draw.integers(1, 10))
        values = np.repeat(draw.choice([0.3, 1.0, 1.7], n), draw.integers(1, 4, n))[:n]
        values = values + draw.choice([0, 0.05]) * draw.normal(size=n)
        penalty = float(draw.choice([0.01, 0.1, 1.0]))
        cost = lambda cuts: sum(((run - run.mean()) ** 2).sum() for run in np.split(values, cuts)) + penalty * len(cuts)
        options = [list(c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
        least = min(map(cost, options))
        assert best_starts(values, penalty) == next(c for c in options if math.isclose(cost(c), least, abs_tol=1e-12))
    assert best_starts(np.full(60, 0.3), 0.0) == []


def test_lasting_change_is_dated(spark, chain):
    got = [r for r in levels.sales_level_breaks(spark, chain).collect() if r.Store == 1]
    assert [(r.year, r.month) for r in got] == [(2014, 6)]
    assert got[0].change_pct == pytest.approx(-9, abs=1) and got[0].level_after < got[0].level_before


def test_peers_have_the_same_season(spark, scratch):
    """Stores 1 to 6 sell most in summer, 7 to 12 in winter; store 13 has no December."""
    days = []
    for store, month in itertools.product(range(1, 14), range(1, 13)):
        peak = abs(month - 6.5) if store > 6 else 6.5 - abs(month - 6.5)
        if (store, month) != (13, 12):
            days.append((store, f"2014-{month:02}-10", int(1000 * store + 100 * store * peak + month % store), 1, 1, 0, 0))
    data = write_tables(spark, scratch, reports=report_rows(days), stores=[(s, "a", "a", 1.0, None, None) for s in range(1, 14)])
    got = peers.similar_sales_patterns.of_panel(panel(spark, data), peers=5).collect()
    assert {r.Store for r in got} == set(range(1, 13)) and len(got) == 60
    assert all((r.Store > 6) == (r.similar_store > 6) and r.Store != r.similar_store for r in got)


def test_neighbour_search_finds_nine_of_ten(spark):
    points = np.random.default_rng(2).normal(1, 0.1, (1500, 12))
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(2))
    np.fill_diagonal(apart, np.inf)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, point array<double>")
    exact = nearest_neighbours(table, 10, cell_points=1500).collect()
    assert {(r.id, r.rank): r.other for r in exact} == {
        (i, k + 1): j for i, row in enumerate(np.argsort(apart, 1)[:, :10]) for k, j in enumerate(row)
    }
    tenth = np.sort(apart, 1)[:, 9]
    found = nearest_neighbours(table, 10, cell_points=50).collect()
    assert len(found) == 15_000
    assert np.mean([r.distance <= tenth[r.id] + 1e-12 for r in found]) >= 0.9


def test_sketches_answer_within_their_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = sketches.sales_sketches_by_period(spark, data).where("period = 'year'").collect()
    days = panel(spark, data).where("Open = 1").toPandas()
    assert {r.period_start.year for r in got} == set(days["year"])
    for r in got:
        year = days[days["year"] == r.period_start.year]
        sales = np.sort(year["Sales"].dropna().to_numpy())
        assert r.n_open_days == len(year)
        assert abs(r.n_stores - year["Store"].nunique()) <= 0.05 * year["Store"].nunique()
        for q, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert np.searchsorted(sales, value) <= (q + 0.01) * len(sales)
            assert np.searchsorted(sales, value, "right") >= (q - 0.01) * len(sales)


def test_only_changed_days_are_summarised_anew(spark, chain, scratch):
    rows = panel(spark, chain)
    table = f"{scratch}/day_summaries"
    sketches.store_summaries(spark, table, rows)
    before = {r.Date: r for r in sketches.read_summaries(spark, table).collect()}
    changed = rows.where("Date = '2013-01-06'").withColumn("Sales", F.lit(None).cast("long")).where("Store < 4")
    sketches.store_summaries(spark, table, changed)
    after = {r.Date: r for r in sketches.read_summaries(spark, table).collect()}
    assert {d for d in before if before[d] != after[d]} == {dt.date(2013, 1, 6)} and len(before) == len(after)
    day = sketches.merged_summaries(sketches.read_summaries(spark, table).where("Date = '2013-01-06'")).first()
    assert tuple(day) == (3, 3, None, None, None)

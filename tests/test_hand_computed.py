"""Analyses on the hand-made tables, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from tests.conftest import assert_same_rows
from tests.fixtures import DAYS, STORES, report_rows, write_tables
from tillscope.plans import competition, features, quality, selection, summaries
from tillscope.plans.panel import panel


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")))


def test_panel_drops_unknown_store_and_counts_days(spark, tables):
    p = panel(spark, tables)
    assert p.count() == 19
    assert p.where("Store = 9").count() == 0
    rows = {r.Date: r.days_to_competitor for r in p.where("Store = 1").collect()}
    assert rows[dt.date(2013, 12, 2)] == -30
    assert rows[dt.date(2014, 1, 2)] == 1


def test_competitor_impact(spark, tables):
    got = competition.competitor_impact(spark, tables).collect()
    expected = [
        (1, 500.0, 10.0, 9.0, 100.0, 80.0, 20.0, -20.0, -10.0),
        (2, 1200.0, 5.0, 10.0, 60.0, 90.0, 30.0, 50.0, 100.0),
        (5, 3000.0, 0.0, 6.0, 0.0, 60.0, 60.0, None, None),
    ]
    assert_same_rows(got, expected)


def test_cohort_and_negative_list(spark, tables):
    cohort = sorted(r.Store for r in competition.late_competitor_stores(spark, tables).collect())
    assert cohort == [1, 2, 3, 5]
    negative = [r.Store for r in competition.negative_competitor_impact(spark, tables).collect()]
    assert negative == [1]
    counts = competition.negative_impact_store_count(spark, tables).first()
    assert (counts.n_studied, counts.n_negative) == (3, 1)


def test_store_without_turning_month_keeps_months_unmarked(spark, tables):
    rows = competition.store_impact_timeline_frame(spark, tables, store=3).collect()
    assert len(rows) == 1
    assert rows[0].is_turning_point is False and rows[0].phase is None


def test_timeline_windows_of_store_one(spark, tables):
    rows = competition.store_impact_timeline_frame(spark, tables, store=1).collect()
    phases = {(r.year, r.month): r.phase for r in rows}
    assert phases[(2013, 8)] is None and phases[(2014, 5)] is None
    assert [phases[(2013, m)] for m in (9, 10, 11, 12)] == ["before"] * 4
    assert [phases[(2014, m)] for m in (1, 2, 3, 4)] == ["after"] * 4
    assert [r.year_month for r in rows if r.is_turning_point] == ["2014-1"]


def test_recent_averages_over_latest_open_rows(spark, tables):
    p = panel(spark, tables)
    row = selection.recent_store_averages_frame(p, n=2).where("Store = 1").first()
    assert (row.AvgSales, row.AvgCustomers, row.StoreType) == (539.5, 54.0, "a")


def test_monthly_flag_counts(spark, tables):
    holidays = summaries.school_holidays_by_month(spark, tables).collect()
    assert sorted(map(tuple, holidays)) == [(2013, 7, 1), (2013, 8, 1)]
    promos = summaries.promos_by_month(spark, tables).collect()
    assert sorted(map(tuple, promos)) == [(2013, 9, 1), (2013, 12, 3)]


def test_competition_fills_are_independent(spark, tables):
    filled = {r.Store: r for r in quality.imputed_competition(spark, tables).collect()}
    s4, s6 = filled[4], filled[6]
    assert (s4.CompetitionDistance, s4.CompetitionOpenSinceMonth, s4.CompetitionOpenSinceYear) == (200000.0, 12, 2013)
    assert (s6.CompetitionDistance, s6.CompetitionOpenSinceMonth, s6.CompetitionOpenSinceYear) == (250.0, 12, 2010)


def test_filling_twice_changes_nothing(spark, tables):
    once = quality.fill_competition(panel(spark, tables).select(*quality.INSPECT_COLUMNS))
    twice = quality.fill_competition(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_spot_check_default_keys_and_explicit_keys(spark, tables):
    default = quality.imputed_spot_check(spark, tables).collect()
    assert [(r.Store, r.Date) for r in default] == [(4, dt.date(2013, 12, 2))]
    keys = [(6, dt.date(2013, 12, 2)), (6, dt.date(2013, 12, 2)), (1, dt.date(1999, 1, 1))]
    picked = quality.imputed_spot_check_frame(spark, tables, keys).collect()
    assert [(r.Store, r.Date) for r in picked] == [(6, dt.date(2013, 12, 2))]


def test_sales_by_store_order(spark, tables):
    rows = summaries.sales_by_store(spark, tables).collect()
    means = [r.mean for r in rows]
    assert means == sorted(means, reverse=True)
    assert rows[0].Store == 1


def test_monthly_customers_count_closed_days(spark, tables):
    got = {(r.year, r.month): r.avg_Customers for r in summaries.avg_customers_by_month(spark, tables).collect()}
    assert got == {
        (2013, 7): 4,
        (2013, 8): 99,
        (2013, 9): 10,
        (2013, 10): 10,
        (2013, 11): 10,
        (2013, 12): 5,  # 0 + 20 + 6 + 4 + 3 + 0 + 2 on seven store-days
        (2014, 1): 7.5,
        (2014, 2): 9,
        (2014, 3): 9.5,
        (2014, 4): 9,
        (2014, 5): 99,
    }


def test_distance_against_sales_leaves_out_closed_days_and_unknown_distances(spark, tables):
    rows = summaries.distance_vs_sales(spark, tables).collect()
    counts = {store: sum(r.Store == store for r in rows) for store in range(1, 10)}
    assert counts == {1: 10, 2: 3, 3: 1, 4: 0, 5: 1, 6: 1, 7: 0, 8: 0, 9: 0}
    assert [tuple(r) for r in rows if r.Store == 5] == [(5, dt.date(2014, 1, 2), 3000.0, 60, "d")]


def test_rows_without_distance(spark, tables):
    got = [tuple(r) for r in quality.missing_distance_rows(spark, tables).collect()]
    assert got == [(4, dt.date(2013, 12, 2), 1, 30, None, None, None)]


def test_shape_and_preview(spark, tables):
    assert tuple(selection.panel_shape(spark, tables).first()) == (19, 18)
    first = selection.panel_preview(spark, tables).collect()
    assert [(r.Store, r.Date.month, r.Sales) for r in first] == [(1, 8, 999), (1, 9, 100), (1, 10, 100), (1, 11, 100), (1, 12, 0)]
    assert len(first[0]) == 18 and first[0].StoreType == "a"


@pytest.mark.parametrize("seed", [42, 1, 2, 3])
def test_series_of_the_drawn_store(spark, tables, seed):
    """Every store of the master has an open day, so all six can be drawn."""
    drawn = min((s[0] for s in STORES), key=lambda store: hashlib.md5(f"{seed}:{store}".encode()).hexdigest())
    want = [(drawn, dt.date.fromisoformat(day), sales) for store, day, sales, *_ in DAYS if store == drawn]
    got = selection.sampled_store_series(spark, tables, seed=seed).collect()
    assert [tuple(r) for r in got] == want
    assert [tuple(r) for r in selection.sampled_store_series(spark, tables, seed=seed, n=2).collect()] == want[:2]


def test_effects_and_ranks_by_store_type(spark, tables):
    promo = {r.StoreType: tuple(r)[1:] for r in summaries.promo_effect_by_store_type(spark, tables).collect()}
    assert promo["a"] == (3, 9, 113.33, 282.0, -59.81)  # 340 / 3 against 2538 / 9
    assert promo["b"] == (1, 2, 70.0, 70.0, 0.0)
    assert promo["c"] == (0, 1, None, 30.0, None)
    school = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.school_holiday_effect(spark, tables).collect()}
    assert school["a", 1] == (1, 999.0, 99.0) and school["a", 0] == (11, 170.82, 17.36)
    ranks = [tuple(r) for r in summaries.store_type_ranking(spark, tables).orderBy("sales_rank").collect()]
    assert ranks == [
        ("a", 3, 239.83, 24.17, 1, 1),
        ("b", 1, 70.0, 6.67, 2, 2),
        ("d", 1, 60.0, 6.0, 3, 3),
        ("c", 1, 30.0, 3.0, 4, 4),
    ]
    assert tuple(summaries.store_mean_customers_range(spark, tables).first()) == (6, 2.0, 28.4)
    impact = {r.StoreType: tuple(r)[1:] for r in competition.competitor_impact_by_store_type(spark, tables).collect()}
    assert impact == {"a": (1, 1, -20.0, -10.0), "b": (1, 0, 50.0, 100.0), "d": (1, 0, None, None)}


def test_months_of_a_store_type_and_coverage(spark, tables):
    months = {tuple(r)[:3]: tuple(r)[3:] for r in summaries.monthly_sales_by_store_type(spark, tables).collect()}
    assert months["a", 2013, 12] == (3, 260, pytest.approx(260 / 3))  # the closed day does not count
    assert months["b", 2013, 7] == (1, 50, 50.0) and len(months) == 15
    spans = {r.Store: tuple(r)[3:] for r in summaries.store_coverage(spark, tables).collect()}
    assert spans == {1: (11, 10, 264), 2: (3, 3, 243), 3: (1, 1, 0), 4: (1, 1, 0), 5: (2, 1, 31), 6: (1, 1, 0)}


def test_faults_of_feed_and_master(spark, scratch):
    """A correction, a repeated delivery, contradictory days and repeated stores."""
    rows = report_rows(DAYS[1:3])
    corrected = (50, 1, 1, dt.date(2013, 9, 2), None, 11, 1, 1, "0", 0, dt.datetime(2013, 9, 5, 8))
    odd_days = [(1, "2013-09-03", 0, 0, 1, 0, 0), (1, "2013-09-04", 5, 0, 0, 0, 0), (1, "2013-09-05", 0, 3, 0, 0, 0)]
    reports = [*rows, rows[0], corrected, *report_rows([*odd_days, (8, "2013-09-03", 7, 1, 1, 0, 0)], first_id=60)]
    data = write_tables(spark, scratch, reports=reports, stores=[STORES[0], STORES[1], STORES[1], STORES[2], (3, "b", "c", 90.0, 3, 2016)])
    nulls = {r.column_name: (r.n_rows, r.n_null, r.n_distinct) for r in quality.report_null_counts(spark, data).collect()}
    assert nulls["Sales"] == (8, 1, 4) and nulls["report_id"] == (8, 0, 7) and nulls["Customers"] == (8, 0, 5)
    repeated = quality.duplicate_store_day_reports(spark, data).collect()
    assert [tuple(r) for r in repeated] == [
        (1, dt.date(2013, 9, 2), 2, 1, dt.datetime(2013, 9, 2, 21), dt.datetime(2013, 9, 5, 8))
    ]
    assert [tuple(r)[:2] for r in quality.unmatched_store_days(spark, data).collect()] == [(8, 1)]
    assert sorted(map(tuple, quality.store_master_duplicates(spark, data).collect())) == [(2, 2, 1), (3, 2, 2)]
    found = quality.open_sales_mismatches(spark, data).where("Store = 1").collect()
    assert sorted(r.Date.day for r in found) == [3, 4, 5]
    assert len({r.kind for r in found}) == 2


def test_start_and_restart_of_the_continuing_promotion(spark):
    rows = [(1, 2015), (53, 2015), (53, 2014), (None, 2014), (10, None)]
    weeks = spark.createDataFrame(rows, "Promo2SinceWeek int, Promo2SinceYear int")
    assert [r[0] for r in weeks.select(features.continuing_promotion_start()).collect()] == [
        dt.date(2014, 12, 29),
        dt.date(2015, 12, 28),
        None,
        None,
        None,
    ]
    months = spark.createDataFrame(
        [(x, dt.date(2014, m, 9)) for x, m in (("Mar,Jun,Sept,Dec", 9), ("Mar,Jun,Sept,Dec", 8), ("Jan, Apr", 4), (None, 1))],
        "PromoInterval string, Date date",
    )
    assert [r[0] for r in months.select(features.restarts_in_month("Date")).collect()] == [True, False, True, None]

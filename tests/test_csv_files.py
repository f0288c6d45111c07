"""CSV exports: typed reading by header name, and a round trip through CSV files."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import assert_same_rows
from tillscope.operators.current import clean_master
from tillscope.plans.ingest import resolve_day_rows
from tillscope.plans.panel import build_panel, panel
from tillscope.sources import read_daily_csv, read_store_csv, read_store_day_reports, read_store_master, table_path


def test_store_file_with_reordered_extra_and_missing_values(spark, scratch):
    path = os.path.join(scratch, "store.csv")
    # Made-up store file: BOM, reordered columns, an extra column, NA, blanks and float-written integers.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿StoreType,Store,Assortment,CompetitionDistance,CompetitionOpenSinceMonth,"
                "CompetitionOpenSinceYear,Promo2,Promo2SinceWeek,Promo2SinceYear,PromoInterval,Region\r\n")
        f.write('a,1,a,1270,9.0,2008.0,0,,,,north\r\n')
        f.write('c,2,c,NA,NA,,1,14,2011,"Jan,Apr,Jul,Oct",south\r\n')
        f.write('b,3,b,oops,11,2014,0,,,,east\r\n')
    rows = {r.Store: r for r in read_store_csv(spark, path).collect()}
    assert (rows[1].CompetitionOpenSinceMonth, rows[1].CompetitionOpenSinceYear, rows[1].CompetitionDistance) == (9, 2008, 1270.0)
    assert rows[2].CompetitionDistance is None and rows[2].PromoInterval == "Jan,Apr,Jul,Oct"
    assert rows[2].Region == "south" and rows[1]._problem is None
    assert rows[3].CompetitionDistance is None and rows[3]._problem == "CompetitionDistance is not a valid double"


def test_daily_file_types(spark, scratch):
    path = os.path.join(scratch, "train.csv")
    # Made-up daily export with a missing-value token and an empty field.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Store,DayOfWeek,Date,Sales,Customers,Open,Promo,StateHoliday,SchoolHoliday\n")
        f.write("1,5,2015-07-31,5263,555,1,1,0,1\n")
        f.write("1,4,2015-07-30,NA,,1,1,a,1\n")
    rows = {r.Date: r for r in read_daily_csv(spark, path).collect()}
    first = rows[dt.date(2015, 7, 31)]
    assert (first.Store, first.Sales, first.StateHoliday, first.SchoolHoliday) == (1, 5263, "0", 1)
    second = rows[dt.date(2015, 7, 30)]
    assert second.Sales is None and second.Customers is None and second.StateHoliday == "a"


def test_panel_round_trip_through_csv(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    days, _ = resolve_day_rows(read_store_day_reports(spark, table_path(data_dir, "store_day_reports")), False)
    days = days.drop("report_id", "received_at")
    master = read_store_master(spark, table_path(data_dir, "store_master"))
    days.write.option("header", True).csv(f"{scratch}/train")
    master.write.option("header", True).csv(f"{scratch}/store")
    from_csv = build_panel(
        read_daily_csv(spark, f"{scratch}/train").drop("_problem"),
        clean_master(read_store_csv(spark, f"{scratch}/store").drop("_problem")),
    )
    assert_same_rows(from_csv.collect(), panel(spark, data_dir).collect())

"""Small hand-made tables with the awkward cases of the competitor study.

The rows are made up for the tests: six stores and twenty store-days covering
gaps, short windows, closed days, a zero baseline, a store with no turning
month, missing competitor data and a store absent from the store master.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillscope.sources import MASTER_SCHEMA, REPORT_SCHEMA

STORES = [
    (1, "a", "a", 500.0, 6, 2014),
    (2, "b", "c", 1200.0, 1, 2014),
    (3, "a", "c", 90.0, 3, 2016),
    (4, "c", "a", None, None, None),
    (5, "d", "b", 3000.0, 9, 2014),
    (6, "a", "a", 250.0, None, 2010),
]

DAYS = [
    (1, "2013-08-01", 999, 99, 1, 0, 1),
    (1, "2013-09-02", 100, 10, 1, 1, 0),
    (1, "2013-10-01", 100, 10, 1, 0, 0),
    (1, "2013-11-01", 100, 10, 1, 0, 0),
    (1, "2013-12-01", 0, 0, 0, 0, 0),
    (1, "2013-12-02", 200, 20, 1, 1, 0),
    (1, "2014-01-02", 80, 9, 1, 0, 0),
    (1, "2014-02-03", 80, 9, 1, 0, 0),
    (1, "2014-03-03", 80, 9, 1, 0, 0),
    (1, "2014-04-01", 80, 9, 1, 0, 0),
    (1, "2014-05-02", 999, 99, 1, 0, 0),
    (2, "2013-07-01", 50, 4, 1, 0, 1),
    (2, "2013-12-02", 70, 6, 1, 1, 0),
    (2, "2014-03-03", 90, 10, 1, 0, 0),
    (3, "2013-12-02", 40, 4, 1, 1, 0),
    (4, "2013-12-02", 30, 3, 1, 0, 0),
    (5, "2013-12-01", 0, 0, 0, 0, 0),
    (5, "2014-01-02", 60, 6, 1, 0, 0),
    (6, "2013-12-02", 20, 2, 1, 0, 0),
    (9, "2013-12-02", 10, 1, 1, 1, 0),
]


def report_rows(days=DAYS, first_id: int = 1):
    """Report tuples in the feed's column order, each received the evening of its day."""
    rows = []
    for i, (store, date, sales, customers, is_open, promo, school) in enumerate(days):
        d = dt.date.fromisoformat(date)
        received = dt.datetime.combine(d, dt.time(21, 0))
        rows.append(
            (first_id + i, store, d.isoweekday(), d, sales, customers, is_open, promo, "0", school, received)
        )
    return rows


def write_tables(spark: SparkSession, folder: str, reports=None, stores=None) -> str:
    """Write the tables as ``<folder>/<name>.parquet`` and return ``folder``."""
    reports = report_rows() if reports is None else reports
    stores = STORES if stores is None else stores
    spark.createDataFrame(reports, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/store_day_reports.parquet"
    )
    master = [(*s, 0, None, None, None) for s in stores]
    spark.createDataFrame(master, MASTER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/store_master.parquet"
    )
    return folder

"""Approximate analyses stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillscope.plans import summaries
from tillscope.plans.panel import joined_table, open_days


def test_quartiles_within_one_percent_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = {r.Store: r for r in summaries.approx_sales_quartiles_by_store(spark, data_dir).collect()}
    values = {}
    for r in open_days(joined_table(spark, data_dir)).where("Sales IS NOT NULL").select("Store", "Sales").collect():
        values.setdefault(r.Store, []).append(r.Sales)
    assert set(approx) == set(values)
    for store, vs in values.items():
        arr = np.sort(np.asarray(vs))
        n = len(arr)
        row = approx[store]
        assert row["count"] == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below = np.searchsorted(arr, v, side="left")
            at_most = np.searchsorted(arr, v, side="right")
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_distinct_open_stores_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    approx = {(r.year, r.month): r for r in summaries.approx_open_stores_by_month(spark, data_dir).collect()}
    exact = (
        open_days(joined_table(spark, data_dir))
        .selectExpr("year(Date) AS year", "month(Date) AS month", "Store")
        .groupBy("year", "month")
        .agg(F.count_distinct("Store").alias("stores"), F.count(F.lit(1)).alias("days"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r.year, r.month)]
        assert abs(got.n_stores - r.stores) <= 0.05 * r.stores
        assert got.n_open_days == r.days

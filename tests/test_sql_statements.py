"""Each analysis against its DuckDB statement, on the regular and the dirty tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tillscope.plans import competition, features, ingest, panel, quality, selection, summaries

MODULES = [summaries, competition, selection, quality, panel, features, ingest]
ORDERED = {"sales_by_store", "customers_by_store", "negative_competitor_impact", "panel_preview", "sampled_store_series"}


def _pairs():
    for module in MODULES:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, name), id=fn.__name__)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_matches_sql_statement(spark, data_root, dataset, fn, sql):
    data_dir = f"{data_root}/{dataset}"
    df = fn(spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, ordered=fn.__name__ in ORDERED)


def test_every_statement_has_an_analysis():
    names = {p.id for p in _pairs()}
    assert {"competitor_impact", "sales_panel", "open_sales_summary", "report_null_counts"} <= names

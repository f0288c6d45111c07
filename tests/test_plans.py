"""Physical plans: native expressions only, no cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from tillscope.plans import competition, density, quality, selection, summaries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        summaries.sales_by_store_type,
        summaries.store_type_ranking,
        selection.recent_store_averages,
        selection.sampled_store_series,
        competition.competitor_impact_frame,
        competition.impact_timelines,
        density.sales_density_by_store_type,
        density.approx_sales_density_by_store_type,
        quality.report_lateness_by_day,
        quality.store_day_gaps,
    ],
)
def test_no_python_or_cartesian_nodes(spark, data_root, fn):
    text = plan_text(fn(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in FORBIDDEN), text


def test_single_store_timeline_filters_at_the_scan(spark, data_root):
    df = competition.store_impact_timeline(spark, f"{data_root}/sf0.001")
    assert "EqualTo(Store,1001)" in plan_text(df)


def test_analyses_of_a_written_panel_read_only_their_columns(spark, data_root, scratch):
    from tillscope.operators.merge import read_partitioned, with_partition_fields
    from tillscope.plans.panel import panel, write_panel_table

    data_dir = f"{data_root}/sf0.001"
    path = write_panel_table(spark, data_dir, scratch)
    written = read_partitioned(spark, path, with_partition_fields(panel(spark, data_dir).schema))
    text = plan_text(summaries.sales_by_store_type.of_panel(written))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "Sales" in read_schema and "StoreType" in read_schema and "Open" in read_schema
    assert "PromoInterval" not in read_schema and "Customers" not in read_schema
    assert "PushedFilters: [IsNotNull(Open), EqualTo(Open,1)" in text


def test_forecast_plan_reads_the_feed_once(spark, data_root):
    from tillscope.plans import forecast

    text = plan_text(forecast.forecast_smape(spark, f"{data_root}/sf0.001"))
    # Fitting and scoring read the checkpointed model rows and factor tables,
    # never the report feed again, and the plan grows linearly with the factors.
    assert "FileScan parquet" not in text
    assert text.count("Exchange hashpartitioning") < 40


def test_unused_measures_stay_out_of_the_shuffle(spark, data_root):
    text = plan_text(summaries.promos_by_month(spark, f"{data_root}/sf0.001"))
    packed = [line for line in text.splitlines() if "partial_max(" in line]
    assert packed and all("Promo" in line for line in packed)
    assert not any("Sales" in line or "Customers" in line for line in packed)

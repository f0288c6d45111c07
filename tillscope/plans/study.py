"""The whole exploratory study as one job.

Runs, in order, the steps of the study - load and join, summaries, the data
behind its charts, the competitor study, profiling and filling - writing each
result as a table under one run folder, and returns one row per step with the
table's path and row count.  Each step is an ordinary Spark job over the
input tables; only the step list and the counts pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans import competition, density, quality, selection, summaries
from tillscope.operators.merge import with_partition_fields
from tillscope.plans.panel import panel, write_panel_table
from tillscope.workspace import new_run_dir

# (stage, analysis) in the order the study runs them.
STEPS = [
    ("summaries", summaries.records_per_store_summary),
    ("summaries", summaries.open_sales_summary),
    ("summaries", summaries.sales_by_store),
    ("summaries", summaries.customers_by_store),
    ("summaries", summaries.sales_by_store_type),
    ("summaries", summaries.customers_by_store_type),
    ("summaries", summaries.sales_by_assortment),
    ("chart_data", density.sales_density_by_store_type),
    ("chart_data", selection.recent_store_averages),
    ("chart_data", summaries.distance_vs_sales),
    ("chart_data", selection.sampled_store_series),
    ("chart_data", summaries.school_holidays_by_month),
    ("chart_data", summaries.promos_by_month),
    ("chart_data", summaries.store_competition_distance),
    ("chart_data", density.distance_density_by_store_type),
    ("chart_data", summaries.avg_customers_by_month),
    ("competitor_study", competition.late_competitor_stores),
    ("competitor_study", competition.competitor_impact_frame),
    ("competitor_study", competition.negative_competitor_impact),
    ("competitor_study", competition.store_impact_timeline),
    ("profiling", quality.column_profile),
    ("profiling", quality.missing_distance_rows),
    ("filling", quality.imputed_competition_frame),
    ("filling", quality.imputed_spot_check),
]


def store_sales_eda_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every step of the study into one folder; one row per step written.

    The panel is written first and every later step reads that table, so the
    report feed is resolved once and each step's lineage starts at a file.
    """
    out = new_run_dir(spark, "store_sales_eda_run")
    rows = []
    panel_path = write_panel_table(spark, data_dir, out)
    written = spark.read.schema(with_partition_fields(panel(spark, data_dir).schema)).parquet(panel_path)
    rows.append((1, "load_and_join", "sales_panel", panel_path, written.count()))
    for i, (stage, fn) in enumerate(STEPS, start=2):
        name = fn.__name__.removesuffix("_frame")
        path = f"{out}/{name}"
        fn.of_panel(written).write.mode("overwrite").parquet(path)
        rows.append((i, stage, name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "step int, stage string, analysis string, path string, n_rows bigint")

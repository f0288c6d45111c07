"""Open stores and typical sales of any period, from small stored summaries of single days.

A day's summary has its number of open store-days, a HyperLogLog sketch of its stores and
a KLL sketch of its sales.  Sketches merge, so a week or a year costs a few rows of some
kilobytes, however many reports lie behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators.merge import read_partitioned, upsert_partitions, with_partition_fields
from tillscope.plans.panel import open_days, panel
from tillscope.workspace import new_run_dir

# Size of the store sketch as a power of two (standard error 0.8 %), and of the sales
# sketch (a rank is off by 0.4 % at most in 99 of 100 cases).
STORE_SKETCH, SALES_SKETCH = 14, 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PERIODS = ["week", "month", "quarter", "year"]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("n_open_days", T.LongType()),
        T.StructField("stores", T.BinaryType()),
        T.StructField("sales", T.BinaryType()),
        T.StructField("summarised_at", T.TimestampType()),
    ]
)


def summarise_days(panel_rows: DataFrame) -> DataFrame:
    """One mergeable summary for each day with an open store."""
    return open_days(panel_rows).groupBy("Date").agg(
        F.count("*").alias("n_open_days"),
        F.hll_sketch_agg("Store", F.lit(STORE_SKETCH)).alias("stores"),
        F.kll_sketch_agg_bigint("Sales", F.lit(SALES_SKETCH)).alias("sales"),
        F.current_timestamp().alias("summarised_at"),
    )


def store_summaries(spark: SparkSession, table: str, panel_rows: DataFrame, staging: str | None = None) -> None:
    """Job: put the summaries of the days in ``panel_rows`` into ``table``; those of other days stay.

    ``panel_rows`` has all rows of every day in it.
    """
    upsert_partitions(
        spark,
        table,
        summarise_days(panel_rows),
        keys=["Date"],
        order=["summarised_at"],
        date_col="Date",
        bucket_col="Date",
        buckets=1,
        staging=staging,
    )


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries, one row a day."""
    return read_partitioned(spark, table, with_partition_fields(SUMMARY_SCHEMA))


def merged_summaries(summaries: DataFrame, *by: str) -> DataFrame:
    """What the summaries of each group tell together: open store-days, stores and quartiles of sales."""
    merged = summaries.groupBy(*by).agg(
        F.sum("n_open_days").alias("n_open_days"),
        F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("n_stores"),
        F.kll_merge_agg_bigint("sales").alias("sales"),
    )
    known = F.kll_sketch_get_n_bigint("sales") > 0
    quartiles = [F.when(known, F.kll_sketch_get_quantile_bigint("sales", F.lit(q))).alias(x) for x, q in QUARTILES.items()]
    return merged.select(*by, "n_open_days", "n_stores", *quartiles)


def answer_periods(summaries: DataFrame) -> DataFrame:
    """Every week, month, quarter and year with an open store."""
    starts = (F.struct(F.lit(x).alias("period"), F.trunc("Date", x).alias("period_start")) for x in PERIODS)
    return merged_summaries(summaries.select("*", F.inline(F.array(*starts))), "period", "period_start")


def sales_sketches_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summaries of all days, and answer all periods from them alone."""
    table = f"{new_run_dir(spark, 'sales_sketches_by_period')}/day_summaries"
    store_summaries(spark, table, panel(spark, data_dir, ["Sales", "Open"]))
    return answer_periods(read_summaries(spark, table))

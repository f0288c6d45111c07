"""Data-quality operators: column profiles, missing values, gaps and fills.

Profiles are computed with one aggregation over all columns and then turned
into one row per column with ``inline``, so a table is scanned once however
many columns it has.  Distinct values are counted column by column, and each
count reads its own column only.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Distinct values of a column that a task can easily remember.
MANY_VALUES = 200_000
# Tasks that share the rows of a frequent value.
SPREAD = 16


def _column_rows(fields: Sequence[Column]) -> Column:
    return F.inline(F.array(*fields))


def shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows (``n_rows``) and of columns (``n_columns``)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position (from 0), name, non-null count and type name."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_c{i}").alias("non_null_count"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(_column_rows(rows))


def _distinct_values(df: DataFrame, column: str, many: bool) -> DataFrame:
    """One row with the exact number of distinct non-null values of ``column``.

    A task that meets ``many`` values would have to remember most of its rows.  They are
    dealt out by value to small tasks first, and those of a frequent value to several.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    if many:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        values = values.repartition(partitions, F.col(column), F.spark_partition_id() % SPREAD)
    return values.agg(F.count_distinct(column).alias("n_distinct"))


def null_counts(df: DataFrame, many: int = MANY_VALUES) -> DataFrame:
    """One row per column: position, name, table rows, nulls and distinct non-null values.

    Estimates tell which columns have more than ``many`` values; all counts are exact.
    """
    aggs = [F.count(F.lit(1))]
    for c in df.columns:
        aggs += [F.count(c), F.approx_count_distinct(c)]
    n, *found = df.agg(*aggs).first()
    rows = [
        _distinct_values(df, c, found[2 * i + 1] > many).select(
            F.lit(i).cast("int").alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(n).cast("bigint").alias("n_rows"),
            F.lit(n - found[2 * i]).cast("bigint").alias("n_null"),
            "n_distinct",
        )
        for i, c in enumerate(df.columns)
    ]
    return functools.reduce(DataFrame.union, rows)


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def impute(df: DataFrame, fills: Mapping[str, Column]) -> DataFrame:
    """Replace nulls of each column in ``fills`` by its fill expression.

    Fill expressions are evaluated on the input row, so the fills are
    independent of each other, and filling a filled table changes nothing.
    """
    return df.withColumns({c: F.coalesce(F.col(c), expr.cast(df.schema[c].dataType)) for c, expr in fills.items()})


def date_gaps(df: DataFrame, key: str, date: str) -> DataFrame:
    """Runs of calendar dates without a row, between each key's first and last date.

    ``df`` must hold at most one row per (key, date).  Each row is compared
    with the previous date of its key; a difference above one day is a gap.
    """
    prev = F.lag(date).over(Window.partitionBy(key).orderBy(date))
    stepped = df.select(key, date).withColumn("_prev", prev)
    gaps = stepped.where(F.datediff(F.col(date), F.col("_prev")) > 1)
    return gaps.select(
        key,
        F.date_add(F.col("_prev"), 1).alias("gap_start"),
        F.date_sub(F.col(date), 1).alias("gap_end"),
        (F.datediff(F.col(date), F.col("_prev")) - 1).cast("int").alias("gap_days"),
    )

"""As-of join: for each row, the values of its key that were last known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the last of ``versions`` with the same key at or before their time.

    ``versions`` has columns ``key``, ``time`` and ``name``, at most one row per key and
    time.  Rows without an earlier version get null.  Both tables are sorted together by
    key and time, so no row is paired with more than one version.
    """
    both = rows.withColumn("is_row", F.lit(True)).unionByName(
        versions.select(key, time, name, F.lit(False).alias("is_row")), allowMissingColumns=True
    )
    until_now = Window.partitionBy(key).orderBy(time, "is_row").rowsBetween(Window.unboundedPreceding, 0)
    known = F.last(name, ignorenulls=True).over(until_now)
    return both.withColumn(name, known).where("is_row").drop("is_row")

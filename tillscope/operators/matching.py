"""Nearest rows of a pool by one number, for many rows at once, without comparing all pairs.

Pool rows are ranked by value within their group.  A row that looks for neighbours
gets the rank up to which pool rows are not greater, and its neighbours have the ranks
around it, so that one equi-join finds them.  Groups too large for one task are cut into
ranges of values; ranks then start where the range before ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a range of values, over all groups.
RANGE_ROWS = 2_000_000


def range_bounds(pool: DataFrame, value: str, rows_per_range: int = RANGE_ROWS) -> list[float]:
    """Values that cut ``pool`` into ranges of about ``rows_per_range`` rows, a thousand of them at most."""
    ranges = min(1000, pool.count() // rows_per_range + 1)
    return pool.approxQuantile(value, [i / ranges for i in range(1, ranges)], 0.001) if ranges > 1 else []


def nearest_by_value(
    wanted: DataFrame, pool: DataFrame, group: str, key: str, value: str, count: int, rows_per_range: int = RANGE_ROWS
) -> DataFrame:
    """For each row of ``wanted`` the ``count`` rows of ``pool`` in its ``group`` with the nearest ``value``.

    Both tables have the three named columns, without nulls; (group, key) is unique
    in each.  Equal distances go to the smaller key.  Returns ``wanted``'s group and
    key with ``nearest``, an array of (distance, key, row) structs in order, where row
    is the whole pool row.  Rows of ``wanted`` whose group has no pool row are absent.
    """
    bounds = range_bounds(pool, value, rows_per_range)
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda x: x < F.col(value))) if bounds else F.lit(0)
    whole = F.struct(*pool.columns)
    rows = pool.select(group, key, value, part.alias("part"), F.lit(1).alias("in_pool"), whole.alias("row")).unionByName(
        wanted.select(group, key, value, part.alias("part"), F.lit(0).alias("in_pool")), allowMissingColumns=True
    )
    in_part = Window.partitionBy(group, "part")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "part").agg(F.sum("in_pool").alias("size"))
    starts = starts.select(group, "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    # Of equal values the smallest key must be nearest on both sides, so each side has its own ranks.
    running = {
        "above": in_part.orderBy(value, F.desc("in_pool"), key),
        "below": in_part.orderBy(value, F.desc("in_pool"), F.desc(key)),
    }
    ranks = [F.sum("in_pool").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(x) for x, w in running.items()]
    ranked = rows.select("*", *ranks).join(starts, [group, "part"])
    ranked = ranked.withColumns({x: F.col(x) + F.col("start") for x in running})

    def placed(above, below):
        return F.explode(F.concat(*(F.transform(x, lambda r: F.struct(F.lit(s).alias("side"), r.alias("rank"))) for s, x in ((1, above), (0, below)))))

    entries = ranked.where("in_pool = 1").select(group, "row", placed(F.array("above"), F.array("below")).alias("place"))
    after = F.sequence(F.col("above") + 1, F.col("above") + count)
    until = F.sequence(F.col("above") - count + 1, F.col("above"))
    looking = ranked.where("in_pool = 0").select(group, key, value, placed(after, until).alias("place"))
    found = F.struct(
        F.abs(F.col(f"row.{value}") - F.col(value)).alias("distance"), F.col(f"row.{key}").alias("key"), F.col("row")
    )
    return looking.join(entries, [group, "place"]).groupBy(group, key).agg(
        F.slice(F.array_sort(F.collect_list(found)), 1, count).alias("nearest")
    )

"""Gaussian kernel density per group on a fixed grid, exact or binned.

For each group with n >= 2 values and sample standard deviation s > 0:

* bandwidth ``h = s * n ** (-1/5)`` (Scott's rule),
* ``grid_size`` points ``x_i = (min - cut*h) + i * (max - min + 2*cut*h) / (grid_size - 1)``,
* ``density(x) = sum_v exp(-((x - v) / h)**2 / 2) / (N * h * sqrt(2*pi))``,

where N counts the values of all groups, so the curves of all groups together
have area about 1.

The work is arranged so it does not grow with repeated values:

1. values are collapsed to (group, value, weight) - exact, and for whole-number
   measures such as daily sales the number of distinct values is bounded by
   their range rather than by the number of rows;
2. each distinct value is paired only with the grid points where its kernel is
   not exactly zero in double precision (``|x - v| <= 40 h``), so skipping the
   rest changes no sum;
3. the per-group parameters (one row per group) are computed first and counted;
   a few thousand of them are sent to the tasks, so the values of a large group
   never move to one task. With more groups than that a shuffle join takes over.

``binned_kde`` replaces each value by the weighted mean of a bin of width
``h / bins_per_bandwidth``.  With bin means the first-order error cancels, so
the error relative to the peak density is of order ``(1 / bins_per_bandwidth)**2 / 8``;
the work is then bounded by ``range / h * bins_per_bandwidth`` per group even
for continuous values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.workspace import shared_dir

# Kernel terms with |x - v| / h above this are exactly 0.0 in double precision.
KERNEL_REACH = 40.0
# Groups whose parameters (six numbers each) are sent to all tasks at most.
SENT_GROUPS = 10_000


def _clean(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    if not by:
        raise ValueError("kernel density needs at least one group column")
    cond = F.col(value).isNotNull()
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*by, F.col(value).cast("double").alias("_v"))


def _grid_params(clean: DataFrame, by: Sequence[str], grid_size: int, cut: float) -> DataFrame:
    stats = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # One row per group: a single-partition window over it is cheap.
    stats = stats.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    params = (
        stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", h)
        .withColumn("_lo", F.col("_min") - F.lit(cut) * F.col("_h"))
        .withColumn("_width", F.col("_max") - F.col("_min") + F.lit(2 * cut) * F.col("_h"))
        .withColumn("_norm", F.col("_total") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    )
    return params.select(*by, "_n", "_h", "_lo", "_width", "_norm", "_min")


def _attach(values: DataFrame, params: DataFrame, by: Sequence[str]) -> DataFrame:
    """Values with the parameters of their group.

    There is one row of parameters for each group.  Up to ``SENT_GROUPS`` of them
    go to the tasks, so that the values of a large group stay spread out.
    """
    small = params.count() <= SENT_GROUPS
    return values.join(F.broadcast(params) if small else params, on=list(by), how="inner")


def _grid_x(i: Column, grid_size: int) -> Column:
    return F.col("_lo") + i.cast("double") * F.col("_width") / F.lit(float(grid_size - 1))


def _evaluate(weighted: DataFrame, by: Sequence[str], grid_size: int) -> DataFrame:
    """Sum weighted kernels of (``_v``, ``_w``) rows over the grid points they reach."""
    step = F.col("_width") / F.lit(float(grid_size - 1))
    first = F.greatest(F.lit(0), F.ceil((F.col("_v") - F.lit(KERNEL_REACH) * F.col("_h") - F.col("_lo")) / step))
    last = F.least(
        F.lit(grid_size - 1),
        F.floor((F.col("_v") + F.lit(KERNEL_REACH) * F.col("_h") - F.col("_lo")) / step),
    )
    pairs = weighted.withColumn(
        "grid_index", F.explode(F.sequence(first.cast("int"), last.cast("int")))
    ).withColumn("x", _grid_x(F.col("grid_index"), grid_size))
    u = (F.col("x") - F.col("_v")) / F.col("_h")
    kernel = F.col("_w") * F.exp(F.lit(-0.5) * u * u)
    sums = pairs.groupBy(*by, "grid_index").agg(
        F.sum(kernel).alias("_sum"), F.first("x").alias("x"), F.first("_norm").alias("_norm")
    )
    return sums.select(
        *by, F.col("grid_index").cast("int"), "x", (F.col("_sum") / F.col("_norm")).alias("density")
    )


def _complete_grid(dens: DataFrame, params: DataFrame, by: Sequence[str], grid_size: int) -> DataFrame:
    """Every grid point of every group; points no value reaches have density 0."""
    grid = params.select(
        *by, "_lo", "_width", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))).alias("grid_index")
    ).select(*by, "grid_index", _grid_x(F.col("grid_index"), grid_size).alias("x"))
    joined = grid.join(dens.drop("x"), on=[*by, "grid_index"], how="left")
    return joined.select(*by, "grid_index", "x", F.coalesce("density", F.lit(0.0)).alias("density"))


def kde(
    df: DataFrame, value: str, by: Sequence[str], grid_size: int = 200, cut: float = 3.0
) -> DataFrame:
    """Exact Gaussian KDE of ``value`` per group: one row per (group, grid_index)."""
    by = list(by)
    clean = _clean(df, value, by)
    shared_dir(df.sparkSession)
    params = _grid_params(clean, by, grid_size, cut).checkpoint()
    weighted = clean.groupBy(*by, "_v").agg(F.count(F.lit(1)).cast("double").alias("_w"))
    dens = _evaluate(_attach(weighted, params, by), by, grid_size)
    return _complete_grid(dens, params, by, grid_size)


def binned_kde(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    grid_size: int = 200,
    cut: float = 3.0,
    bins_per_bandwidth: int = 10,
) -> DataFrame:
    """Gaussian KDE from values binned at ``h / bins_per_bandwidth``; exact grid."""
    by = list(by)
    clean = _clean(df, value, by)
    shared_dir(df.sparkSession)
    params = _grid_params(clean, by, grid_size, cut).checkpoint()
    counted = clean.groupBy(*by, "_v").agg(F.count(F.lit(1)).cast("double").alias("_n_v"))
    attached = _attach(counted, params, by)
    width = F.col("_h") / F.lit(float(bins_per_bandwidth))
    binned = attached.withColumn("_bin", F.floor((F.col("_v") - F.col("_min")) / width)).groupBy(
        *by, "_bin"
    ).agg(
        (F.sum(F.col("_v") * F.col("_n_v")) / F.sum("_n_v")).alias("_v"),
        F.sum("_n_v").alias("_w"),
        F.first("_h").alias("_h"),
        F.first("_lo").alias("_lo"),
        F.first("_width").alias("_width"),
        F.first("_norm").alias("_norm"),
    )
    dens = _evaluate(binned, by, grid_size)
    return _complete_grid(dens, params, by, grid_size)

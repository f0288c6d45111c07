"""Ordered selection: top-n rows per group, a seeded pick, and key lookups.

Row order never comes from file position; every operator takes an explicit
total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def take_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int, latest: bool = True
) -> DataFrame:
    """The ``n`` rows of each group with the greatest (``latest``) or smallest ``order``.

    Spark plans the ``row_number() <= n`` filter as a group limit that is also
    applied before the shuffle, so each task ships at most ``n`` rows per group.
    """
    keys = [F.desc(c) if latest else F.asc(c) for c in order]
    w = Window.partitionBy(*by).orderBy(*keys)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def seeded_rank(seed: int | str, key: str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key>'``; smallest value wins a seeded draw."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))


def sample_entity(candidates: DataFrame, key: str, seed: int | str) -> DataFrame:
    """One-row DataFrame: the ``key`` value of ``candidates`` picked by ``seed``.

    The same seed always picks the same value, whatever the partitioning.
    """
    return candidates.agg(F.min_by(F.col(key), seeded_rank(seed, key)).alias(key)).where(
        F.col(key).isNotNull()
    )


def lookup(spark: SparkSession, df: DataFrame, keys: Sequence[tuple], key_columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key tuple is in ``keys``; repeated keys give one row.

    The key list is supplied by the caller and is small, so it is broadcast.
    """
    schema = df.select(*key_columns).schema
    wanted = spark.createDataFrame(list(dict.fromkeys(tuple(k) for k in keys)), schema)
    return df.join(F.broadcast(wanted), list(key_columns), "left_semi")

"""Reading the text tables, and writing intermediate ones where all executors see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.workspace import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that no later loss recomputes it."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int, limit: int = 2_000_000) -> DataFrame:
    """``df``, of narrow rows counted beforehand, marked for broadcast if at most ``limit``.

    Beyond the limit the join shuffles both sides.
    """
    return F.broadcast(df) if rows <= limit else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one-column table ``ids``."""
    ids = written(ids.where("doc_id is not null").distinct(), "removed")
    return docs.join(small_side(ids, ids.count()), "doc_id", "left_anti").select(docs.columns)

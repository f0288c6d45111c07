"""Upsert into a partitioned Parquet table without a table format.

Tables kept current by merges (the day table and those derived from it) are
plain Parquet partitioned by the month of a date column and by a hash bucket
of the key (``key_bucket``).  A merge rewrites only the (month, bucket)
partitions its batch touches, so a handful of late reports rewrites a handful
of small slices, not whole months:

1. resolve the batch to one row per key (latest by the order columns);
2. read the touched partitions of the table (partition pruning, then a
   semi-join on the exact (month, bucket) pairs);
3. keep, per key, the latest of the old and new rows;
4. write the result to a staging folder, then replace exactly those
   partitions with a dynamic partition overwrite.

Because step 3 keeps the maximum by the order columns, merging a batch twice,
or its pieces in any order, gives the same table.  The staging copy makes the
overwrite safe: the partitions being replaced are never read by the job that
replaces them.  The staging folder is named after the batch: streaming jobs use the
batch id, and other merges a digest of the rows.  A merge that was interrupted while
it replaced partitions therefore finds its complete copy when it is run again, and
merges it with what is left of the table.

The bucket count is a property of a table: pick it so one (month, bucket)
partition stays a comfortable task size (for example a few hundred buckets for
a chain-wide day table at full scale); all writers of a table must use the same
count.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators.current import latest_per_key, sorting_tasks

MONTH_PARTITION = "date_month"
BUCKET_PARTITION = "key_bucket"
PARTITION_COLUMNS = [MONTH_PARTITION, BUCKET_PARTITION]
# Buckets of the tables this package writes, unless a caller chooses otherwise.
DEFAULT_BUCKETS = 4

PARTITION_FIELDS = [
    T.StructField(MONTH_PARTITION, T.StringType()),
    T.StructField(BUCKET_PARTITION, T.IntegerType()),
]


def month_key(date_col: str) -> Column:
    """Partition value of a date: its month as ``YYYY-MM``."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def key_bucket(key_col: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash bucket of a key, 0 to ``buckets - 1``."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets)).cast("int")


def with_partitions(df: DataFrame, date_col: str, key_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``df`` with its month and key-bucket partition columns."""
    return df.withColumn(MONTH_PARTITION, month_key(date_col)).withColumn(
        BUCKET_PARTITION, key_bucket(key_col, buckets)
    )


def with_partition_fields(schema: T.StructType) -> T.StructType:
    """``schema`` followed by the two partition columns."""
    return T.StructType(list(schema.fields) + PARTITION_FIELDS)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with ``schema`` (partition columns included), without them.

    A table that nothing has been written to yet is empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop(*PARTITION_COLUMNS)
    return spark.read.schema(schema).parquet(path).drop(*PARTITION_COLUMNS)


def _write(df: DataFrame, path: str, dynamic: bool, together: bool) -> None:
    # Rebalancing brings the rows of a partition together, and adaptive execution
    # splits a large partition into several tasks and files.
    if not together:
        df = df.hint("rebalance", *map(F.col, PARTITION_COLUMNS))
    writer = df.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, together: bool = False) -> None:
    """Write ``df`` (with its partition columns) as a new partitioned table.

    ``together`` says that few tasks share the rows of a partition already, which saves a shuffle.
    """
    _write(df, path, dynamic=False, together=together)


def replace_partitions(df: DataFrame, path: str, together: bool = True) -> None:
    """Replace exactly the partitions present in ``df`` (others are kept); ``together`` as above."""
    _write(df, path, dynamic=True, together=together)


@contextlib.contextmanager
def read_by_tasks(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Meanwhile files are read by about ``tasks`` tasks or more; None leaves their number as it is."""
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    if tasks is not None:
        spark.conf.set(setting, max(tasks, int(before or 0)))
    try:
        yield
    finally:
        if before is not None:
            spark.conf.set(setting, before)
        elif tasks is not None:
            spark.conf.unset(setting)


def read_by_rows(spark: SparkSession, rows: DataFrame) -> contextlib.AbstractContextManager[None]:
    """Meanwhile files are read by as many tasks as ``rows`` need, not only as their bytes do.

    A task that deals out rows to many others sorts them first, on disk if they are too many.
    """
    return read_by_tasks(spark, sorting_tasks(spark, rows.count()))


def touched_partitions(df: DataFrame) -> tuple[list[tuple[str, int]], str, int]:
    """The (month, bucket) pairs present in ``df``, a digest of its rows, and how many there are.

    The pairs are bounded by months times buckets and fetched to plan the rewrite.
    The digest does not depend on the order of the rows.
    """
    rows = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    found = df.groupBy(*PARTITION_COLUMNS).agg(F.count("*"), rows).collect()
    digest = hashlib.sha256(repr(sorted(map(tuple, found))).encode()).hexdigest()
    return sorted((r[0], r[1]) for r in found), digest[:32], sum(r[2] for r in found)


def restrict_to(spark: SparkSession, df: DataFrame, touched: list[tuple[str, int]]) -> DataFrame:
    """Rows of a partitioned table in the given (month, bucket) pairs.

    The month and bucket lists prune the scan to a superset; a broadcast
    semi-join on the exact pairs (a list bounded by months times buckets)
    keeps only the touched ones.
    """
    months = sorted({m for m, _ in touched})
    buckets = sorted({b for _, b in touched})
    pairs = spark.createDataFrame(touched, T.StructType(PARTITION_FIELDS))
    pruned = df.where(F.col(MONTH_PARTITION).isin(months) & F.col(BUCKET_PARTITION).isin(buckets))
    return pruned.join(F.broadcast(pairs), PARTITION_COLUMNS, "left_semi")


def upsert_partitions(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    date_col: str,
    bucket_col: str,
    buckets: int = DEFAULT_BUCKETS,
    staging: str | None = None,
) -> list[tuple[str, int]]:
    """Merge ``updates`` into ``table``; returns the (month, bucket) pairs rewritten.

    ``updates`` has the table's columns, perhaps several rows per key, without
    the partition columns, which are derived from ``date_col`` and ``bucket_col``.  ``staging`` names the
    staging folder (by default after the rows of the batch).  A complete copy that an
    interrupted attempt left there is merged too, since the table may have lost rows that
    it holds.  The copy written by this call is removed once the partitions are replaced.
    """
    staged_updates = with_partitions(updates, date_col, bucket_col, buckets)
    schema = staged_updates.schema
    touched, digest, n_rows = touched_partitions(staged_updates)
    if not touched:
        return []
    if staging is None:
        staging = f"{table.rstrip('/')}_staging/{digest}"
    combined = staged_updates
    if path_exists(spark, table):
        present = restrict_to(spark, spark.read.schema(schema).parquet(table), touched)
        n_rows += present.count()
        combined = present.unionByName(combined)
    if path_exists(spark, f"{staging}/_SUCCESS"):
        left = spark.read.schema(schema).parquet(staging)
        n_rows += left.count()
        combined = combined.unionByName(left)
        staging = f"{staging}-{uuid.uuid4().hex}"
    tasks = sorting_tasks(spark, n_rows)
    merged = latest_per_key(combined, [*PARTITION_COLUMNS, *keys], order, by_range=True, partitions=tasks)
    with read_by_tasks(spark, tasks):
        write_partitioned(merged.select(*schema.names), staging, together=True)
        replace_partitions(spark.read.schema(schema).parquet(staging).select(*schema.names), table)
    remove_own_folder(spark, staging)
    return touched

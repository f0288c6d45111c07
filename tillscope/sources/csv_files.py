"""Read the chain's CSV exports (daily sales file and store file) into typed tables.

Spark's CSV reader finds columns by the header and reads every field as text;
each known column is then checked against its form and cast by name, so the
files may order their columns freely, and columns the chain did not define are
passed through as text.  ``''`` and ``NA`` mean missing; whole numbers may be
written ``2014.0`` (nullable integers are exported as floats), which a plain
integer cast would silently turn into null.  A row whose known field cannot be
parsed is kept with that field null and reported in ``_problem``, so nothing
is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.csv_uploads import DAILY_FIELDS, MISSING_TOKENS, STORE_FIELDS, typed_field


def read_csv_table(spark: SparkSession, path: str, fields: list[tuple[str, str]]) -> DataFrame:
    """CSV files at ``path`` with a header; known columns typed, others kept as text."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    kinds = dict(fields)
    cols = []
    problems = []
    for column in raw.columns:
        name = column.removeprefix("\ufeff")
        clean = F.regexp_replace(F.col(f"`{column}`"), r"\r\z", "")
        text = F.when(~clean.isin(*MISSING_TOKENS), clean)
        if name in kinds:
            value, ok = typed_field(text, kinds[name])
            cols.append(value.alias(name))
            problems.append(F.when(~ok, F.lit(f"{name} is not a valid {kinds[name]}")))
        else:
            cols.append(text.alias(name))
    problem = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    return raw.select(*cols, problem.alias("_problem"))


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily sales export: one row per store and day."""
    return read_csv_table(spark, path, DAILY_FIELDS)


def read_store_csv(spark: SparkSession, path: str) -> DataFrame:
    """The store attribute export: one row per store."""
    return read_csv_table(spark, path, STORE_FIELDS)

"""Declared schemas and Parquet readers for the three input tables.

Reading with a declared schema (instead of trusting whatever a file says)
keeps types stable across file versions; Parquet resolves columns by name, so
column order in the files does not matter and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per delivered till report.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("Store", T.LongType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Sales", T.LongType()),
        T.StructField("Customers", T.LongType()),
        T.StructField("Open", T.IntegerType()),
        T.StructField("Promo", T.IntegerType()),
        T.StructField("StateHoliday", T.StringType()),
        T.StructField("SchoolHoliday", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The daily measure columns of a report, in table order (Store to SchoolHoliday).
DAY_COLUMNS = [
    "Store",
    "Date",
    "DayOfWeek",
    "Sales",
    "Customers",
    "Open",
    "Promo",
    "StateHoliday",
    "SchoolHoliday",
]

# One row per store from the attribute extract.
MASTER_SCHEMA = T.StructType(
    [
        T.StructField("Store", T.LongType()),
        T.StructField("StoreType", T.StringType()),
        T.StructField("Assortment", T.StringType()),
        T.StructField("CompetitionDistance", T.DoubleType()),
        T.StructField("CompetitionOpenSinceMonth", T.IntegerType()),
        T.StructField("CompetitionOpenSinceYear", T.IntegerType()),
        T.StructField("Promo2", T.IntegerType()),
        T.StructField("Promo2SinceWeek", T.IntegerType()),
        T.StructField("Promo2SinceYear", T.IntegerType()),
        T.StructField("PromoInterval", T.StringType()),
    ]
)

MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]

# One row per line of an uploaded CSV file.
CSV_UPLOADS_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_store_day_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw report feed, every delivered row, with its declared schema."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def read_store_master(spark: SparkSession, path: str) -> DataFrame:
    """The raw store attribute extract, repeated rows included."""
    return spark.read.schema(MASTER_SCHEMA).parquet(path)


def read_csv_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files uploaded by stores on the older system."""
    return spark.read.schema(CSV_UPLOADS_SCHEMA).parquet(path)

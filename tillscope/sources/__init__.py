"""Readers for the chain's data: till reports, store master and CSV uploads."""

from tillscope.sources.csv_files import read_csv_table, read_daily_csv, read_store_csv
from tillscope.sources.csv_uploads import (
    parse_daily_uploads,
    parse_store_uploads,
    upload_rejects,
    write_parsed_uploads,
)
from tillscope.sources.tables import (
    CSV_UPLOADS_SCHEMA,
    MASTER_COLUMNS,
    MASTER_SCHEMA,
    REPORT_SCHEMA,
    read_csv_uploads,
    read_store_day_reports,
    read_store_master,
    table_path,
)

__all__ = [
    "CSV_UPLOADS_SCHEMA",
    "MASTER_COLUMNS",
    "MASTER_SCHEMA",
    "REPORT_SCHEMA",
    "parse_daily_uploads",
    "parse_store_uploads",
    "read_csv_table",
    "read_csv_uploads",
    "read_daily_csv",
    "read_store_day_reports",
    "read_store_csv",
    "read_store_master",
    "table_path",
    "upload_rejects",
    "write_parsed_uploads",
]

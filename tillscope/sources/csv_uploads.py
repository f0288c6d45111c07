"""Parse the raw CSV files uploaded by stores on the older system.

Each row of ``csv_uploads`` is one line of one file (``upload_id``).  Line 1 is
the header; columns are found by header name, so files may order them freely
and add columns the parser ignores (such as a free-text ``Note``).

Parsing is done with native Spark expressions, line by line:

* a leading byte order mark (U+FEFF) and one trailing carriage return are
  removed; lines that are then empty are skipped;
* the line is split into fields by one linear regular-expression scan that
  treats commas inside double quotes as text (an unterminated quote runs to the
  end of the line); enclosing quotes are then removed;
* each wanted column is looked up by its header position, ``''`` and ``NA``
  mean missing, and the text is checked against the column's form before it is
  cast: whole numbers allow a sign and a ``.0`` suffix, dates must be
  ``YYYY-MM-DD``, decimals are plain digits with an optional fraction.

A data line is either a parsed row or a reject (wrong field count, missing
key, or an unparsable field), never both.  The header is attached to its lines
by a join on upload_id; header rows are few and small, so the planner
broadcasts them and one large file is read in parallel like any other input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAILY_PREFIX = "daily_"
STORES_PREFIX = "stores_"

# Wanted columns of daily files, with the form their text must have.
DAILY_FIELDS = [
    ("Store", "bigint"),
    ("DayOfWeek", "int"),
    ("Date", "date"),
    ("Sales", "bigint"),
    ("Customers", "bigint"),
    ("Open", "int"),
    ("Promo", "int"),
    ("StateHoliday", "string"),
    ("SchoolHoliday", "int"),
]
DAILY_REQUIRED = ["Store", "Date"]

# Wanted columns of store files.
STORE_FIELDS = [
    ("Store", "bigint"),
    ("StoreType", "string"),
    ("Assortment", "string"),
    ("CompetitionDistance", "double"),
    ("CompetitionOpenSinceMonth", "int"),
    ("CompetitionOpenSinceYear", "int"),
    ("Promo2", "int"),
    ("Promo2SinceWeek", "int"),
    ("Promo2SinceYear", "int"),
    ("PromoInterval", "string"),
]
STORE_REQUIRED = ["Store"]

# Text forms accepted for each target type.
WHOLE_NUMBER = r"^-?[0-9]+(\.0)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Field texts that stand for a missing value.
MISSING_TOKENS = ["", "NA"]


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"\r\z", "")


# A comma and the field after it: runs of characters other than comma and
# quote, quoted segments (which may hold commas), or an unterminated quote
# running to the end of the line.  Possessive quantifiers keep the scan linear.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: split on commas outside double quotes, enclosing quotes removed."""
    # Every match starts at a comma, so a leading comma is added for the first
    # field and no match is empty (an empty match would skip the next comma).
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        enclosed = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
        return F.when(enclosed, x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)

    return F.transform(fields, unquote)


def typed_field(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, text is acceptable) of a field whose missing tokens are already null."""
    if kind == "string":
        return raw, F.lit(True)
    if kind in ("bigint", "int"):
        digits = F.regexp_replace(raw, r"\.0\z", "")
        ok_form = raw.rlike(WHOLE_NUMBER)
        value = F.when(ok_form, digits.try_cast(kind))
    elif kind == "date":
        ok_form = raw.rlike(ISO_DATE)
        value = F.when(ok_form, F.try_to_date(raw, "yyyy-MM-dd"))
    elif kind == "double":
        ok_form = raw.rlike(DECIMAL)
        value = F.when(ok_form, raw.try_cast("double"))
    else:
        raise ValueError(f"unknown field kind {kind}")
    return value, raw.isNull() | value.isNotNull()


@dataclass(frozen=True)
class ParsedUploads:
    """Parsed rows and rejects of one kind of upload file."""

    rows: DataFrame
    rejects: DataFrame


def parse_uploads(
    uploads: DataFrame, prefix: str, fields: list[tuple[str, str]], required: list[str]
) -> ParsedUploads:
    """Parse the files whose name starts with ``prefix`` into typed rows and rejects."""
    files = uploads.where(F.col("file_name").startswith(prefix)).withColumn(
        "_text", clean_line(F.col("line"))
    )
    headers = files.where(F.col("line_no") == 1).select(
        "upload_id", split_fields(F.col("_text")).alias("_header")
    )
    data = files.where((F.col("line_no") != 1) & (F.col("_text") != ""))
    # Stage 1: the fields of each line, made by a generator so later
    # expressions read the split result instead of re-running the split.
    lines = data.join(headers, "upload_id", "left").withColumn(
        "_fields", F.explode(F.array(split_fields(F.col("_text"))))
    )
    # Stage 2: the text of each wanted column, with missing tokens as null.
    raw_cols = []
    for i, (name, _) in enumerate(fields):
        pos = F.array_position(F.col("_header"), name).cast("int")
        raw = F.when((pos > 0) & (pos <= F.size("_fields")), F.element_at(F.col("_fields"), pos))
        raw_cols.append(F.when(~raw.isin(*MISSING_TOKENS), raw).alias(f"_raw{i}"))
    texts = lines.select(
        "upload_id",
        "line_no",
        "file_name",
        "line",
        "uploaded_at",
        F.col("_header").isNull().alias("_no_header"),
        (F.size("_fields") != F.size("_header")).alias("_bad_count"),
        *raw_cols,
    )
    # Stage 3: typed values and the reason a line is rejected.  They come out of
    # a generator too, so the split into rows and rejects filters its output
    # rather than being pushed down and expanded into the stages below.
    values: dict[str, Column] = {}
    parse_checks: list[tuple[Column, str]] = []
    for i, (name, kind) in enumerate(fields):
        value, ok = typed_field(F.col(f"_raw{i}"), kind)
        values[name] = value
        parse_checks.append((~ok, f"{name} is not a valid {kind}"))
    checks = [
        (F.col("_no_header"), "file has no header line"),
        (F.col("_bad_count"), "field count differs from header"),
        *[(values[name].isNull(), f"{name} is missing") for name in required],
        *parse_checks,
    ]
    reason = None
    for bad, text in checks:
        reason = F.when(bad, F.lit(text)) if reason is None else reason.when(bad, F.lit(text))
    parsed = F.struct(*[v.alias(n) for n, v in values.items()], reason.alias("reason"))
    typed = texts.select(
        "upload_id", "line_no", "file_name", "line", "uploaded_at", F.inline(F.array(parsed))
    )
    rows = typed.where(F.col("reason").isNull()).select(
        "upload_id", "line_no", *[n for n, _ in fields], "uploaded_at"
    )
    rejects = typed.where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "file_name", "line", "reason"
    )
    return ParsedUploads(rows=rows, rejects=rejects)


def parse_daily_uploads(uploads: DataFrame) -> ParsedUploads:
    """Daily sales files (``daily_...``) as typed store-day rows and rejects."""
    return parse_uploads(uploads, DAILY_PREFIX, DAILY_FIELDS, DAILY_REQUIRED)


def parse_store_uploads(uploads: DataFrame) -> ParsedUploads:
    """Store attribute files (``stores_...``) as typed store rows and rejects."""
    return parse_uploads(uploads, STORES_PREFIX, STORE_FIELDS, STORE_REQUIRED)


def upload_rejects(uploads: DataFrame) -> DataFrame:
    """Every unparsable data line of both kinds of files."""
    return parse_daily_uploads(uploads).rejects.unionByName(parse_store_uploads(uploads).rejects)


def write_rejects(uploads: DataFrame, path: str) -> None:
    """Job: write the quarantine table of unparsable lines."""
    upload_rejects(uploads).write.mode("overwrite").parquet(path)


def write_parsed_uploads(spark: SparkSession, uploads: DataFrame, out_dir: str) -> dict[str, str]:
    """Job: write parsed daily rows, parsed store rows and the reject table under ``out_dir``."""
    daily = parse_daily_uploads(uploads)
    store = parse_store_uploads(uploads)
    paths = {
        "daily_rows": f"{out_dir}/daily_rows",
        "store_rows": f"{out_dir}/store_rows",
        "rejects": f"{out_dir}/upload_rejects",
    }
    daily.rows.write.mode("overwrite").parquet(paths["daily_rows"])
    store.rows.write.mode("overwrite").parquet(paths["store_rows"])
    daily.rejects.unionByName(store.rejects).write.mode("overwrite").parquet(paths["rejects"])
    return paths

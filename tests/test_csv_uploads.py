"""CSV upload parsing against hand-worked lines and a plain Python parser."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tillscope.sources import CSV_UPLOADS_SCHEMA, parse_daily_uploads, parse_store_uploads, read_csv_uploads
from tillscope.sources.csv_uploads import DAILY_FIELDS, STORE_FIELDS

T0 = dt.datetime(2015, 2, 1, 8, 0)

# Made-up upload files with the dirt the older system produces.
DAILY_LINES = [
    "﻿Date,Store,Sales,Note,Customers,Open,Promo,StateHoliday,SchoolHoliday,DayOfWeek\r",
    '2015-01-05,100,5000,"late, but fine",500,1,0,0,0,1\r',
    "2015-01-06,100,2014.0,,NA,1,0,a,0,2\r",
    "06.01.2015,101,10,,1,1,0,0,0,2\r",
    "2015-01-06,101,n/a,,1,1,0,0,0,2\r",
    "\r",
    "2015-01-07,101,10,,1,1,0,0,0\r",
    '2015-01-08,102,"7",x,1,"1",0,"0",0,4\r',
    ",103,1,,1,1,0,0,0,4\r",
]
STORE_LINES = [
    "Store,PromoInterval,CompetitionDistance,StoreType,Assortment,Promo2,CompetitionOpenSinceMonth,"
    "CompetitionOpenSinceYear,Promo2SinceWeek,Promo2SinceYear",
    '7,"Jan,Apr,Jul,Oct",1090.0,a,c,1,6.0,2009,NA,',
    "8,,abc,a,a,0,,,,",
    "9,,20,b,b,0,5,2001.0,,",
]


def uploads_df(spark):
    rows = [(1, "daily_1_201501.csv", i + 1, line, T0) for i, line in enumerate(DAILY_LINES)]
    rows += [(2, "stores_2.csv", i + 1, line, T0) for i, line in enumerate(STORE_LINES)]
    rows += [(3, "other.txt", 1, "Store", T0)]
    return spark.createDataFrame(rows, CSV_UPLOADS_SCHEMA)


def test_daily_lines(spark):
    parsed = parse_daily_uploads(uploads_df(spark))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [2, 3, 8]
    assert (rows[2].Store, rows[2].Date, rows[2].Sales, rows[2].Customers) == (100, dt.date(2015, 1, 5), 5000, 500)
    assert (rows[3].Sales, rows[3].Customers, rows[3].StateHoliday) == (2014, None, "a")
    assert (rows[8].Sales, rows[8].Open, rows[8].StateHoliday, rows[8].DayOfWeek) == (7, 1, "0", 4)
    rejects = {r.line_no: r for r in parsed.rejects.collect()}
    assert sorted(rejects) == [4, 5, 7, 9]
    assert rejects[4].line == DAILY_LINES[3]


def test_store_lines(spark):
    parsed = parse_store_uploads(uploads_df(spark))
    rows = {r.line_no: r for r in parsed.rows.collect()}
    assert sorted(rows) == [2, 4]
    r = rows[2]
    assert (r.Store, r.PromoInterval, r.CompetitionDistance, r.CompetitionOpenSinceMonth) == (7, "Jan,Apr,Jul,Oct", 1090.0, 6)
    assert (r.Promo2SinceWeek, r.Promo2SinceYear) == (None, None)
    assert rows[4].CompetitionOpenSinceYear == 2001
    assert [x.line_no for x in parsed.rejects.collect()] == [3]


# A plain Python statement of the parsing rules, line by line.
KINDS = {"bigint": r"-?[0-9]+(\.0)?", "int": r"-?[0-9]+(\.0)?", "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
         "double": r"-?[0-9]+(\.[0-9]+)?", "string": r".*"}


def py_split(text: str) -> list[str]:
    fields, cur, quoted = [], "", False
    for ch in text:
        if ch == "," and not quoted:
            fields.append(cur)
            cur = ""
            continue
        if ch == '"':
            quoted = not quoted
        cur += ch
    fields.append(cur)
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def py_parse(lines: list, fields: list, required: list) -> tuple[set, set]:
    files = {}
    for upload_id, line_no, text in lines:
        text = text.removeprefix("﻿")
        text = text[:-1] if text.endswith("\r") else text
        files.setdefault(upload_id, {})[line_no] = text
    good, bad = set(), set()
    for upload_id, content in files.items():
        header = py_split(content[1]) if 1 in content else None
        for line_no, text in content.items():
            if line_no == 1 or text == "":
                continue
            values = py_split(text)
            ok = header is not None and len(values) == len(header)
            if ok:
                for name, kind in fields:
                    raw = values[header.index(name)] if name in header else None
                    raw = None if raw in ("", "NA") else raw
                    if raw is None:
                        ok = ok and name not in required
                    elif not re.fullmatch(KINDS[kind], raw):
                        ok = False
                    elif kind == "date":
                        try:
                            dt.date.fromisoformat(raw)
                        except ValueError:
                            ok = False
            (good if ok else bad).add((upload_id, line_no))
    return good, bad


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_uploads_match_plain_parser(spark, data_root, dataset):
    uploads = read_csv_uploads(spark, f"{data_root}/{dataset}/csv_uploads.parquet")
    for prefix, fields, required, parse in (
        ("daily_", DAILY_FIELDS, ["Store", "Date"], parse_daily_uploads),
        ("stores_", STORE_FIELDS, ["Store"], parse_store_uploads),
    ):
        lines = [
            (r.upload_id, r.line_no, r.line)
            for r in uploads.where(uploads.file_name.startswith(prefix)).collect()
        ]
        good, bad = py_parse(lines, fields, required)
        parsed = parse(uploads)
        assert {(r.upload_id, r.line_no) for r in parsed.rows.collect()} == good
        assert {(r.upload_id, r.line_no) for r in parsed.rejects.collect()} == bad

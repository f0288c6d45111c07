"""Stores that stop reporting, noticed while reports stream in.

A report is *fresh* if its day is later than all days of the store reported before it.
Spark keeps the fresh reports of every store as keyed state.  They can be merged in any
order: a report read late may turn out to be fresh, or end the freshness of others.  Each
batch logs what the state of its stores says now, under the number of the batch, so that
a batch repeated after a restart replaces what it had written.

A silence that no report has ended has a deadline instead.  It runs out once any store's
report arrives later than that, so the clock is the feed's own and a pause of the stream
raises no alerts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillscope.operators.merge import path_exists
from tillscope.streaming.jobs import StreamLayout

SILENT_DAYS = 7
REPORT_FIELDS = ["Store", "Date", "received_at", "report_id"]
FIRST_REPORTS = "Store long, Date date, received_at timestamp_ntz, report_id long"
#: Day numbers, arrival times in microseconds and ids of a store's fresh reports.
FRESH_REPORTS = "days array<long>, received array<long>, reports array<long>"
#: One silence, or the time since the last fresh report, and when the store was last heard of.
STORE_SILENCES = (
    "Store long, last_date date, silent_since timestamp_ntz, resumed_at timestamp_ntz, heard_at timestamp_ntz"
)
LOG_SCHEMA = f"{STORE_SILENCES}, batch_id long"


def first_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest report of each store and day in a part of the feed, and its latest one.

    Intraday reports of one store go no further, so they cannot fill the store's task.
    """
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by([("received_at", "ascending"), ("report_id", "ascending")])
        for end in ("first", "last"):
            found = rows.group_by(["Store", "Date"], use_threads=False).aggregate([("received_at", end), ("report_id", end)])
            yield from found.rename_columns(REPORT_FIELDS).to_batches()


def fresh(days: np.ndarray, received: np.ndarray, reports: np.ndarray) -> tuple[np.ndarray, ...]:
    """The reports whose day is later than that of every one received before them, in order of arrival."""
    order = np.lexsort((reports, received))
    days, received, reports = days[order], received[order], reports[order]
    latest = np.maximum.accumulate(days)
    is_fresh = np.append(True, days[1:] > latest[:-1]) if len(days) else np.zeros(0, bool)
    return days[is_fresh], received[is_fresh], reports[is_fresh]


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, silent_days: int) -> Iterator[pd.DataFrame]:
    parts = [[np.array(x, np.int64) for x in state.get]] if state.exists else []
    for frame in frames:
        days = pd.to_datetime(frame["Date"]).to_numpy().astype("datetime64[D]").astype(np.int64)
        received = frame["received_at"].to_numpy().astype("datetime64[us]").astype(np.int64)
        parts.append([days, received, frame["report_id"].to_numpy()])
    heard = max(int(part[1].max()) for part in parts)
    days, received, reports = fresh(*(np.concatenate(x) for x in zip(*parts)))
    state.update((days.tolist(), received.tolist(), reports.tolist()))
    silent = np.append(np.diff(received) > silent_days * 86_400_000_000, True)
    resumed = np.append(received[1:].astype("datetime64[us]"), np.datetime64("NaT"))
    yield pd.DataFrame(
        {
            "Store": key[0],
            "last_date": days[silent].astype("datetime64[D]").astype(object),
            "silent_since": received[silent].astype("datetime64[us]"),
            "resumed_at": resumed[silent],
            "heard_at": np.datetime64(heard, "us"),
        }
    )


def store_silences(reports: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Stream of every touched store's silences so far, its last fresh report included."""
    first = reports.select(*REPORT_FIELDS).mapInArrow(first_reports, FIRST_REPORTS)
    follow = functools.partial(_follow, silent_days=silent_days)
    return first.groupBy("Store").applyInPandasWithState(
        follow, STORE_SILENCES, FRESH_REPORTS, "update", GroupStateTimeout.NoTimeout
    )


def silences_handler(spark: SparkSession, layout: StreamLayout, batch: DataFrame, batch_id: int) -> None:
    """Log the silences of the stores in a batch."""
    batch.write.mode("overwrite").parquet(f"{layout.table('silences')}/batch_id={batch_id}")


def read_alerts(spark: SparkSession, layout: StreamLayout, silent_days: int = SILENT_DAYS) -> DataFrame:
    """Each silence of more than ``silent_days`` days once, as the last batch with its store tells it."""
    path = layout.table("silences")
    log = spark.read.schema(LOG_SCHEMA)
    log = log.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)
    last = log.groupBy("Store").agg(F.max("batch_id").alias("batch_id"))
    clock = log.agg(F.max("heard_at")).scalar()
    alert_at = F.col("silent_since") + F.make_dt_interval(F.lit(silent_days))
    return (
        log.join(last, ["Store", "batch_id"], "left_semi")
        .where(F.col("resumed_at").isNotNull() | (clock > alert_at))
        .select("Store", "last_date", "silent_since", alert_at.alias("alert_at"), "resumed_at")
    )

"""Ranges around sales forecasts that hold the actual sales with a chance of 80 %.

Forecasts of past weeks, made from what was known before them, show how far sales end up
from what is expected.  The ratios of actual to expected sales are ranked; the range
reaches from their 10 % to their 90 % quantile, times the forecast.  Both the latest weeks
and the same weeks one year earlier count, since errors depend on the season too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.plans.forecast import (
    HOLDOUT_DAYS,
    fit_baseline,
    forecast_next_days,
    histories,
    predict_baseline,
    reported_rows,
    split_rows,
)
from tillscope.plans.panel import open_days

CHANCE = 0.8
# A store with fewer known errors takes the range of its type.
LEAST_ERRORS = 30
# Without any known errors the range reaches from nothing to twice the forecast.
UNKNOWN = (0.0, 2.0)


Model = dict[str, DataFrame]


def fitted_forecast(model: Model, past: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` with the baseline's forecast, which knows their promotions, holidays and closures."""
    return predict_baseline(model, days)


def blind_forecast(model: Model, past: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` with the forecast made for coming weeks from stored rows, which knows the calendar only."""
    coming = forecast_next_days(past, stored=True, model=model)
    return days.join(coming.select("Store", "Date", "forecast"), ["Store", "Date"])


def past_periods(end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """First day of the six weeks before ``end``, and ``end``; the same one year earlier."""
    ends = [end - dt.timedelta(weeks=weeks_back) for weeks_back in (0, 52)]
    return [(last - dt.timedelta(days=HOLDOUT_DAYS), last) for last in ends]


def past_ratios(
    rows: DataFrame,
    end: dt.date,
    models: dict[dt.date | None, Model],
    method: Callable[[Model, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Actual to expected sales on open days of the ``past_periods`` of ``end``.

    ``models`` has the baseline fitted on the days before the first day of each period.
    """
    found = []
    for first, last in past_periods(end):
        past = rows.where(F.col("Date") < F.lit(first))
        days = rows.where((F.col("Date") >= F.lit(first)) & (F.col("Date") < F.lit(last)))
        scored = open_days(method(models[first], past, days)).where("Sales is not null and forecast > 0")
        found.append(scored.select("Store", "StoreType", (F.col("Sales") / F.col("forecast")).alias("ratio")))
    return found[0].union(found[1])


def ratio_ranges(ratios: DataFrame, stores: DataFrame) -> DataFrame:
    """(Store, low, high) for every row of ``stores``, which has Store and StoreType."""
    tails = F.lit([(1 - CHANCE) / 2, (1 + CHANCE) / 2])
    quantiles = F.percentile_approx("ratio", tails, F.lit(10_000))
    own = ratios.groupBy("Store").agg(quantiles.alias("own"), F.count("*").alias("n"))
    of_type = ratios.groupBy("StoreType").agg(quantiles.alias("of_type"))
    known = stores.join(own.where(F.col("n") >= LEAST_ERRORS), "Store", "left").join(of_type, "StoreType", "left")
    found = F.coalesce("own", "of_type", F.array(*map(F.lit, UNKNOWN)))
    return known.select("Store", found[0].alias("low"), found[1].alias("high"))


def with_ranges(forecasts: DataFrame, ratios: DataFrame) -> DataFrame:
    """``forecasts`` with the lower and upper end of their range."""
    stores = forecasts.groupBy("Store").agg(F.max("StoreType").alias("StoreType"))
    return forecasts.join(ratio_ranges(ratios, stores), "Store").select(
        "Store",
        "Date",
        "Sales",
        "Open",
        "forecast",
        (F.col("forecast") * F.col("low")).alias("lower"),
        (F.col("forecast") * F.col("high")).alias("upper"),
    )


def sales_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the last six weeks and of the coming six, each with its range."""
    history = reported_rows(spark, data_dir)
    train, test, cut = split_rows(history)
    end = cut + dt.timedelta(days=HOLDOUT_DAYS)
    firsts = dict.fromkeys([None, cut, *[first for e in (cut, end) for first, _ in past_periods(e)]])
    models = {first: fit_baseline(known) for first, known in zip(firsts, histories(history, list(firsts)))}
    past = with_ranges(fitted_forecast(models[cut], train, test), past_ratios(train, cut, models, fitted_forecast))
    types = history.groupBy("Store").agg(F.max("StoreType").alias("StoreType"))
    coming = forecast_next_days(history, stored=True, model=models[None]).join(types, "Store").withColumns(
        {"Sales": F.lit(None).cast("long"), "Open": F.lit(None).cast("int")}
    )
    return past.union(with_ranges(coming, past_ratios(history, end, models, blind_forecast)))

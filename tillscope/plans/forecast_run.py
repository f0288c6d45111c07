"""The whole forecasting job: from raw reports, uploads and store attributes to published forecasts.

The job sets invalid input rows aside, writes the day table that reports and
uploads make together, tunes two models, scores each on the last six weeks, and
lets the better one forecast the six weeks to come.  Every step leaves a table in
the folder of the run:

* ``report_quarantine``, ``upload_quarantine``, ``upload_rejects`` and ``store_quarantine``
* ``combined_days``: one row per store and day
* ``tuning_trials``: settings and error of every trial
* ``model_scores``: error of each tuned model on the last six weeks
* ``forecasts``: expected sales of the six weeks to come
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import iso_weekday
from tillscope.operators.current import split_master, split_reports
from tillscope.plans.forecast import (
    HOLDOUT_DAYS,
    RECENT_DAYS,
    checkpointed_rows,
    fit_baseline,
    fit_trees,
    histories,
    overall_smape,
    predict_baseline,
    predict_trees,
    recent_level,
    split_rows,
    tree_examples,
)
from tillscope.plans.panel import build_panel, stores
from tillscope.plans.uploads import write_combined_days
from tillscope.sources import read_csv_uploads, read_store_day_reports, read_store_master, table_path
from tillscope.sources.csv_uploads import write_rejects
from tillscope.sources.tables import DAY_COLUMNS
from tillscope.workspace import new_run_dir

Model = dict[str, DataFrame]
Predictor = Callable[[DataFrame], DataFrame]


def learn_baseline(model: Model, rows: DataFrame, recent_days: int) -> Predictor:
    """The seasonal baseline, its levels moved to the sales of the last ``recent_days`` days (0: not moved)."""
    if not recent_days:
        return lambda days: predict_baseline(model, days)
    _, recent, _ = split_rows(rows, recent_days)
    drift = recent_level(model, recent).checkpoint()
    moved = F.col("forecast") * F.coalesce("drift", F.lit(1.0))
    return lambda days: predict_baseline(model, days).join(drift, "Store", "left").withColumn("forecast", moved)


def learn_trees(model: Model, rows: DataFrame, depth: int, iterations: int) -> Predictor:
    """Gradient-boosted trees; without any open day to learn from, the baseline stands in.

    They learn from the days that ``model`` is fitted on, prepared once for all settings.
    """
    if "examples" not in model:
        model["examples"] = tree_examples(model, model["history"])
    examples = model["examples"]
    if examples.isEmpty():
        return lambda days: predict_baseline(model, days)
    fitted = fit_trees(examples, depth, iterations)
    return lambda days: predict_trees(fitted, model, days)


#: How each model learns, and the settings tried for it.
MODELS = {
    "seasonal_baseline": (learn_baseline, [{"recent_days": 0}, {"recent_days": RECENT_DAYS}]),
    "gradient_boosted_trees": (learn_trees, [{"depth": 3, "iterations": 20}, {"depth": 5, "iterations": 20}]),
}


def write_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the combined day table and all quarantines under ``out_dir``; returns the panel of these days.

    As in every panel, a store with a doubtful attribute keeps its days; its row is listed in the quarantine.
    """
    _, reports = split_reports(read_store_day_reports(spark, table_path(data_dir, "store_day_reports")))
    reports.write.parquet(f"{out_dir}/report_quarantine")
    _, store_rows = split_master(read_store_master(spark, table_path(data_dir, "store_master")))
    store_rows.write.parquet(f"{out_dir}/store_quarantine")
    write_rejects(read_csv_uploads(spark, table_path(data_dir, "csv_uploads")), f"{out_dir}/upload_rejects")
    days = write_combined_days(spark, data_dir, out_dir)
    return build_panel(days.select(*DAY_COLUMNS), stores(spark, data_dir))


def _best(results: list[tuple]) -> tuple:
    """The first result with the least error, which is the last field; None is worse than any error."""
    return min(results, key=lambda r: float("inf") if r[-1] is None else r[-1])


def tune(base: Model, earlier: DataFrame, later: DataFrame, models: dict = MODELS) -> list[tuple]:
    """(model, settings, error) of every trial on ``earlier`` days, scored on ``later`` ones; ``base`` is fitted on the former."""
    return [
        (name, settings, overall_smape(learn(base, earlier, **settings)(later)))
        for name, (learn, choices) in models.items()
        for settings in choices
    ]


def coming_days(rows: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """The ``days`` days after the last one in ``rows``, for each store with a row in its last ``days`` days.

    A day comes twice, with and without the promotion.  ``share`` says how often the
    store's open days of that weekday had it.  No holidays are expected, and a store
    is closed on weekdays on which it always was.
    """
    _, recent, first = split_rows(rows, days)
    start = first + dt.timedelta(days=days)
    coming = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    habits = rows.groupBy("Store", "DayOfWeek").agg(
        F.every(F.col("Open").eqNullSafe(0)).alias("closed"),
        F.avg(F.when(F.col("Open") == 1, F.coalesce("Promo", F.lit(0)))).alias("promoted"),
    )
    promoted = F.coalesce("promoted", F.lit(0.0))
    return (
        recent.groupBy("Store")
        .agg(F.max("StoreType").alias("StoreType"))
        .withColumn("Date", F.explode(coming))
        .withColumn("DayOfWeek", iso_weekday("Date"))
        .withColumn("month", F.month("Date"))
        .join(habits, ["Store", "DayOfWeek"], "left")
        .withColumn("Open", F.when(F.col("closed"), 0).otherwise(1))
        .withColumn("Promo", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("share", F.when(F.col("Promo") == 1, promoted).otherwise(1 - promoted))
        .withColumns({"StateHoliday": F.lit("0"), "SchoolHoliday": F.lit(0), "Sales": F.lit(None).cast("bigint")})
        .drop("closed", "promoted")
    )


def write_forecasts(spark: SparkSession, data_dir: str, out_dir: str, models: dict = MODELS) -> DataFrame:
    """Job: run all steps into the new folder ``out_dir`` and return the written forecasts.

    Tuning and scoring see no sales of the days on which a model is scored.  Of
    equally good models the first is taken.  ``holdout_smape`` is null if the last
    six weeks have no open day with sales.
    """
    rows = checkpointed_rows(write_inputs(spark, data_dir, out_dir))
    train, test, cut = split_rows(rows)
    earlier, later, first = split_rows(train)
    before_trials, before_scores, whole = histories(rows, [first, cut, None])

    trials = tune(fit_baseline(before_trials), earlier, later, models)
    told = [(name, str(settings), error) for name, settings, error in trials]
    spark.createDataFrame(told, "model string, settings string, validation_smape double").write.parquet(
        f"{out_dir}/tuning_trials"
    )

    base, scores = fit_baseline(before_scores), []
    for name, (learn, _) in models.items():
        _, settings, _ = _best([t for t in trials if t[0] == name])
        scores.append((name, settings, overall_smape(learn(base, train, **settings)(test))))
    told = [(name, str(settings), error) for name, settings, error in scores]
    spark.createDataFrame(told, "model string, settings string, holdout_smape double").write.parquet(
        f"{out_dir}/model_scores"
    )

    name, settings, error = _best(scores)
    predict = models[name][0](fit_baseline(whole), rows, **settings)
    forecasts = predict(coming_days(rows)).groupBy("Store", "Date").agg(F.sum(F.col("share") * F.col("forecast")).alias("forecast"))
    forecasts = forecasts.withColumns({"model": F.lit(name), "holdout_smape": F.lit(error).cast("double")})
    forecasts.write.parquet(f"{out_dir}/forecasts")
    return spark.read.schema(forecasts.schema).parquet(f"{out_dir}/forecasts")


def sales_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of the coming six weeks by the better of two tuned models."""
    return write_forecasts(spark, data_dir, new_run_dir(spark, "sales_forecast_run"))

"""Daily sales forecasts: a multiplicative seasonal baseline, sMAPE scoring, and a
comparison with gradient-boosted trees.

Baseline model, fitted with grouped means on open days of a training period:

    forecast = level[store] * week[store, day of week] * year[store type, month]
               * promo[store, Promo] * holiday[store type, StateHoliday, SchoolHoliday]

Each factor is the mean ratio of sales to the product of the factors fitted
before it, so later factors explain what earlier ones left.  All days of a store with
the same keys have the same factors, so their mean sales and their number stand for
them: the days are summed up once, also for fits on several periods, and each fit is
over a short list for each store.  Unknown factor
cells (a day of week never seen in training, say) default to 1.  Closed days
are forecast as 0.  The level and the factors of a store make one row, so a single
join brings them all.  Factors of store types are few and sent to every task: all
days of a type would meet in one task otherwise.

The evaluation period is the last ``holdout_days`` days of the panel; the
symmetric mean absolute percentage error is scored on its open days:

    sMAPE = mean(2 * |forecast - actual| / (|actual| + |forecast|)) * 100,

with a term of 0 when both are 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions import iso_weekday
from tillscope.plans.panel import build_panel, day_table, open_days, stores
from tillscope.workspace import shared_dir

HOLDOUT_DAYS = 42
FACTORS = [
    ("f_week", ["Store", "DayOfWeek"]),
    ("f_year", ["StoreType", "month"]),
    ("f_promo", ["Store", "Promo"]),
    ("f_holiday", ["StoreType", "StateHoliday", "SchoolHoliday"]),
]
# Rows of a table of store types that is sent to every task.
MOST_TYPE_ROWS = 100_000
MODEL_KEYS = sorted({k for _, keys in FACTORS for k in keys})
# Day columns that the baseline reads.
MODEL_MEASURES = ["DayOfWeek", "Sales", "Open", "Promo", "StateHoliday", "SchoolHoliday"]


def _model_rows(p: DataFrame) -> DataFrame:
    return p.select("Store", "Date", *[k for k in MODEL_KEYS if k != "Store"], "Open", "Sales")


def split_period(spark: SparkSession, data_dir: str, holdout_days: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame, dt.date]:
    """(training rows, evaluation rows, first evaluation date) of the panel."""
    return split_rows(reported_rows(spark, data_dir), holdout_days)


def reported_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model columns of the panel of ``data_dir``, checkpointed.

    The shuffle that finds the current reports also brings the days of a store together.
    """
    days = day_table(spark, data_dir, measures=MODEL_MEASURES, by_store=True)
    return checkpointed_rows(build_panel(days, stores(spark, data_dir)), together=True)


def checkpointed_rows(p: DataFrame, together: bool = False) -> DataFrame:
    """The model columns of a panel, checkpointed once to the shared checkpoint folder.

    Fitting and scoring read them several times, and each read would otherwise
    resolve the whole report feed again.  The days of a store stay together, so that each
    task can sum them up before a shuffle; ``together`` says that they are already.
    """
    shared_dir(p.sparkSession)
    rows = _model_rows(p)
    return (rows if together else rows.repartition("Store")).checkpoint()


def split_rows(rows: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> tuple[DataFrame, DataFrame, dt.date]:
    """(rows before the last ``holdout_days`` days, rows of these days, their first date)."""
    last = rows.agg(F.max("Date")).first()[0] or dt.date(1970, 3, 1)  # any date splits an empty panel
    cut = last - dt.timedelta(days=holdout_days - 1)
    return rows.where(F.col("Date") < F.lit(cut)), rows.where(F.col("Date") >= F.lit(cut)), cut


def _of_types(table: DataFrame) -> DataFrame:
    """A table of store types, checkpointed, and marked for broadcast unless it is unexpectedly large."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= MOST_TYPE_ROWS else table


def histories(rows: DataFrame, ends: Sequence[dt.date | None] = (None,)) -> list[DataFrame]:
    """For each of ``ends``, one row per store with the list ``days`` of its kinds of day before that date.

    A kind has the mean ``Sales`` and the number ``n`` of open days that are alike in all
    model keys.  An end of None takes all days.  The rows are summed up once for all ends.
    """
    shared_dir(rows.sparkSession)
    known = open_days(rows).where(F.col("Sales").isNotNull())
    sold = [F.col("Sales") if end is None else F.when(F.col("Date") < F.lit(end), F.col("Sales")) for end in ends]
    sums = F.array(*[F.struct(F.avg(s).alias("Sales"), F.count(s).alias("n")) for s in sold]).alias("sums")
    keys = [k for k in MODEL_KEYS if k != "Store"]
    day = F.struct(*keys, "sums")
    found = known.groupBy(*MODEL_KEYS).agg(sums).groupBy("Store").agg(F.collect_list(day).alias("days")).checkpoint()

    def until(i: int) -> DataFrame:
        kind = lambda d: F.struct(*[d[k].alias(k) for k in keys], *[d["sums"][i][c].alias(c) for c in ("Sales", "n")])
        days = F.transform(F.filter("days", lambda d: d["sums"][i]["n"] > 0), kind)
        return found.select("Store", days.alias("days")).where(F.size("days") > 0)

    return [until(i) for i in range(len(ends))]


def kinds_of_day(rows: DataFrame) -> DataFrame:
    """The kinds of day of all stores, one in a row, from days or from one of their ``histories``."""
    history = rows if "days" in rows.columns else histories(rows)[0]
    return history.select("Store", F.inline("days"))


def _mean(value: str) -> Column:
    """Mean of ``value`` over days, of which each row stands for ``n``."""
    return F.sum(F.col(value) * F.col("n")) / F.sum("n")


def _mean_ratio(days: Column) -> Column:
    """Mean ratio of a store's list of days."""
    total = F.aggregate(days, F.lit(0.0), lambda s, d: s + d["ratio"] * d["n"])
    return total / F.aggregate(days, F.lit(0.0), lambda s, d: s + d["n"])


def _means_by(days: Column, key: str) -> Column:
    """Map from each known ``key`` in a store's list of days to the mean ratio of these days."""
    known = F.array_distinct(F.filter(F.transform(days, lambda d: d[key]), lambda k: k.isNotNull()))
    means = F.transform(known, lambda value: _mean_ratio(F.filter(days, lambda d: d[key] == value)))
    return F.map_from_arrays(known, means)


def _divided(days: Column, factor: Callable[[Column], Column]) -> Column:
    """A store's list of days with each ratio divided by its factor; 1 where the factor is 0."""
    left = lambda d: F.coalesce(F.try_divide(d["ratio"], F.coalesce(factor(d), F.lit(1.0))), F.lit(1.0))
    return F.transform(days, lambda d: d.withField("ratio", left(d)))


def _join_factor(rows: DataFrame, table: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """``rows`` with the factor ``name``, null where the table has none."""
    if keys[0] == "Store":
        return rows.join(table, "Store", "left").withColumn(name, F.try_element_at(name, F.col(keys[1])))
    return rows.join(table, keys, "left")


def fit_baseline(train: DataFrame) -> dict[str, DataFrame]:
    """Tables of the multiplicative baseline, fitted on open training days or one of their ``histories``.

    ``history`` has the kinds of day that the fit is on, ``stores`` has the level of each store and its factors as maps, ``type_level`` the
    mean sales of each store type, and each factor of store types has a table of its name.

    A store is one row with the list of its kinds of day, a few hundred at most.  Factors of
    stores are found within the row; those of store types need a small aggregation, and come
    back to the rows as one map.
    """
    history = train if "days" in train.columns else histories(train)[0]
    types = kinds_of_day(history).groupBy("StoreType").agg(_mean("Sales").alias("type_level"))
    model = {"history": history, "type_level": _of_types(types)}
    ratios = F.transform("days", lambda d: d.withField("ratio", d["Sales"]).dropFields("Sales"))
    stores = history.withColumn("days", ratios).withColumn("level", _mean_ratio(F.col("days")))
    stores = stores.withColumn("days", _divided(F.col("days"), lambda d: F.col("level")))
    for name, keys in FACTORS:
        if keys[0] == "Store":
            stores = stores.withColumn(name, _means_by(F.col("days"), keys[1]))
            stores = stores.withColumn("days", _divided(F.col("days"), lambda d: F.try_element_at(name, d[keys[1]])))
        else:
            stores = stores.checkpoint()
            model[name] = _of_types(stores.select(F.inline("days")).groupBy(*keys).agg(_mean("ratio").alias(name)))
            entry = F.struct(F.struct(*keys), name)
            found = model[name].dropna(subset=keys).agg(F.map_from_entries(F.collect_list(entry)).alias(name))
            of_day = lambda d: F.try_element_at(name, F.struct(*[d[k].alias(k) for k in keys]))
            stores = stores.crossJoin(F.broadcast(found)).withColumn("days", _divided(F.col("days"), of_day)).drop(name)
    model["stores"] = stores.drop("days").checkpoint()
    return model


def _with_factors(model: dict[str, DataFrame], rows: DataFrame, *names: str) -> DataFrame:
    """Rows with their store's level and the named factors, null where unknown.

    A store without training days has the level of its type.
    """
    out = rows.join(model["stores"], "Store", "left").join(model["type_level"], "StoreType", "left")
    out = out.withColumn("level", F.coalesce("level", "type_level", F.lit(0.0))).drop("type_level")
    for name, keys in FACTORS:
        if keys[0] == "Store":
            out = out.withColumn(name, F.try_element_at(name, F.col(keys[1]))) if name in names else out.drop(name)
        elif name in names:
            out = _join_factor(out, model[name], name, keys)
    return out


def _expected(*names: str) -> Column:
    """Level times the named factors; unknown ones are 1."""
    product = F.col("level")
    for name in names:
        product = product * F.coalesce(F.col(name), F.lit(1.0))
    return product


def predict_baseline(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Rows with a ``forecast`` column; 0 on closed days."""
    names = [name for name, _ in FACTORS]
    forecast = F.when(F.col("Open") == 1, _expected(*names)).otherwise(F.lit(0.0))
    return _with_factors(model, rows, *names).withColumn("forecast", forecast).drop("level", *names)


def smape_terms(df: DataFrame, actual: str = "Sales", forecast: str = "forecast") -> DataFrame:
    """Open rows with a non-null actual and their sMAPE term."""
    a = F.col(actual).cast("double")
    f = F.col(forecast)
    denom = F.abs(a) + F.abs(f)
    term = F.when(denom == 0, F.lit(0.0)).otherwise(F.lit(2.0) * F.abs(f - a) / denom)
    return open_days(df).where(F.col(actual).isNotNull()).withColumn("_smape", term)


def overall_smape(scored: DataFrame) -> float | None:
    """sMAPE (percent) over all scored days; None if there are none."""
    return smape_terms(scored).agg(F.avg("_smape") * 100).first()[0]


def smape_report(scored: DataFrame, model_name: str) -> DataFrame:
    """sMAPE (percent) per store and over all store-days, with the number of days scored."""
    terms = smape_terms(scored)
    per_store = terms.groupBy("Store").agg(
        F.count(F.lit(1)).alias("n_days"), (F.avg("_smape") * 100).alias("smape")
    ).select(F.lit("store").alias("level"), "Store", "n_days", "smape")
    overall = terms.agg(
        F.count(F.lit(1)).alias("n_days"), (F.avg("_smape") * 100).alias("smape")
    ).select(F.lit("overall").alias("level"), F.lit(None).cast("bigint").alias("Store"), "n_days", "smape")
    return per_store.unionByName(overall).withColumn("model", F.lit(model_name))


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forecast of every store-day of the last six weeks, with the actual sales."""
    train, test, _ = split_period(spark, data_dir)
    return predict_baseline(fit_baseline(train), test).select(
        "Store", "Date", "Open", "Promo", "Sales", "forecast"
    )


def forecast_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """sMAPE of the baseline forecast per store and overall, on the last six weeks."""
    return smape_report(store_sales_forecast(spark, data_dir), "seasonal_baseline")


# ------------------------------------------------------------ coming weeks

# Days whose sales tell how far a store's level has moved from its mean, and the
# number of average days added to them so that few days move it little.
RECENT_DAYS, PRIOR_DAYS = 91, 10


def recent_level(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """(Store, drift): sales of ``rows`` against what the baseline expects of them."""
    sold = open_days(predict_baseline(model, rows)).where(F.col("Sales").isNotNull())
    prior = F.avg("forecast") * PRIOR_DAYS
    return sold.groupBy("Store").agg(
        F.try_divide(F.sum("Sales") + prior, F.sum("forecast") + prior).alias("drift")
    )


def forecast_next_days(
    history: DataFrame, days: int = HOLDOUT_DAYS, stored: bool = False, model: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Expected sales of the ``days`` days after the last one in ``history``.

    ``history`` holds panel rows, or, if ``stored``, rows from ``checkpointed_rows``.  ``model`` is
    the baseline fitted on them, if there is one already.  Stores without a row in the last ``days`` days
    are left out.  A store is taken to open on every weekday on which it was not
    always closed, and to run promotions as often as before; no holidays are
    expected.
    """
    rows = history if stored else checkpointed_rows(history)
    last = rows.agg(F.max("Date")).first()[0] or dt.date(1970, 3, 1)  # an empty history has no stores
    model = model or fit_baseline(rows)
    drift = recent_level(model, rows.where(F.col("Date") > F.lit(last - dt.timedelta(days=RECENT_DAYS))))
    closed = rows.groupBy("Store", "DayOfWeek").agg(F.every(F.col("Open").eqNullSafe(0)).alias("closed"))
    coming = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days)))
    calendar = (
        rows.where(F.col("Date") > F.lit(last - dt.timedelta(days=days)))
        .groupBy("Store")
        .agg(F.max("StoreType").alias("StoreType"))
        .join(drift, "Store", "left")
        .withColumn("Date", F.explode(coming))
        .withColumn("DayOfWeek", iso_weekday("Date"))
        .withColumn("month", F.month("Date"))
    )
    expected = _with_factors(model, calendar, "f_week", "f_year").join(closed, ["Store", "DayOfWeek"], "left")
    product = F.coalesce("drift", F.lit(1.0)) * _expected("f_week", "f_year")
    forecast = F.when(F.coalesce("closed", F.lit(False)), 0.0).otherwise(product)
    return expected.select("Store", "Date", "DayOfWeek", forecast.alias("forecast"))


def upcoming_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of every store still reporting in the six weeks after the last reported day."""
    return forecast_next_days(reported_rows(spark, data_dir), stored=True)


# ---------------------------------------------------------------- tree models

CATEGORICAL = ["StoreType", "StateHoliday"]
COUNTED = ["DayOfWeek", "month", "Promo", "SchoolHoliday"]
MEASURED = ["level", "f_week"]
# Bins of a measured feature; trees look at no more by default.
BINS = 32


def _tree_features(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Model rows with the store level and weekly profile as numeric features."""
    out = _with_factors(model, rows, "f_week")
    out = out.fillna({"f_week": 1.0, "Promo": 0, "SchoolHoliday": 0, "StateHoliday": "0"})
    return out.withColumn("StoreType", F.coalesce("StoreType", F.lit("?")))


def tree_examples(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Kinds of day of ``rows`` with the features of the trees and what they learn: sales relative to the store's level.

    ``n`` is the number of days that a row stands for.
    """
    ratio = F.coalesce(F.try_divide(F.col("Sales"), F.col("level")), F.lit(1.0))
    features = _tree_features(model, kinds_of_day(rows))
    return features.select(*CATEGORICAL, *COUNTED, *MEASURED, "n", ratio.alias("_target")).checkpoint()


def fit_trees(examples: DataFrame, depth: int, iterations: int) -> PipelineModel:
    """Gradient-boosted trees, one model for all stores.

    Trees split a measured feature between bins only.  So days that are alike after binning
    are one example, weighted by their number: squared errors then lead to the same splits, and the
    many passes of the fit are over a table that hardly grows with the number of stores.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    bins = [f"{c}_bin" for c in MEASURED]
    binned = QuantileDiscretizer(inputCols=MEASURED, outputCols=bins, numBuckets=BINS, handleInvalid="keep")
    prepared = Pipeline(stages=[*indexers, binned]).fit(examples)
    features = [*COUNTED, *bins, *[f"{c}_ix" for c in CATEGORICAL]]
    alike = prepared.transform(examples).groupBy(*features).agg(_mean("_target").alias("_target"), F.sum("n").alias("n"))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    trees = GBTRegressor(
        labelCol="_target", featuresCol="features", weightCol="n", maxDepth=depth, maxIter=iterations, seed=7
    )
    fitted = Pipeline(stages=[assembler, trees]).fit(alike.checkpoint())
    return PipelineModel([*prepared.stages, *fitted.stages])


def predict_trees(fitted: PipelineModel, model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Rows with a ``forecast`` column; 0 on closed days."""
    forecast = F.when(F.col("Open") == 1, F.greatest(F.col("prediction") * F.col("level"), F.lit(0.0))).otherwise(0.0)
    return fitted.transform(_tree_features(model, rows)).withColumn("forecast", forecast)


def forecast_model_comparison(
    spark: SparkSession,
    data_dir: str,
    grid: tuple[tuple[int, int], ...] = ((4, 20), (6, 40)),
    validation_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Baseline against gradient-boosted trees, each tuned on a validation period.

    The last ``validation_days`` before the evaluation period validate the
    choices: the baseline's training window (all history or the last year) and
    the trees' (max depth, iterations).  The chosen variant of each is refitted
    on the whole training period and scored on the evaluation period.  Trees
    learn the ratio of sales to the store level on open days, so one model
    serves all stores.
    """
    train, test, cut = split_period(spark, data_dir)
    val_cut = cut - dt.timedelta(days=validation_days)
    fit_part = train.where(F.col("Date") < F.lit(val_cut))
    val_part = train.where(F.col("Date") >= F.lit(val_cut))

    results = []
    windows = {"all_history": None, "last_365_days": 365}
    best_window, best_val, fits = None, None, {}
    for label, days in windows.items():
        part = fit_part if days is None else fit_part.where(F.col("Date") >= F.lit(val_cut - dt.timedelta(days=days)))
        fits[label] = fit_baseline(part)
        score = overall_smape(predict_baseline(fits[label], val_part))
        if best_val is None or score < best_val:
            best_window, best_val = label, score
    days = windows[best_window]
    final_train = train if days is None else train.where(F.col("Date") >= F.lit(cut - dt.timedelta(days=days)))
    base_model = fit_baseline(final_train)
    results.append(("seasonal_baseline", f"window={best_window}", best_val, overall_smape(predict_baseline(base_model, test))))

    fit_model = fits["all_history"]
    learn = tree_examples(fit_model, fit_model["history"])
    best_params, best_tree_val = None, None
    for depth, iters in grid:
        score = overall_smape(predict_trees(fit_trees(learn, depth, iters), fit_model, val_part))
        if best_tree_val is None or score < best_tree_val:
            best_params, best_tree_val = (depth, iters), score
    full_model = base_model if days is None else fit_baseline(train)
    fitted = fit_trees(tree_examples(full_model, full_model["history"]), *best_params)
    results.append(
        (
            "gradient_boosted_trees",
            f"maxDepth={best_params[0]},maxIter={best_params[1]}",
            best_tree_val,
            overall_smape(predict_trees(fitted, full_model, test)),
        )
    )
    return spark.createDataFrame(
        results, "model string, chosen string, validation_smape double, test_smape double"
    )

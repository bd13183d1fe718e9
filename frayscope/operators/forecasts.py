"""Forecasts of monthly incidents, their uncertainty, and what drives them.

Everything here works on country-months, so its size is bounded by countries x
months however large the event log is; the log is read once, to count it.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscope.functions.dates import month_number
from frayscope.operators import events as ev
from frayscope.operators import history
from frayscope.operators import indicators as ind
from frayscope.operators import model as md
from frayscope.operators import panel as pn
from frayscope.operators import trends as tr

KEYS = ["iso", "year_month"]


def month_text(number: int) -> str:
    """``yyyy-MM`` of a month number."""
    return f"{(number - 1) // 12:04d}-{(number - 1) % 12 + 1:02d}"


def _number(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:7])


# Next month's incidents ------------------------------------------------------


def forecast_rows(events: DataFrame, indicators: DataFrame, registry: DataFrame, month: str) -> DataFrame:
    """Country-months before ``month``, and ``month`` itself for each of their
    countries with null incidents, all with the indicators of the month before."""
    counts = ev.monthly_incidents(events).select(*KEYS, "incidents").where(F.col("year_month") < month)
    coming = counts.select("iso").distinct().select("iso", F.lit(month).alias("year_month"), F.lit(None).cast("long").alias("incidents"))
    return pn.with_lagged_features(counts.unionByName(coming), ind.clean_indicators(indicators, registry))


def _fit_and_predict(rows: DataFrame, part: Column) -> DataFrame:
    """``rows`` scored by a forest that learns from those whose ``part`` is 'train'."""
    fitted = md.fit_model(rows.where(part == "train"))
    return md.predict(fitted.model, rows).withColumn("part", part)


def forecast_incidents(events: DataFrame, indicators: DataFrame, registry: DataFrame, month: str) -> DataFrame:
    """Incidents expected in ``month`` and in every month before it, from the
    indicators of the month before each. The forest learns only from months
    before the last twelve, which show how well it does ('backtest')."""
    tested_from = month_text(_number(month) - 12)
    part = F.when(F.col("year_month") >= month, "forecast").when(F.col("year_month") >= tested_from, "backtest").otherwise("train")
    scored = _fit_and_predict(forecast_rows(events, indicators, registry, month), part)
    return scored.select(*KEYS, "part", "incidents", "predicted")


def forecast_ranges(events: DataFrame, indicators: DataFrame, registry: DataFrame, month: str, coverage: float = 0.9) -> DataFrame:
    """Forecasts with a range that holds ``coverage`` of the true counts.

    Half of the past country-months train the forest. A quarter calibrates: the
    range is as wide, relative to the prediction, as ``coverage`` of their
    errors need. The last quarter is left to test it.
    """
    hash_ = F.substring(F.md5(F.concat_ws("|", F.lit("42"), "iso", "year_month")), 1, 2)
    part = F.when(F.col("year_month") >= month, "forecast").when(hash_ < "80", "train").when(hash_ >= "c0", "test").otherwise("calibration")
    scored = _fit_and_predict(forecast_rows(events, indicators, registry, month), part)
    error = F.abs(F.col("incidents") - F.col("predicted")) / F.col("predicted")
    errors = scored.where(F.col("part") == "calibration").agg(F.sort_array(F.collect_list(error))).first()[0]
    at = min(math.ceil(round(coverage * (len(errors) + 1), 9)), len(errors))
    width = F.lit(errors[at - 1] if errors else None).cast("double")
    return scored.select(
        *KEYS, "part", "incidents", "predicted",
        F.greatest(F.col("predicted") * (1 - width), F.when(width.isNotNull(), F.lit(0.0))).alias("lower"),
        (F.col("predicted") * (1 + width)).alias("upper"),
    )


def forecast_backtest(events: DataFrame, indicators: DataFrame, registry: DataFrame, months: list[str], folder: str, parallelism: int = 8) -> DataFrame:
    """Forecasts of past months in a row, each made from what was published before it.

    For every month a forest learns the incidents known at its start from the
    latest indicators known a month earlier. ``incidents`` is what the whole log
    says today. The forecasts are stored under ``folder``, a part for each month.
    """
    first, last = _number(months[0]), _number(months[-1])
    known_at = history.incidents_known_by_month(events, first, last).persist()

    def known(at: int) -> DataFrame:
        return known_at.where(F.col("known_at") == at).select(*KEYS, "incidents")

    def forecast(month: str) -> None:
        past = known(_number(month)).where(F.col("year_month") < month)
        coming = past.select("iso").distinct().select("iso", F.lit(month).alias("year_month"), F.lit(None).cast("long").alias("incidents"))
        before = F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), -1), "yyyy-MM")
        published = indicators.where(F.col("LAST_UPDATE") < history.day(f"{month}-01 00:00:00"))
        rows = tr.with_latest_known(past.unionByName(coming).withColumn("_before", before), published, registry, "_before").drop("_before")
        scored = _fit_and_predict(rows, F.when(F.col("year_month") < month, "train").otherwise("forecast")).where(F.col("part") == "forecast")
        previous = past.where(F.col("year_month") == month_text(_number(month) - 1)).select("iso", F.col("incidents").alias("previous"))
        actual = known(last + 1).select(*KEYS, F.col("incidents").alias("actual"))
        joined = scored.drop("incidents").join(previous, "iso", "left").join(actual, KEYS, "left")
        joined.select(
            *KEYS, "predicted", F.coalesce("previous", F.lit(0)).alias("previous"), F.coalesce("actual", F.lit(0)).alias("incidents")
        ).write.mode("overwrite").parquet(f"{folder}/{month}")

    try:
        with ThreadPoolExecutor(parallelism) as pool:
            list(pool.map(forecast, months))
    finally:
        known_at.unpersist()
    return events.sparkSession.read.parquet(*[f"{folder}/{month}" for month in months])


# What the model relies on ----------------------------------------------------


def measure_panel(events: DataFrame, indicators: DataFrame, registry: DataFrame) -> tuple[DataFrame, list[str]]:
    """Country-months with incidents and the same month's value of each measure,
    in columns ``m000``, ``m001``, ... in the order of the returned labels."""
    rows = ind.mapped_rows(indicators, registry).where(F.col("Measure").isNotNull())
    labels = sorted(r[0] for r in rows.select("Measure").distinct().collect())
    cells = [F.min(F.when(F.col("Measure") == label, F.col("OBS_VALUE"))).alias(f"m{i:03d}") for i, label in enumerate(labels)]
    wide = rows.groupBy("iso", F.col("TIME_PERIOD").alias("year_month")).agg(F.first("iso").alias("_"), *cells).drop("_")
    return ev.monthly_incidents(events).select(*KEYS, "incidents").join(wide, KEYS, "left"), labels


def _label(column: Column, labels: list[str]) -> Column:
    return F.element_at(F.lit(labels), F.substring(column, 2, 9).cast("int") + 1)


def shuffled_importances(panel: DataFrame, labels: list[str], repeats: int = 5) -> DataFrame:
    """Test R-squared that each feature of a :func:`measure_panel` is worth.

    The feature's values change places among the test rows, ``repeats`` times in
    different orders, and the fitted model scores them again, all in one pass.
    """
    panel = panel.persist()
    try:
        fitted = md.fit_model(panel.where(md.is_training_row()))
        names = fitted.prep.features
        if not names:
            return panel.sparkSession.createDataFrame([], "feature string, r2_test double, r2_shuffled double, importance double")
        test = panel.where(~md.is_training_row()).select(*KEYS, "incidents", *names)
        placed = test.withColumn("_place", history.numbered(test, *KEYS))
        rounds = placed.withColumn("_round", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        other = F.row_number().over(Window.partitionBy("_round").orderBy(F.xxhash64(*KEYS, "_round"), *KEYS)) - 1
        donors = rounds.select("_round", other.alias("_place"), F.struct(*names).alias("_other"))
        pairs = rounds.join(donors, ["_round", "_place"]).withColumn("_feature", F.explode(F.lit(["", *names])))
        mixed = [F.when(F.col("_feature") == n, F.col(f"_other.{n}")).otherwise(F.col(n)).alias(n) for n in names]
        scored = fitted.model.transform(pairs.select("_feature", "_round", "incidents", *mixed))
        scores = scored.groupBy("_feature", "_round").agg(*md.r2_expr(F.col("incidents").cast("double"), F.col("predicted")))
        means = {name: r2 for name, r2 in scores.groupBy("_feature").agg(F.avg("r2")).collect()}
    finally:
        panel.unpersist()
    whole = means.get("")
    rows = [(labels[int(n[1:])], whole, means.get(n), None if whole is None else whole - means[n]) for n in names]
    return panel.sparkSession.createDataFrame(rows, "feature string, r2_test double, r2_shuffled double, importance double")


def prediction_drivers(panel: DataFrame, labels: list[str], folder: str) -> DataFrame:
    """How much each feature moves each prediction away from the baseline.

    At every split a row passes, the mean incidents of the branch it takes
    differ from those at the split; the difference is due to the split's
    feature. Averaged over the trees, the differences and the baseline add up to
    the prediction. The forest is stored in ``folder`` and its nodes are read
    from there; their number is bounded by trees and depth.
    """
    spark = panel.sparkSession
    fitted = md.fit_model(panel.where(md.is_training_row()))
    names, prep = fitted.prep.features, fitted.prep
    fitted.model.stages[-1].write().overwrite().save(folder)
    nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").toPandas()
    trees = []
    for _, tree in nodes.groupby("treeID"):
        threshold = [s["leftCategoriesOrThreshold"][0] if s["featureIndex"] >= 0 else 0.0 for s in tree["split"]]
        feature = [s["featureIndex"] for s in tree["split"]]
        trees.append((tree["prediction"].to_numpy(), np.array(feature), np.array(threshold), tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy()))
    baseline = float(np.mean([tree[0][0] for tree in trees]))

    def explain(batches):
        for batch in batches:
            x = np.array(batch["_x"].tolist(), float).reshape(len(batch), -1)
            rows = np.arange(len(x))
            parts = np.zeros((len(x), len(names)))
            for mean, feature, threshold, left, right in trees:
                at = np.zeros(len(x), int)
                moving = rows[feature[at] >= 0]
                while len(moving):
                    here = at[moving]
                    split = feature[here]
                    there = np.where(x[moving, split] <= threshold[here], left[here], right[here])
                    parts[moving, split] += mean[there] - mean[here]
                    at[moving] = there
                    moving = moving[feature[there] >= 0]
            yield pd.DataFrame({c: batch[c] for c in KEYS} | {"_parts": (parts / len(trees)).tolist()})

    scored = fitted.model.transform(md.nan_to_null(panel))
    values = F.array(*[prep.imputed(n) for n in names]) if names else F.array().cast("array<double>")
    scaled = F.array(*[F.col(c) for c in prep.scaled_columns()])
    shares = scored.select(*KEYS, scaled.alias("_x")).mapInPandas(explain, "iso string, year_month string, _parts array<double>")
    long = scored.select(*KEYS, "predicted", values.alias("_values")).join(shares, KEYS)
    cells = F.inline(F.arrays_zip(F.lit([labels[int(n[1:])] for n in names]).alias("feature"), F.col("_values").alias("value"), F.col("_parts").alias("contribution")))
    return long.select(*KEYS, "predicted", cells.alias("feature", "value", "contribution")).select(
        *KEYS, "feature", "value", "contribution", F.lit(baseline).alias("baseline"), "predicted"
    )


def indicator_effects(events: DataFrame, indicators: DataFrame, registry: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """(measure, effect, std_error): Poisson regression of monthly incidents on
    all measures at once, with a level of its own for every country.

    Values are standardized within their country over the months of the log,
    and months without events count as 0. The countries' levels are solved for
    exactly in each Newton step, so only sums per country reach the Spark
    driver. Standard errors allow for months of a country that depend on each
    other. Measures that never vary have nulls.
    """
    spark = events.sparkSession
    counts = ev.monthly_incidents(events).select("iso", "incidents", month_number("year_month").alias("month"))
    rows = ind.mapped_rows(indicators, registry).where(F.col("Measure").isNotNull())
    labels = sorted(r[0] for r in rows.select("Measure").distinct().collect())
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return spark.createDataFrame([(label, None, None) for label in labels], "measure string, effect double, std_error double")
    months = counts.select("iso").distinct().select("iso", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("month"))
    cells = [F.min(F.when(F.col("Measure") == label, F.col("OBS_VALUE"))).alias(f"m{i}") for i, label in enumerate(labels)]
    wide = rows.groupBy("iso", month_number("TIME_PERIOD").alias("month")).agg(F.count(F.lit(1)).alias("_n"), *cells)
    own = Window.partitionBy("iso")

    def standard(c: str) -> Column:
        varies = F.min(c).over(own) < F.max(c).over(own)
        return F.coalesce(F.when(varies, (F.col(c) - F.avg(c).over(own)) / F.nullif(F.stddev_pop(c).over(own), F.lit(0.0))), F.lit(0.0)).alias(c)

    panel = months.join(counts, ["iso", "month"], "left").join(wide, ["iso", "month"], "left")
    panel = panel.select("iso", F.coalesce("incidents", F.lit(0)).cast("double").alias("y"), *[standard(f"m{i}") for i in range(len(labels))]).persist()
    try:
        used = [i for i in range(len(labels)) if panel.where(F.col(f"m{i}") != 0).take(1)]
        x = [F.col(f"m{i}") for i in used]
        pairs = [(a, b) for a in range(len(x)) for b in range(a, len(x))]

        def evaluate(effects: np.ndarray):
            """Log-likelihood, each country's gradient, and the information matrix."""
            rate = F.exp(reduce(Column.__add__, [c * float(e) for c, e in zip(x, effects, strict=True)]))
            sums = [F.sum("y"), F.sum(rate), *[F.sum(F.col("y") * c) for c in x], *[F.sum(rate * c) for c in x], *[F.sum(rate * x[a] * x[b]) for a, b in pairs]]
            table = np.array([r[1:] for r in panel.groupBy("iso").agg(*sums).orderBy("iso").collect()], float)
            k = len(x)
            total, scale = table[:, 0], table[:, 1]
            xy, mean, square = table[:, 2 : 2 + k], table[:, 2 + k : 2 + 2 * k] / scale[:, None], table[:, 2 + 2 * k :] / scale[:, None]
            information = np.zeros((k, k))
            for column, (a, b) in enumerate(pairs):
                information[a, b] = information[b, a] = (total * (square[:, column] - mean[:, a] * mean[:, b])).sum()
            return (xy @ effects).sum() - (total * np.log(scale)).sum(), xy - total[:, None] * mean, information

        effects = np.zeros(len(x))
        found = {}
        if used:
            likelihood, scores, information = evaluate(effects)
            for _ in range(100):
                step = np.linalg.lstsq(information, scores.sum(axis=0), rcond=None)[0]
                if np.abs(step).max() < tolerance:
                    break
                while True:
                    better = evaluate(effects + step)
                    if better[0] >= likelihood - 1e-9 * abs(likelihood) or np.abs(step).max() < tolerance:
                        break
                    step = step / 2
                effects, (likelihood, scores, information) = effects + step, better
            inverse = np.linalg.pinv(information)
            errors = np.sqrt(np.diag(inverse @ (scores.T @ scores) @ inverse))
            found = {i: (float(e), float(s)) for i, e, s in zip(used, effects, errors, strict=True)}
    finally:
        panel.unpersist()
    return spark.createDataFrame([(label, *found.get(i, (None, None))) for i, label in enumerate(labels)], "measure string, effect double, std_error double")

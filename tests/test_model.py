"""Model jobs: reference SQL where it states the result, properties where
it cannot (forest predictions are statistical)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frayscope.operators import model as md
from frayscope.plans import model as pm
from tests.conftest import assert_same_rows

CASES = [
    ("train_test_split", pm.train_test_split, pm.TRAIN_TEST_SPLIT_SQL),
    ("features_and_label", pm.features_and_label, pm.FEATURES_AND_LABEL_SQL),
    ("impute_mean", pm.impute_mean, pm.IMPUTE_MEAN_SQL),
    ("standard_scale", pm.standard_scale, pm.STANDARD_SCALE_SQL),
    ("r2_score", pm.r2_score, pm.R2_SCORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_job_matches_reference_sql(spark, data_dir, duck, name, job, sql):
    assert_same_rows(job(spark, data_dir), sql, duck)


def test_scaled_training_features_have_zero_mean_unit_deviation(spark, data_dir):
    scaled = pm.standard_scale(spark, data_dir)
    split = pm.train_test_split(spark, data_dir).where("split = 'train'")
    stats = (
        scaled.join(split, ["iso", "year_month"])
        .groupBy("feature")
        .agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
        .collect()
    )
    assert stats
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["s"] - 1) < 1e-9 or abs(r["s"]) < 1e-12


def test_trained_model_metadata_and_reload(spark, data_dir):
    meta = pm.train_incident_model(spark, data_dir).collect()[0]
    assert meta["model_name"] == md.MODEL_NAME
    assert meta["r2_test"] is not None and meta["r2_test"] <= 1
    assert list(meta["features"]) == sorted(meta["features"])
    first = pm.load_or_fit_model(spark, data_dir).collect()[0]
    assert first["action"] == "loaded"
    a = pm.predict_incidents(spark, data_dir)
    b = pm.predict_incidents(spark, data_dir)
    diff = a.join(b.withColumnRenamed("predicted", "p2"), ["iso", "year_month", "incidents"])
    assert diff.count() == a.count()
    assert diff.where(F.col("predicted") != F.col("p2")).count() == 0
    bounds = pm.stored_panel(spark, data_dir).where(md.is_training_row()).agg(
        F.min("incidents").alias("lo"), F.max("incidents").alias("hi")
    ).collect()[0]
    out = a.where((F.col("predicted") < bounds["lo"]) | (F.col("predicted") > bounds["hi"])).count()
    assert out == 0


def test_importances_sum_to_one_and_top_features_ordered(spark, data_dir):
    imp = pm.feature_importances(spark, data_dir).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6
    assert all(r["importance"] >= 0 for r in imp)
    top = pm.top_features(spark, data_dir).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, min(5, len(imp)) + 1))
    assert all(top[i]["importance"] >= top[i + 1]["importance"] for i in range(len(top) - 1))


def test_save_model_round_trip(spark, data_dir):
    saved = pm.save_model(spark, data_dir).collect()
    assert len(saved) == 1 and saved[0]["training_rows"] > saved[0]["test_rows"] > 0


def test_forest_learns_a_planted_signal(spark):
    # Made-up panel: incidents follow one feature closely, another is noise.
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(600):
        signal = rnd.uniform(0, 10)
        rows.append((f"{i % 40:03d}", f"{2000 + i // 40}-{i % 12 + 1:02d}", int(5 * signal) + 1,
                     signal if i % 9 else None, rnd.uniform(0, 1)))
    panel = spark.createDataFrame(rows, "iso string, year_month string, incidents bigint, a_signal double, b_noise double")
    fitted, r2, scored = md.train_and_score(panel, params=md.ForestParams(num_trees=20, max_depth=6))
    assert r2 is not None and r2 > 0.5
    imp = {r["feature"]: r["importance"] for r in md.feature_importances(fitted).collect()}
    assert imp["a_signal"] > imp["b_noise"]
    assert fitted.test_rows == scored.count()


def test_forecast_skill_uses_one_split_for_both_models(spark, data_dir):
    rows = {r["features_from"]: r for r in pm.forecast_skill(spark, data_dir).collect()}
    assert set(rows) == {"same_month", "previous_month"}
    a, b = rows["same_month"], rows["previous_month"]
    assert (a["training_rows"], a["test_rows"]) == (b["training_rows"], b["test_rows"])
    assert a["r2"] <= 1 and b["r2"] <= 1


def test_linear_coefficients_equal_a_least_squares_solve(spark, data_dir):
    import numpy as np

    got = {r["feature"]: r["coefficient"] for r in pm.linear_coefficients(spark, data_dir).collect()}
    scaled = pm.standard_scale(spark, data_dir)
    train = pm.train_test_split(spark, data_dir).where("split = 'train'")
    panel = pm.stored_panel(spark, data_dir).select("iso", "year_month", "incidents")
    wide = (
        scaled.join(train, ["iso", "year_month"])
        .groupBy("iso", "year_month")
        .pivot("feature", sorted(got))
        .agg(F.first("value"))
        .join(panel, ["iso", "year_month"])
        .toPandas()
    )
    x = np.column_stack([np.ones(len(wide))] + [wide[f].to_numpy(dtype=float) for f in sorted(got)])
    beta, *_ = np.linalg.lstsq(x, wide["incidents"].to_numpy(dtype=float), rcond=None)
    for i, f in enumerate(sorted(got)):
        assert abs(got[f] - beta[i + 1]) <= 1e-6 * max(1.0, abs(beta[i + 1]))


def test_empty_slice_gives_no_rows(spark, data_dir):
    assert pm.actual_vs_predicted(spark, data_dir, iso="999").count() == 0
    assert pm.actual_vs_predicted(spark, data_dir, start="2021-05", end="2021-01").count() == 0


def test_nan_cells_are_missing(spark):
    # Made-up panel with a NaN cell and an all-missing feature.
    rows = [("036", f"2020-{m:02d}", m, float("nan") if m == 3 else float(m), None) for m in range(1, 13)]
    panel = spark.createDataFrame(rows, "iso string, year_month string, incidents bigint, a double, b double")
    prep = md.fit_preparation(md.nan_to_null(panel))
    assert prep.features == ["a"] and prep.dropped == ["b"]
    assert abs(prep.means["a"] - (sum(range(1, 13)) - 3) / 11) < 1e-12


def test_constant_feature_scales_by_one_and_column_order_does_not_matter(spark):
    # Made-up panel: one informative feature, one constant feature.
    rows = [(f"{i % 7:03d}", f"{2000 + i // 12}-{i % 12 + 1:02d}", i % 9 + 1, float(i % 9), 4.0) for i in range(240)]
    panel = spark.createDataFrame(rows, "iso string, year_month string, incidents bigint, a double, c double")
    fitted = md.fit_model(panel.where(md.is_training_row()), params=md.ForestParams(num_trees=5, max_depth=4))
    assert fitted.prep.scales["c"] == 1.0 and fitted.prep.means["c"] == 4.0
    p1 = {(r["iso"], r["year_month"]): r["predicted"] for r in md.predict(fitted.model, panel).collect()}
    reordered = panel.select("c", "year_month", "a", "incidents", "iso")
    p2 = {(r["iso"], r["year_month"]): r["predicted"] for r in md.predict(fitted.model, reordered).collect()}
    assert p1 == p2

"""Jobs that split the panel, prepare features, train, store, load, score
and explain the incident model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscope.operators import model as md
from frayscope.operators import panel as pn
from frayscope.plans.common import DEFAULT_END, DEFAULT_ISO, DEFAULT_START, PANEL_SQL
from frayscope.plans.panel import panel_of, stored_panel
from frayscope.sources.storage import output_dir
from frayscope.sources.versioned import VersionedTable

# Training flag of a panel row in SQL: first two hex digits of the MD5 of
# '42|iso|year_month' below c0.
TRAIN_FLAG_SQL = "substr(md5('42|' || iso || '|' || year_month), 1, 2) < 'c0'"


def model_location(spark: SparkSession, data_dir: str) -> str:
    return output_dir(spark, data_dir, "models", "incident_forest")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with its split, 'train' or 'test'."""
    return md.train_test_split(panel_of(spark, data_dir))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT iso, year_month, CASE WHEN {TRAIN_FLAG_SQL} THEN 'train' ELSE 'test' END AS split
FROM ({PANEL_SQL})
"""


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, label and the ordered feature array of each panel row."""
    return md.features_and_label(panel_of(spark, data_dir))


FEATURES_AND_LABEL_SQL = f"""
SELECT iso, year_month, CAST(incidents AS DOUBLE) AS label,
       list_value(*COLUMNS(* EXCLUDE (iso, year_month, incidents))) AS features
FROM ({PANEL_SQL})
"""


def _prepared(spark: SparkSession, data_dir: str, scaled: bool) -> DataFrame:
    panel = md.nan_to_null(panel_of(spark, data_dir))
    prep = md.fit_preparation(panel.where(md.is_training_row()))
    return md.prepared_long(panel, prep, scaled)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (panel row, kept feature) with nulls filled by training means."""
    return _prepared(spark, data_dir, scaled=False)


_LONG_CELLS_SQL = f"""
WITH p AS ({PANEL_SQL}),
pw AS (SELECT iso, year_month, {TRAIN_FLAG_SQL} AS is_train, COLUMNS(* EXCLUDE (iso, year_month, incidents)) FROM p),
cells AS (SELECT * FROM pw UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (iso, year_month, is_train))))),
n AS (SELECT count(*) AS n_train FROM p WHERE {TRAIN_FLAG_SQL}),
m AS (SELECT feature, avg(value) AS mean FROM cells WHERE is_train GROUP BY feature HAVING count(value) > 0)
"""

IMPUTE_MEAN_SQL = f"""
{_LONG_CELLS_SQL}
SELECT c.iso, c.year_month, c.feature, coalesce(c.value, m.mean) AS value
FROM cells c JOIN m USING (feature)
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (panel row, kept feature) imputed, centred and scaled by
    training statistics."""
    return _prepared(spark, data_dir, scaled=True)


STANDARD_SCALE_SQL = f"""
{_LONG_CELLS_SQL},
s AS (SELECT c.feature, sqrt(avg(power(coalesce(c.value, m.mean) - m.mean, 2))) AS sd
      FROM cells c JOIN m USING (feature) WHERE c.is_train GROUP BY c.feature)
SELECT c.iso, c.year_month, c.feature,
       (coalesce(c.value, m.mean) - m.mean) / CASE WHEN s.sd = 0 THEN 1 ELSE s.sd END AS value
FROM cells c JOIN m USING (feature) JOIN s USING (feature)
"""


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared on the test rows of a stand-in prediction: the mean
    incidents over training rows of the same country."""
    panel = panel_of(spark, data_dir).select("iso", "year_month", "incidents")
    flagged = panel.withColumn("_train", md.is_training_row())
    means = flagged.where("_train").groupBy("iso").agg(F.avg("incidents").alias("predicted"))
    test = flagged.where(~F.col("_train")).join(means, "iso")
    return md.r2_score(test)


R2_SCORE_SQL = f"""
WITH p AS (SELECT iso, year_month, incidents, {TRAIN_FLAG_SQL} AS is_train FROM ({PANEL_SQL})),
m AS (SELECT iso, avg(incidents) AS pred FROM p WHERE is_train GROUP BY iso),
t AS (SELECT CAST(p.incidents AS DOUBLE) AS y, m.pred AS pr FROM p JOIN m USING (iso) WHERE NOT p.is_train),
a AS (SELECT count(*) AS n, sum((y - pr) * (y - pr)) AS ss_res, var_pop(y) * count(*) AS ss_tot FROM t)
SELECT n, CASE WHEN n < 2 THEN NULL
               WHEN ss_tot = 0 THEN CASE WHEN ss_res = 0 THEN 1.0 ELSE 0.0 END
               ELSE 1 - ss_res / ss_tot END AS r2
FROM a
"""


def stored_model(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> tuple[md.FittedModel, DataFrame, str]:
    """The model stored for a data folder: loaded when its recorded feature
    list equals the kept features of the (stored) panel, else fitted and
    stored. Returns (model, metadata, 'loaded' or 'fitted')."""
    panel = panel or stored_panel(spark, data_dir)
    location = model_location(spark, data_dir)
    loaded = md.load_model(spark, location)
    if loaded is not None:
        fitted, meta = loaded
        current = md.kept_features(panel.where(md.is_training_row()))
        if list(fitted.prep.features) == current:
            return fitted, meta, "loaded"
    fitted, meta = _fit_and_store(spark, panel, location)
    return fitted, meta, "fitted"


def _fit_and_store(spark: SparkSession, panel: DataFrame, location: str) -> tuple[md.FittedModel, DataFrame]:
    trained_at = dt.datetime.now().replace(microsecond=0)
    fitted, r2_test, _ = md.train_and_score(panel)
    meta = md.metadata_frame(spark, fitted, r2_test, trained_at)
    return fitted, md.save_model(fitted, meta, location)


def train_incident_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the stored panel's training rows, score the test
    rows, and store model and measured metadata; returns the metadata row."""
    panel = stored_panel(spark, data_dir)
    _, meta = _fit_and_store(spark, panel, model_location(spark, data_dir))
    return meta


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trained model and its metadata in their own location
    (replacing earlier contents); returns the metadata read back."""
    fitted, meta, _ = stored_model(spark, data_dir)
    return md.save_model(fitted, meta, output_dir(spark, data_dir, "models", "saved_copy"))


def load_or_fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reuse the stored model when valid, otherwise fit and store one;
    returns its metadata and the action taken."""
    _, meta, action = stored_model(spark, data_dir)
    return meta.withColumn("action", F.lit(action))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preparation and forest on the training rows and score the test rows."""
    _, _, scored = md.train_and_score(stored_panel(spark, data_dir))
    return scored


def predict_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every panel row with the stored model and store the predictions
    as a new version of the predictions table; returns the stored rows."""
    panel = stored_panel(spark, data_dir)
    fitted, _, _ = stored_model(spark, data_dir, panel)
    scored = md.predict(fitted.model, panel)
    table = VersionedTable(spark, output_dir(spark, data_dir, "predictions"))
    return table.read(table.write(scored))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each kept feature in the stored forest."""
    fitted, _, _ = stored_model(spark, data_dir)
    return md.feature_importances(fitted)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most important features with their rank."""
    return md.top_features(feature_importances(spark, data_dir))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients on the prepared features of the training rows."""
    panel = stored_panel(spark, data_dir)
    train = panel.where(md.is_training_row())
    fitted = md.fit_model(train, estimator=md.least_squares())
    return md.linear_coefficients(fitted)


def cross_validated_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated R-squared over the whole panel."""
    return md.cross_validated_r2(stored_panel(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R-squared of 20 and 100 trees at depths 5, 10 and 30."""
    return md.tune_forest(stored_panel(spark, data_dir))


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, iso: str = DEFAULT_ISO, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Actual and model-predicted incidents of one country's slice as the
    long series a line chart draws."""
    panel = stored_panel(spark, data_dir)
    fitted, _, _ = stored_model(spark, data_dir, panel)
    panel_slice = pn.filter_panel(panel, iso, start, end)
    return pn.melt_series(md.predict(fitted.model, panel_slice))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out R-squared of the incident forest fitted on the same month's
    indicators and, with the same split, on the previous month's indicators
    only: whether indicators forecast next month's incidents."""
    from frayscope.plans.panel import lagged_panel_features

    lagged = lagged_panel_features(spark, data_dir)
    base = ["iso", "year_month", "incidents"]
    current = [c for c in lagged.columns if c not in base and not c.endswith("_lag1")]
    previous = [c for c in lagged.columns if c.endswith("_lag1")]
    rows = []
    for name, cols in (("same_month", current), ("previous_month", previous)):
        fitted, r2, _ = md.train_and_score(lagged.select(*base, *cols))
        rows.append((name, int(fitted.training_rows), int(fitted.test_rows or 0), len(fitted.prep.features), r2))
    return spark.createDataFrame(rows, "features_from string, training_rows bigint, test_rows bigint, features bigint, r2 double")


# Jobs of this module that take (spark, data folder) and return a DataFrame.
JOBS = (
    "actual_vs_predicted",
    "train_test_split",
    "features_and_label",
    "impute_mean",
    "standard_scale",
    "r2_score",
    "train_incident_model",
    "save_model",
    "load_or_fit_model",
    "fit_forest",
    "predict_incidents",
    "feature_importances",
    "top_features",
    "linear_coefficients",
    "cross_validated_r2",
    "tune_forest",
    "forecast_skill",
)

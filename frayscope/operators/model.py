"""The incident model: split, preparation, random forest, scoring, metrics,
explanations and persistence, as MLlib and DataFrame jobs.

* Split: a row trains when the first two hex digits of the MD5 of
  ``'<seed>|<iso>|<year_month>'`` are below ``c0`` (3/4 in expectation). It
  depends on the row key only, never on partitioning or row order.
* Preparation: features all null on training rows are dropped; a null cell
  gets the feature's training mean; values are centred by that mean and
  divided by the population deviation of the imputed training values (1
  when that is 0). The statistics come from one aggregation over training
  rows and are baked into a ``SQLTransformer``, so the fitted pipeline is a
  plain, saveable ``PipelineModel``.
* Model: ``RandomForestRegressor`` with 100 trees, depth 10, all features
  per split and seed 42 unless given otherwise.

Only fitted statistics and fitted models reach the Spark driver; the panel
itself stays distributed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from frayscope.operators.panel import feature_names
from frayscope.sources.storage import files_state

SPLIT_SEED = 42
TRAIN_BELOW = 0xC0
LABEL = "label"
VECTOR = "prepared"
PREDICTION = "predicted"
ROWS_A_PARTITION = 20_000

# Name, version and algorithm label recorded in every stored model's metadata.
MODEL_NAME = "OECD/ACLED Random Forest Regression"
MODEL_VERSION = "1.0"
MODEL_ALGORITHM = "Random Forest Regressor"

METADATA_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", StringType()),
        StructField("algorithm", StringType()),
        StructField("trained_at", TimestampNTZType()),
        StructField("training_rows", LongType()),
        StructField("test_rows", LongType()),
        StructField("features", ArrayType(StringType())),
        StructField("r2_test", DoubleType()),
    ]
)


@dataclass
class ForestParams:
    num_trees: int = 100
    max_depth: int = 10
    feature_subset: str = "all"
    seed: int = 42
    # Memory for node statistics per pass: more nodes split per pass means
    # fewer passes over the data; the fitted trees do not change.
    max_memory_mb: int = 1024


def _key_hash(seed: int = SPLIT_SEED) -> Column:
    text = F.concat(F.lit(f"{seed}|"), F.col("iso"), F.lit("|"), F.col("year_month"))
    return F.conv(F.substring(F.md5(text), 1, 2), 16, 10).cast("int")


def is_training_row(seed: int = SPLIT_SEED) -> Column:
    return _key_hash(seed) < TRAIN_BELOW


def fold_of(k: int = 5, seed: int = SPLIT_SEED) -> Column:
    return (_key_hash(seed) % k).cast("long")


def train_test_split(panel: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """(iso, year_month, split) with split 'train' or 'test'."""
    return panel.select(
        "iso", "year_month", F.when(is_training_row(seed), "train").otherwise("test").alias("split")
    )


def features_and_label(panel: DataFrame) -> DataFrame:
    """(iso, year_month, label, features): label is incidents as double,
    features every other column as doubles in code-point order of names."""
    names = sorted(feature_names(panel))
    return panel.select(
        "iso",
        "year_month",
        F.col("incidents").cast("double").alias("label"),
        F.array(*[F.col(f"`{n}`").cast("double") for n in names]).alias("features"),
    )


@dataclass
class Preparation:
    """Training-row statistics of the kept features."""

    features: list[str]
    means: dict[str, float]
    scales: dict[str, float]
    training_rows: int
    dropped: list[str] = field(default_factory=list)

    def imputed(self, name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(self.means[name]))

    def scaled(self, name: str) -> Column:
        return (self.imputed(name) - F.lit(self.means[name])) / F.lit(self.scales[name])

    def statement(self) -> str:
        """The ``SQLTransformer`` statement applying imputation and scaling."""
        parts = []
        for i, n in enumerate(self.features):
            m, s = repr(float(self.means[n])), repr(float(self.scales[n]))
            parts.append(f"(coalesce(CAST(`{n}` AS DOUBLE), {m}D) - {m}D) / {s}D AS `_z{i}`")
        cols = ", ".join(parts) if parts else "0D AS `_z_none`"
        return f"SELECT *, CAST(incidents AS DOUBLE) AS {LABEL}, {cols} FROM __THIS__"

    def scaled_columns(self) -> list[str]:
        return [f"_z{i}" for i in range(len(self.features))] or ["_z_none"]


def nan_to_null(panel: DataFrame) -> DataFrame:
    """NaN feature cells become null, so means and imputation skip them."""
    cols = []
    for c in panel.columns:
        if c in ("iso", "year_month", "incidents"):
            cols.append(F.col(c))
        else:
            x = F.col(f"`{c}`").cast("double")
            cols.append(F.when(~F.isnan(x), x).alias(c))
    return panel.select(*cols)


def fit_preparation(train: DataFrame) -> Preparation:
    """Means and scales of the kept features over the training rows: one
    aggregation for counts and means, one for the deviation of the imputed
    values. Features without any training value are dropped."""
    names = feature_names(train)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, n in enumerate(names):
        x = F.col(f"`{n}`").cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}")]
    row = train.agg(*aggs).collect()[0]
    n_train = int(row["_n"])
    kept = sorted(n for i, n in enumerate(names) if int(row[f"c{i}"]) > 0)
    dropped = [n for n in names if n not in kept]
    index = {n: i for i, n in enumerate(names)}
    means = {n: float(row[f"m{index[n]}"]) for n in kept}
    scales: dict[str, float] = {}
    if kept:
        dev = [
            F.avg(F.pow(F.coalesce(F.col(f"`{n}`").cast("double"), F.lit(means[n])) - F.lit(means[n]), 2)).alias(n)
            for n in kept
        ]
        drow = train.agg(*dev).collect()[0]
        for n in kept:
            std = math.sqrt(float(drow[n]))
            scales[n] = std if std > 0 else 1.0
    return Preparation(kept, means, scales, n_train, dropped)


def prepared_long(panel: DataFrame, prep: Preparation, scaled: bool) -> DataFrame:
    """(iso, year_month, feature, value) per row and kept feature, the value
    imputed (and scaled when asked)."""
    if not prep.features:
        return panel.sparkSession.createDataFrame([], "iso string, year_month string, feature string, value double")
    values = [(prep.scaled(n) if scaled else prep.imputed(n)).alias(n) for n in prep.features]
    wide = panel.select("iso", "year_month", *values)
    return wide.unpivot(["iso", "year_month"], prep.features, "feature", "value")


def _forest(params: ForestParams) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=VECTOR,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        featureSubsetStrategy=params.feature_subset,
        seed=params.seed,
        maxMemoryInMB=params.max_memory_mb,
    )


def build_pipeline(prep: Preparation, estimator) -> Pipeline:
    return Pipeline(
        stages=[
            SQLTransformer(statement=prep.statement()),
            VectorAssembler(inputCols=prep.scaled_columns(), outputCol=VECTOR),
            estimator,
        ]
    )


@dataclass
class FittedModel:
    model: PipelineModel
    prep: Preparation
    training_rows: int
    test_rows: int | None = None


def fit_model(train: DataFrame, estimator=None, params: ForestParams | None = None) -> FittedModel:
    """Fit preparation and estimator together on the training rows."""
    train = nan_to_null(train).persist()
    try:
        prep = fit_preparation(train)
        est = estimator if estimator is not None else _forest(params or ForestParams())
        # Every partition gathers statistics of all tree nodes, so few rows go in few partitions.
        model = build_pipeline(prep, est).fit(train.coalesce(1 + prep.training_rows // ROWS_A_PARTITION))
    finally:
        train.unpersist()
    return FittedModel(model, prep, prep.training_rows)


def predict(fitted: PipelineModel, panel: DataFrame) -> DataFrame:
    """(iso, year_month, incidents, predicted); features are taken by the
    names recorded at fit time, whatever the panel's column order."""
    return fitted.transform(nan_to_null(panel)).select("iso", "year_month", "incidents", PREDICTION)


def r2_expr(y: Column, p: Column) -> list[Column]:
    """Aggregates (n, r2) with scikit-learn's rules: a constant label scores
    1.0 for a perfect fit and 0.0 otherwise; below two rows r2 is null."""
    n = F.count(F.lit(1))
    ss_res = F.sum((y - p) * (y - p))
    ss_tot = F.var_pop(y) * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - ss_res / F.when(ss_tot != 0, ss_tot))
    )
    return [n.alias("n"), r2.alias("r2")]


def r2_score(scored: DataFrame, label: str = "incidents", prediction: str = PREDICTION) -> DataFrame:
    """One row (n, r2) over scored rows."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return scored.agg(*r2_expr(y, p))


def r2_value(scored: DataFrame, label: str = "incidents", prediction: str = PREDICTION) -> float | None:
    row = r2_score(scored, label, prediction).collect()[0]
    return None if row["r2"] is None else float(row["r2"])


def feature_importances(fitted: FittedModel) -> DataFrame:
    """(feature, importance) for every kept feature of a fitted forest."""
    forest = fitted.model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = [(n, float(values[i]) if i < len(values) else 0.0) for i, n in enumerate(fitted.prep.features)]
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return spark.createDataFrame(rows, "feature string, importance double")


def linear_coefficients(fitted: FittedModel) -> DataFrame:
    """(feature, coefficient) of a fitted linear estimator."""
    lr = fitted.model.stages[-1]
    values = lr.coefficients.toArray().tolist()
    rows = [(n, float(values[i])) for i, n in enumerate(fitted.prep.features)]
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    return spark.createDataFrame(rows, "feature string, coefficient double")


def least_squares() -> LinearRegression:
    """Ordinary least squares with intercept and no penalty (normal equations)."""
    return LinearRegression(
        featuresCol=VECTOR,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )


def top_features(importances: DataFrame, k: int = 5) -> DataFrame:
    """The k most important features, ties by label, with rank 1..k. The
    input has one row per feature, a bounded table."""
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    ranked = importances.select(F.row_number().over(w).cast("long").alias("rank"), "feature", "importance")
    return ranked.where(F.col("rank") <= k)


def metadata_frame(spark: SparkSession, fitted: FittedModel, r2_test: float | None, trained_at: dt.datetime) -> DataFrame:
    row = (
        MODEL_NAME,
        MODEL_VERSION,
        MODEL_ALGORITHM,
        trained_at,
        int(fitted.training_rows),
        int(fitted.test_rows or 0),
        list(fitted.prep.features),
        r2_test,
    )
    return spark.createDataFrame([row], METADATA_SCHEMA)


def save_model(fitted: FittedModel, metadata: DataFrame, location: str) -> DataFrame:
    """Write the pipeline and its metadata row under ``location``; the new
    metadata replaces the earlier one, so the location then serves this
    model. Returns the metadata read back from storage."""
    spark = metadata.sparkSession
    # One row: taken before anything under ``location`` is replaced, since it
    # may have been read from there.
    row = metadata.select(*METADATA_SCHEMA.fieldNames()).collect()
    metadata = spark.createDataFrame(row, METADATA_SCHEMA)
    # The metadata row, written last, names the pipeline by its uid. After a
    # save that failed half-way the two differ, and the model is fitted anew.
    fitted.model.write().overwrite().save(f"{location}/pipeline")
    prep = {
        "model_id": fitted.model.uid,
        "features": fitted.prep.features,
        "means": fitted.prep.means,
        "scales": fitted.prep.scales,
        "training_rows": fitted.prep.training_rows,
        "dropped": fitted.prep.dropped,
    }
    with_prep = metadata.withColumn("preparation", F.lit(json.dumps(prep)))
    with_prep.coalesce(1).write.mode("overwrite").parquet(f"{location}/metadata")
    return read_metadata(spark, location)


def read_metadata(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/metadata").select(*METADATA_SCHEMA.fieldNames())


# Pipelines loaded by this process, each with the state of its stored files.
_loaded: dict[str, tuple[str, FittedModel]] = {}


def load_model(spark: SparkSession, location: str) -> tuple[FittedModel, DataFrame] | None:
    """The stored pipeline and metadata, or None when missing or unreadable.

    A pipeline is read once, and again when its stored files have changed.
    """
    state = files_state(spark, location)
    if state is None:
        return None
    known_state, known = _loaded.get(location, (None, None))
    if known_state == state:
        return known, read_metadata(spark, location)
    try:
        meta = spark.read.parquet(f"{location}/metadata")
        row = meta.collect()[0]
        prep_d = json.loads(row["preparation"])
        model = PipelineModel.load(f"{location}/pipeline")
        if model.uid != prep_d["model_id"]:
            return None
    except Exception:
        # Missing, partly written or unreadable: the caller fits anew.
        return None
    prep = Preparation(
        list(prep_d["features"]), prep_d["means"], prep_d["scales"], int(prep_d["training_rows"]), prep_d["dropped"]
    )
    fitted = FittedModel(model, prep, int(row["training_rows"]), int(row["test_rows"]))
    _loaded[location] = state, fitted
    return fitted, meta.select(*METADATA_SCHEMA.fieldNames())


def kept_features(train: DataFrame) -> list[str]:
    """Features with at least one non-null training value, sorted."""
    names = feature_names(train)
    if not names:
        return []
    row = nan_to_null(train).agg(*[F.count(F.col(f"`{n}`")).alias(f"c{i}") for i, n in enumerate(names)]).collect()[0]
    return sorted(n for i, n in enumerate(names) if row[f"c{i}"] > 0)


def train_and_score(panel: DataFrame, params: ForestParams | None = None, estimator=None) -> tuple[FittedModel, float | None, DataFrame]:
    """Split, fit on training rows, score the test rows; returns the fitted
    model, the test R-squared and the scored test rows."""
    flagged = panel.withColumn("_train", is_training_row())
    train = flagged.where("_train").drop("_train")
    test = flagged.where(~F.col("_train")).drop("_train")
    fitted = fit_model(train, estimator=estimator, params=params)
    scored = predict(fitted.model, test)
    stats = r2_score(scored).collect()[0]
    fitted.test_rows = int(stats["n"])
    return fitted, (None if stats["r2"] is None else float(stats["r2"])), scored


def cross_validated_r2(panel: DataFrame, k: int = 5, params: ForestParams | None = None, parallelism: int = 5) -> DataFrame:
    """Per fold: train and test row counts and the test R-squared of a model
    fitted on the other folds. Folds are fitted concurrently."""
    spark = panel.sparkSession
    with_fold = panel.withColumn("_fold", fold_of(k)).persist()

    def one(fold: int):
        train = with_fold.where(F.col("_fold") != fold).drop("_fold")
        test = with_fold.where(F.col("_fold") == fold).drop("_fold")
        fitted = fit_model(train, params=params)
        stats = r2_score(predict(fitted.model, test)).collect()[0]
        return (fold, int(fitted.training_rows), int(stats["n"]), None if stats["r2"] is None else float(stats["r2"]))

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(one, range(k)))
    finally:
        with_fold.unpersist()
    return spark.createDataFrame(rows, "fold bigint, train_rows bigint, test_rows bigint, r2 double")


def tune_forest(
    panel: DataFrame,
    trees: tuple[int, ...] = (20, 100),
    depths: tuple[int, ...] = (5, 10, 30),
    parallelism: int = 3,
) -> DataFrame:
    """Test R-squared of each forest size and depth, with the best marked
    (highest r2; ties: fewer trees, then smaller depth)."""
    spark = panel.sparkSession
    flagged = panel.withColumn("_train", is_training_row())
    train = nan_to_null(flagged.where("_train").drop("_train")).persist()
    test = flagged.where(~F.col("_train")).drop("_train").persist()
    prep = fit_preparation(train)

    def one(combo):
        nt, md = combo
        model = build_pipeline(prep, _forest(ForestParams(num_trees=nt, max_depth=md))).fit(train)
        return (nt, md, r2_value(predict(model, test)))

    combos = [(t, d) for t in trees for d in depths]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(one, combos))
    finally:
        train.unpersist()
        test.unpersist()
    scored = [r for r in results if r[2] is not None]
    best = max(scored, key=lambda r: (r[2], -r[0], -r[1])) if scored else None
    rows = [(nt, md, r2, best is not None and (nt, md) == best[:2]) for nt, md, r2 in results]
    return spark.createDataFrame(rows, "num_trees bigint, max_depth bigint, r2 double, best boolean")

"""Schemas of the raw inputs and readers for their Parquet tables.

Every raw table is read with an explicit schema. For Parquet the schema binds
by column name, so a file with extra or reordered columns still reads the
same; country codes are declared as strings so ``036`` never turns into 36.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENT_SCHEMA = _schema(
    ("event_id_cnty", StringType()),
    ("event_date", StringType()),
    ("year", LongType()),
    ("iso", StringType()),
    ("country", StringType()),
    ("admin1", StringType()),
    ("admin2", StringType()),
    ("location", StringType()),
    ("event_type", StringType()),
    ("sub_event_type", StringType()),
    ("actor1", StringType()),
    ("actor2", StringType()),
    ("fatalities", LongType()),
    ("notes", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("geo_precision", LongType()),
    ("source", StringType()),
    ("source_file", StringType()),
    ("updated_at", TimestampNTZType()),
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

INDICATOR_SCHEMA = _schema(
    ("REF_AREA", StringType()),
    ("FREQ", StringType()),
    ("Measure", StringType()),
    ("UNIT_MEASURE", StringType()),
    ("TIME_PERIOD", StringType()),
    ("OBS_VALUE", DoubleType()),
    ("OBS_STATUS", StringType()),
    ("LAST_UPDATE", TimestampNTZType()),
)
INDICATOR_COLUMNS = INDICATOR_SCHEMA.fieldNames()

REGISTRY_SCHEMA = _schema(
    ("alpha_3", StringType()),
    ("numeric", StringType()),
    ("name", StringType()),
    ("official_name", StringType()),
)

BOUNDARY_SCHEMA = _schema(
    ("iso", StringType()),
    ("source_file", StringType()),
    ("feature_json", StringType()),
)

NIGHT_LIGHTS_SCHEMA = _schema(
    ("ISO_A3", StringType()),
    ("adm2_id", StringType()),
    ("adm2_name", StringType()),
    ("date", StringType()),
    ("ntl_sum", StringType()),
)

REQUEST_SCHEMA = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("iso", StringType()),
    ("start", StringType()),
    ("end", StringType()),
)

TABLE_SCHEMAS = {
    "conflict_events": EVENT_SCHEMA,
    "indicator_obs": INDICATOR_SCHEMA,
    "indicator_history": INDICATOR_SCHEMA,
    "country_registry": REGISTRY_SCHEMA,
    "adm1_boundaries": BOUNDARY_SCHEMA,
    "night_lights": NIGHT_LIGHTS_SCHEMA,
    "snapshot_requests": REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conflict_events")


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_obs")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_registry")


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adm1_boundaries")


def read_night_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "night_lights")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_requests")

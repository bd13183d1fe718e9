"""Country registry lookups and the country catalogue.

The registry maps alpha-3 codes to three-digit numeric codes and names. Its
keys are three-letter codes, unique in the registry, so it holds at most
26**3 rows whatever the size of the data; joins against it are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frayscope.functions import normalize_area_code, pad_iso


def registry_codes(registry: DataFrame) -> DataFrame:
    """(alpha_3, iso) pairs of the registry, iso being the numeric code."""
    return registry.select("alpha_3", F.col("numeric").alias("iso"))


def with_numeric_iso(df: DataFrame, registry: DataFrame, area_col: str = "REF_AREA") -> DataFrame:
    """Append ``iso``: the registry numeric code of the normalized area code,
    null for aggregates (``OECD``, ``EA20``), unknown codes and codes with
    white space inside their quotes. Every input row is kept."""
    codes = F.broadcast(registry_codes(registry).withColumnRenamed("alpha_3", "_alpha_3"))
    keyed = df.withColumn("_area_code", normalize_area_code(area_col))
    joined = keyed.join(codes, keyed["_area_code"] == codes["_alpha_3"], "left")
    return joined.drop("_area_code", "_alpha_3")


def registry_names(registry: DataFrame) -> DataFrame:
    """(numeric, name): one name per numeric code, the smallest if the
    registry lists a code twice, so lookups never duplicate rows."""
    return registry.groupBy("numeric").agg(F.min("name").alias("name"))


def with_country_name(df: DataFrame, registry: DataFrame, iso_col: str = "iso") -> DataFrame:
    """Append ``name``, the registry name of a numeric code (null if none)."""
    names = F.broadcast(
        registry_names(registry).select(F.col("numeric").alias("_numeric"), F.col("name").alias("_name"))
    )
    joined = df.join(names, df[iso_col] == names["_numeric"], "left")
    return joined.withColumn("name", F.col("_name")).drop("_numeric", "_name")


def country_catalog(events: DataFrame) -> DataFrame:
    """One display name per padded country code, taken from the event log.

    Variant spellings of a name are distinct values; the greatest in
    code-point order wins, deterministically. Pairs are made distinct map-side
    first, so the log is neither sorted nor moved for the few that remain.
    """
    return events.select(pad_iso("iso").alias("iso"), "country").distinct().groupBy("iso").agg(F.max("country").alias("name"))


def list_countries(catalog: DataFrame) -> DataFrame:
    """The catalogue ordered by name (binary, code-point order), then iso,
    with a 1-based position. The catalogue has one row per country code, so
    the global ordering runs over a bounded table."""
    w = Window.orderBy(F.col("name"), F.col("iso"))
    return catalog.select(
        F.row_number().over(w).cast("long").alias("position"), "iso", "name"
    )

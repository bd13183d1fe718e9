"""Point expressions. Coordinates are WGS 84 degrees, x longitude, y latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point(lon: str | Column = "longitude", lat: str | Column = "latitude") -> Column:
    """A ``struct<x: double, y: double>`` point; null when either part is null.

    Values are copied as they are, never rounded or range-checked.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y")),
    )

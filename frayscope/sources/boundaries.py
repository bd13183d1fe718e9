"""First-level region boundaries from GeoJSON features.

Each input row holds one GeoJSON Feature as text. The geometry's coordinates
are read as raw JSON text, a Polygon is wrapped in one more list, and both
kinds are then parsed with one schema: a list of polygons, each a list of
rings, each a list of [longitude, latitude] pairs. The first ring of a
polygon is its outer border, later rings are holes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

POLYGONS_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))

_FEATURE_SCHEMA = StructType(
    [
        StructField(
            "properties",
            StructType(
                [
                    StructField("shapeName", StringType()),
                    StructField("shapeISO", StringType()),
                    StructField("shapeID", StringType()),
                ]
            ),
        ),
        StructField(
            "geometry",
            StructType([StructField("type", StringType()), StructField("coordinates", StringType())]),
        ),
    ]
)

REGION_COLUMNS = ["iso", "shape_id", "shape_name", "shape_iso", "geometry_type", "polygons"]


def parse_boundaries(boundaries: DataFrame, feature_col: str = "feature_json") -> DataFrame:
    """One row per feature: (iso, shape_id, shape_name, shape_iso,
    geometry_type, polygons), coordinates exactly as written."""
    f = F.from_json(F.col(feature_col), _FEATURE_SCHEMA)
    parsed = boundaries.select("iso", f.alias("_f"))
    kind = F.col("_f.geometry.type")
    coords = F.col("_f.geometry.coordinates")
    multi_text = F.when(kind == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).otherwise(coords)
    return parsed.select(
        "iso",
        F.col("_f.properties.shapeID").alias("shape_id"),
        F.col("_f.properties.shapeName").alias("shape_name"),
        F.col("_f.properties.shapeISO").alias("shape_iso"),
        kind.alias("geometry_type"),
        F.from_json(multi_text, POLYGONS_TYPE).alias("polygons"),
    )

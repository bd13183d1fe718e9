"""Store and load the panel as compressed CSV with a header.

CSV keeps the panel readable by any tool; bzip2 is a codec Spark reads back
and, unlike gzip, splits. Reading restores types by column name: ``iso`` and
``year_month`` stay strings (``036`` keeps its zero), ``incidents`` is a
long, every other column a double under its exact label.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PANEL_CODEC = "bzip2"


def write_panel(panel: DataFrame, path: str, codec: str = PANEL_CODEC) -> None:
    """Write the panel under ``path``, replacing any earlier output there.

    Doubles are written in Spark's shortest round-trip form and nulls as
    empty fields, so reading back restores every value.
    """
    (
        panel.write.mode("overwrite")
        .option("header", True)
        .option("compression", codec)
        .option("escape", '"')
        .csv(path)
    )


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored panel; fail with the path in the message, building
    nothing, when no panel is stored there."""
    try:
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
        columns = raw.columns
    except AnalysisException as exc:
        raise FileNotFoundError(f"no stored panel at {path}") from exc
    if "iso" not in columns or "incidents" not in columns:
        raise FileNotFoundError(f"no stored panel at {path}")
    typed = []
    for c in columns:
        if c in ("iso", "year_month"):
            typed.append(F.col(c).cast("string").alias(c))
        elif c == "incidents":
            typed.append(F.col(c).cast("long").alias(c))
        else:
            typed.append(F.col(f"`{c}`").cast("double").alias(c))
    return raw.select(*typed)

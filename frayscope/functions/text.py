"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_admin_name(c: str | Column) -> Column:
    """Normalized region name: outer white space removed, inner runs of white
    space collapsed to one space, then lower-cased. Null stays null, so case
    and spacing never matter to the result."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))

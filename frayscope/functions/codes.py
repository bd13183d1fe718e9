"""Country-code and measure-name expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_iso(c: str | Column) -> Column:
    """Left-pad a numeric country code with zeros to three characters.

    Event logs sometimes write ``48`` for ``048``. Only shorter values are
    padded: ``lpad`` would truncate a longer value, which must stay as it is.
    """
    c = _col(c)
    return F.when(F.length(c) < 3, F.lpad(c, 3, "0")).otherwise(c)


def normalize_area_code(c: str | Column) -> Column:
    """Normalize a raw indicator area code to an upper-case alpha-3 candidate.

    The order is significant: outer white space (tabs included) goes first,
    then outer double quotes, then outer single quotes, then the value is
    upper-cased. White space inside quotes therefore survives, so
    ``'" xab "'`` becomes ``' XAB '`` and maps to no country.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.upper(F.btrim(F.btrim(stripped, F.lit('"')), F.lit("'")))


def measure_column_name(c: str | Column) -> Column:
    """Column name for a measure label: lower-case, runs of other characters
    than ``a-z0-9`` become one underscore, none leading or trailing.

    ``'Industrial production, s.a.'`` gives ``industrial_production_s_a``.
    """
    c = _col(c)
    return F.btrim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), F.lit("_"))


def measure_column_name_py(label: str) -> str:
    """The same rule as :func:`measure_column_name`, for driver-side names."""
    return re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_")

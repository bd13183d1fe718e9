"""Date and period expressions.

Dates are kept as the text they were written in; validation parses them only
to decide whether they denote a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event date must be written exactly as four digits, hyphen, two digits,
# hyphen, two digits; a request month as four digits, hyphen, two digits.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
MONTH_PATTERN = r"^\d{4}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_event_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """True when the text is a real calendar date written exactly as ``fmt``.

    ``2021-02-30``, ``24/11/2024``, ``2021-7-4``, the empty string and null are
    all invalid. Never null, so it can split rows into clean and quarantined.
    """
    c = _col(c)
    shaped = F.regexp_like(c, F.lit(DATE_PATTERN))
    parsed = F.try_to_date(c, fmt).isNotNull()
    return F.coalesce(shaped & parsed, F.lit(False))


def event_year_month(c: str | Column) -> Column:
    """``yyyy-MM`` of a valid event date, null for an invalid one."""
    c = _col(c)
    return F.when(is_valid_event_date(c), F.substring(c, 1, 7))


def month_start(c: str | Column) -> Column:
    """Midnight of the first day of a ``yyyy-MM`` month, without time zone."""
    c = _col(c)
    return F.try_to_date(c, "yyyy-MM").cast("timestamp_ntz")


def period_year(c: str | Column) -> Column:
    """Text before the first hyphen of a period, or the whole value."""
    return F.substring_index(_col(c), "-", 1)


def month_number(c: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` text, null for any other text."""
    c = _col(c)
    number = F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 6, 2).try_cast("int")
    return F.when(F.regexp_like(c, F.lit(r"^\d{4}-(0[1-9]|1[0-2])$")), number)


def period_end_month(c: str | Column) -> Column:
    """``yyyy-MM`` in which a month, quarter (``yyyy-Qn``) or year (``yyyy``) ends; null for other forms."""
    c = _col(c)
    year = F.substring(c, 1, 4)
    quarter_end = F.lpad((F.substring(c, 7, 1).try_cast("int") * 3).cast("string"), 2, "0")
    return (
        F.when(month_number(c).isNotNull(), c)
        .when(F.regexp_like(c, F.lit(r"^\d{4}-Q[1-4]$")), F.concat_ws("-", year, quarter_end))
        .when(F.regexp_like(c, F.lit(r"^\d{4}$")), F.concat(year, F.lit("-12")))
    )

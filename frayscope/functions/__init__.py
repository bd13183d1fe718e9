"""Column expressions shared by every job; all of them stay JVM-side."""

from frayscope.functions.codes import (
    measure_column_name,
    normalize_area_code,
    pad_iso,
)
from frayscope.functions.dates import (
    DATE_PATTERN,
    MONTH_PATTERN,
    event_year_month,
    is_valid_event_date,
    month_start,
    period_year,
)
from frayscope.functions.geometry import point
from frayscope.functions.text import clean_admin_name

__all__ = [
    "DATE_PATTERN",
    "MONTH_PATTERN",
    "clean_admin_name",
    "event_year_month",
    "is_valid_event_date",
    "measure_column_name",
    "month_start",
    "normalize_area_code",
    "pad_iso",
    "period_year",
    "point",
]

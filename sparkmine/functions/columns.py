"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export files write play time as ISO-8601 text in UTC with a trailing 'Z'.
EXPORT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000
SECONDS_PER_DAY = 86_400


def parse_export_ts(col: Column | str) -> Column:
    """Export text to a zone-free timestamp holding the UTC wall-clock value."""
    return F.to_timestamp_ntz(F.col(col) if isinstance(col, str) else col, F.lit(EXPORT_TS_FORMAT))


def numeric_text(name: str) -> Column:
    """Number read from the text column ``name`` after trimming spaces; null, empty or other text gives 0.

    The form is tested first, because a cast also takes type letters, as in ``57d``.
    """
    text = F.trim(F.col(name))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double")).otherwise(F.lit(0.0))


def string_set(col: Column | str) -> Column:
    """Distinct non-null strings sorted by code point; a null array gives an empty one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.array_sort(F.array_distinct(F.filter(c, lambda x: x.isNotNull()))), F.array().cast("array<string>"))


def month_label(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``YYYY-MM``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

"""Date and time expressions for timezone-naive timestamps.

``date_trunc`` and ``date_format`` first convert to the session time zone, which shifts timestamps
that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def day_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, or return ``unknown`` for null."""
    return F.coalesce(F.to_date(timestamp).cast("string"), F.lit(UNKNOWN))


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``unknown`` for null."""
    return F.substring_index(day_label(timestamp), "-", 2)

"""Calendar buckets of a zone-less timestamp.

Both go through ``date`` so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding the timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(ts.cast("date"), "week")


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's own month (never taken from the week)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(ts.cast("date"), "month")

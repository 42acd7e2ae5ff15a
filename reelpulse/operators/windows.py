"""Tumbling time windows.  ``F.window`` aligns windows to the epoch, so one-minute
windows start on whole UTC minutes whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = "1 minute"


def window_of(ts: str = "ts", size: str = MINUTE) -> Column:
    return F.window(F.col(ts), size)

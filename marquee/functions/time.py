"""Time expressions on arrival (processing) time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_seconds(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch.

    This is the micro-batch a message falls in when batches are ``seconds``
    long and aligned to the epoch.
    """
    step = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))

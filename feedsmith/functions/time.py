"""Time functions: the retrieval-time shift and timestamp text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record's retrieval time lies up to this many whole seconds before as_of.
MAX_LAG_SECONDS = 3600
DEFAULT_SEED = 42


def as_of_column(as_of: Column | str | _dt.datetime | None) -> Column:
    """``as_of`` as a zone-less timestamp; None means the query's start time."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def lag_seconds(key: Column, max_lag_seconds: int = MAX_LAG_SECONDS, seed: int = DEFAULT_SEED) -> Column:
    """Whole seconds in ``[0, max_lag_seconds]``, spread evenly over the keys.

    The value is the first 32 bits of ``md5("<seed>:<key>")`` modulo
    ``max_lag_seconds + 1``: no state, no random generator, so a retried task
    or a replayed micro-batch stamps a record exactly as the first attempt did.
    """
    salted = F.concat(F.lit(f"{seed}:"), key)
    high = F.conv(F.substring(F.md5(salted), 1, 8), 16, 10).cast("bigint")
    return high % F.lit(max_lag_seconds + 1)


def shifted_time(
    key: Column,
    as_of: Column | str | _dt.datetime | None = None,
    max_lag_seconds: int = MAX_LAG_SECONDS,
    seed: int = DEFAULT_SEED,
) -> Column:
    """``as_of`` minus ``lag_seconds(key)`` seconds, as a zone-less timestamp."""
    lag = lag_seconds(key, max_lag_seconds, seed)
    return F.timestamp_add("SECOND", -lag, as_of_column(as_of))


def format_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.ffffff`` only when the microsecond is non-zero.

    The text of a zone-less time holds a fraction without trailing zeros; no
    time zone plays a part (``date_format`` would go through the session's).
    """
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("timestamp_ntz").cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def micros_between(earlier: Column, later: Column) -> Column:
    """Whole microseconds from one zone-less time to another, whatever the session's zone."""
    gap = later.cast("timestamp_ntz") - earlier.cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), gap)
    minutes = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")

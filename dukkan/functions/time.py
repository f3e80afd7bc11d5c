"""Time and id expressions.  Session time is UTC throughout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def as_timestamp(value: str | dt.datetime) -> Column:
    """A timestamp literal; text is read as an ISO instant (``Z`` or an offset allowed)."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def now_utc(now: str | dt.datetime | None = None) -> Column:
    """One instant for a whole write: the given ``now``, else the query's start time."""
    return as_timestamp(now) if now is not None else F.current_timestamp()


def new_id(*seed: Column | str) -> Column:
    """A lower-case UUID-formatted key.

    With a seed, the key is derived from the seed's SHA-256, so a retried task or a
    replayed batch makes the same key; without one it is random.
    """
    if not seed:
        return F.expr("uuid()")
    h = F.sha2(F.concat_ws("\u001f", *[_col(s).cast("string") for s in seed]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))

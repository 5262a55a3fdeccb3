"""Typing of exported text and numbers, where bad values become NULL instead of errors.

ANSI mode stays on; every conversion here uses a ``try_`` form or a guard, so a
single malformed row can never fail a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as exported: date, 'T' or one space, time, up to 6 fraction digits,
# and an optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
MONEY = "decimal(10,2)"


def parse_iso_timestamp(col: Column) -> Column:
    """Exported ISO text to a timestamp; text without an offset is UTC.

    Any other shape, an impossible date or time, or '' gives NULL.  The result
    does not depend on the session time zone.
    """
    text = col.cast("string")
    utc_text = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(utc_text)).otherwise(F.lit(None).cast("timestamp"))


def not_before(col: Column, cutoff: dt.datetime) -> Column:
    """Whether exported ISO text is a time at or after ``cutoff``.

    The text's own date can lie up to a day before the UTC date, so text below the day
    before is too old whatever its offset.  That plain comparison reaches the Parquet
    scan, whose statistics skip old files; the exact one follows.
    """
    utc = cutoff.astimezone(dt.timezone.utc) if cutoff.tzinfo else cutoff
    return (col >= (utc.date() - dt.timedelta(days=1)).isoformat()) & (parse_iso_timestamp(col) >= timestamp_literal(cutoff))


def to_int(col: Column) -> Column:
    """A whole number as int; NULL outside the int range."""
    return col.try_cast("int")


def to_money(col: Column) -> Column:
    """A number as decimal(10,2), rounded half-up to cents; NULL when it does not fit."""
    return F.round(col.try_cast("decimal(38,10)"), 2).try_cast(MONEY)


def timestamp_literal(value: dt.datetime) -> Column:
    """A timestamp literal; a naive ``value`` is read as UTC, never as local time."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(ts)

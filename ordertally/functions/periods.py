"""Bucket timestamps into fixed-length periods, independently of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))

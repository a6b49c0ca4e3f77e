"""Event-time columns: epoch seconds to instants, days and month labels.

Event times in Avro records are epoch seconds (the schema's
``timestamp-millis`` annotation sits outside the type and is not applied).
Labels are computed in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the range a
# timestamp can hold; values outside give NULL instead of an overflow error.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def epoch_to_timestamp(seconds: Column, unit: str = "s") -> Column:
    """Epoch value to an instant; ``unit`` is ``"s"`` or ``"ms"``."""
    if unit == "ms":
        secs = F.floor(seconds / 1000)
        return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_millis(seconds))
    if unit != "s":
        raise ValueError(f"unknown epoch unit {unit!r}")
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of an instant; sorts in time order."""
    return F.date_format(ts, "yyyy-MM")


def epoch_month(seconds: Column, unit: str = "s") -> Column:
    return month_label(epoch_to_timestamp(seconds, unit))


def epoch_day(seconds: Column) -> Column:
    return epoch_to_timestamp(seconds).cast("date")


def whole_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant (fraction dropped)."""
    return F.unix_seconds(ts)


def iso_utc(seconds: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-ddTHH:mm:ssZ' in UTC."""
    return F.date_format(epoch_to_timestamp(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def month_start(month: Column) -> Column:
    """First day of a 'yyyy-MM' label."""
    return F.to_date(F.concat(month, F.lit("-01")))


def add_months_label(month: Column, n: int) -> Column:
    return month_label(F.add_months(month_start(month), n))

"""Calendar arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from reelwise.defaults import DAY

# The first second of the year 1 and the last second of the year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def year_month(seconds: Column, zone: str = "UTC") -> Column:
    """Return ``year * 100 + month`` in ``zone``, or null outside the years 1 to 9999."""
    if zone != "UTC":
        timestamp = timestamp_seconds(seconds)
        seconds = when(
            seconds.between(_MIN_EPOCH_SECONDS - DAY, _MAX_EPOCH_SECONDS + DAY),
            unix_seconds(from_utc_timestamp(timestamp, zone)),
        )
    valid_seconds = when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds
    )
    date = date_from_unix_date(floor(valid_seconds / DAY).cast("int"))
    return year(date) * 100 + F.month(date)


def to_month_index(month: Column) -> Column:
    """Convert ``year * 100 + month`` to an index in which consecutive months differ by one."""
    return floor(month / 100) * 12 + month % 100


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    return seconds - pmod(seconds, lit(period_seconds))

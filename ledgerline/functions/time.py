"""Calendar arithmetic in UTC, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
These helpers work on epoch numbers instead, so a report is the same whatever
zone the session runs in.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def epoch_micros(ts: "Column | str") -> Column:
    """Microseconds since the epoch of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c)


def utc_hour_of_instant(ts: "Column | str") -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = epoch_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date_of_instant(ts: "Column | str") -> Column:
    """The UTC calendar date of an instant."""
    micros = epoch_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_date_of_epoch_seconds(seconds: "Column | str") -> Column:
    """The UTC calendar date of a whole number of epoch seconds; NULL stays NULL."""
    c = (F.col(seconds) if isinstance(seconds, str) else seconds).cast("bigint")
    days = (c - F.pmod(c, F.lit(_SECONDS_PER_DAY))) / F.lit(_SECONDS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def utc_month_of_epoch_seconds(seconds: "Column | str") -> Column:
    """First day of the UTC month of a whole number of epoch seconds; NULL outside the years 1 to 9999."""
    day = utc_date_of_epoch_seconds(seconds)
    return F.when(F.year(day).between(1, 9999), F.trunc(day, "month"))

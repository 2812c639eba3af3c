"""Business dates and day or hour buckets of instants.

The business day is the calendar date in UTC+7 (Western Indonesia Time). The
application writes `date` as UTC text, often with a time of day; the zone
suffix, when present, is ignored and the wall time is read as UTC. Instant
buckets use epoch arithmetic, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours added to a UTC wall time to reach the business zone (UTC+7).
BUSINESS_OFFSET_HOURS = 7

# Accepted forms of date text: padded ISO date, optional time of day (hours, minutes,
# seconds, up to six fraction digits), optional `Z` or `+hh:mm` zone.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{1,6})?)?)?(Z|[+-]\d{2}:\d{2})?)?$"

# The same pattern anchored at the very end of the text: Java's `$` also matches
# before a final line break.
_STRICT_PATTERN = ISO_DATETIME_PATTERN[:-1] + r"\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: Column | str) -> Column:
    """timestamp_ntz of date text passing the guard and naming a real date-time, else null."""
    t = _col(text)
    zone = F.regexp_extract(t, _ZONE_SUFFIX, 1)
    zone_minutes = F.when(
        F.length(zone) == 6,
        F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"),
    ).otherwise(F.lit(0))
    core = F.translate(F.regexp_replace(t, _ZONE_SUFFIX, ""), "T", " ")
    return F.when(
        t.rlike(_STRICT_PATTERN) & (F.substring(t, 1, 4) != "0000") & (zone_minutes < 24 * 60),
        core.try_cast("timestamp_ntz"),
    )


def is_valid_iso_datetime(text: Column | str) -> Column:
    return wall_time(text).isNotNull()


def business_date(text: Column | str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """Calendar date of the text's wall time plus `offset_hours`; null when the text fails the guard."""
    return F.to_date(wall_time(text) + F.make_dt_interval(F.lit(0), F.lit(offset_hours)))


def business_day_of_epoch_ms(ms: Column | str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    """Business-zone calendar date of an instant given in epoch milliseconds."""
    shifted = _col(ms) + F.lit(offset_hours * MS_PER_HOUR)
    return F.date_from_unix_date(F.floor(shifted / MS_PER_DAY).cast("int"))


def business_day_of_instant(ts: Column | str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> Column:
    return business_day_of_epoch_ms(F.unix_millis(_col(ts)), offset_hours)


def utc_day_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_millis(_col(ts)) / MS_PER_DAY).cast("int"))


def utc_hour_of_timestamp(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_millis(F.floor(F.unix_millis(_col(ts)) / MS_PER_HOUR) * MS_PER_HOUR)

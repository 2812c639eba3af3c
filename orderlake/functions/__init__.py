"""Column expressions shared by the jobs: text integers, business dates, row hashes, JSON."""

from orderlake.functions.dates import (
    BUSINESS_OFFSET_HOURS,
    ISO_DATETIME_PATTERN,
    business_date,
    business_day_of_epoch_ms,
    business_day_of_instant,
    is_valid_iso_datetime,
    wall_time,
    utc_day_of_timestamp,
    utc_hour_of_timestamp,
)
from orderlake.functions.jsonvalue import variant_text, with_parsed_object
from orderlake.functions.text import integer_text

__all__ = [
    "BUSINESS_OFFSET_HOURS",
    "ISO_DATETIME_PATTERN",
    "business_date",
    "business_day_of_epoch_ms",
    "business_day_of_instant",
    "integer_text",
    "is_valid_iso_datetime",
    "utc_day_of_timestamp",
    "utc_hour_of_timestamp",
    "wall_time",
    "variant_text",
    "with_parsed_object",
]

"""Validated run parameters of the landing jobs, checked before anything is read."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from orderlake.functions.dates import BUSINESS_OFFSET_HOURS
from orderlake.schemas import LAKE_TOPICS

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
MODES = ("normal", "backfill")
STARTS = ("latest", "earliest")


def _check_day(name: str, value: str | None) -> None:
    if value is None:
        return
    if not isinstance(value, str) or not _DAY.match(value):
        raise ValueError(f"{name} must be a zero-padded YYYY-MM-DD date, got {value!r}")
    dt.date.fromisoformat(value)


@dataclass(frozen=True)
class IngestConfig:
    """How a landing run reads and stamps the log.

    `mode` is `normal` (continuous, from `starting`) or `backfill` (one
    business day from `backfill_day` at `backfill_hour` in the business zone).
    `ingest_date` fixes the stamped ingest date of a normal run; without it
    each micro-batch stamps its own business date.
    """

    mode: str = "normal"
    starting: str = "latest"
    backfill_day: str | None = None
    backfill_hour: int = 0
    ingest_date: str | None = None
    offset_hours: int = BUSINESS_OFFSET_HOURS
    topics: tuple[str, ...] = field(default=LAKE_TOPICS)
    trigger_seconds: int = 5
    accept_bare_envelopes: bool = False

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {self.mode!r}")
        if self.starting not in STARTS:
            raise ValueError(f"starting must be one of {STARTS}, got {self.starting!r}")
        _check_day("backfill_day", self.backfill_day)
        _check_day("ingest_date", self.ingest_date)
        if self.mode == "backfill" and self.backfill_day is None:
            raise ValueError("a backfill needs backfill_day")
        if isinstance(self.backfill_hour, bool) or not isinstance(self.backfill_hour, int) \
                or not 0 <= self.backfill_hour <= 23:
            raise ValueError(f"backfill_hour must be an integer 0..23, got {self.backfill_hour!r}")
        if not isinstance(self.offset_hours, int) or not -12 <= self.offset_hours <= 14:
            raise ValueError(f"offset_hours must be an integer zone offset, got {self.offset_hours!r}")
        if not self.topics:
            raise ValueError("at least one topic is needed")
        if not isinstance(self.trigger_seconds, int) or self.trigger_seconds <= 0:
            raise ValueError("trigger_seconds must be a positive integer")

    @property
    def trigger(self) -> dict:
        return {"processingTime": f"{self.trigger_seconds} seconds"}

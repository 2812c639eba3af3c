"""Run parameters are validated before anything is read."""

from __future__ import annotations

import pytest

from orderlake.config import IngestConfig


@pytest.mark.parametrize("kwargs", [
    {"mode": "replay"}, {"starting": "middle"}, {"mode": "backfill"},
    {"mode": "backfill", "backfill_day": "2026-1-5"}, {"mode": "backfill", "backfill_day": "2026-02-30"},
    {"mode": "backfill", "backfill_day": "2026-01-05", "backfill_hour": 24},
    {"ingest_date": "15/01/2026"}, {"topics": ()}, {"trigger_seconds": 0},
])
def test_bad_parameters_fail_early(kwargs):
    with pytest.raises(ValueError):
        IngestConfig(**kwargs)


def test_good_parameters():
    c = IngestConfig(mode="backfill", backfill_day="2026-01-05", backfill_hour=6)
    assert c.trigger == {"processingTime": "5 seconds"} and c.offset_hours == 7
    assert IngestConfig().starting == "latest"

"""Reports that read a few fields must not shuffle whole row images."""

from __future__ import annotations

import re

import pytest

from orderlake.plans import log_reports


def carries_image(df) -> bool:
    """Whether a newest-version pick takes the whole image (`after`) along as a field of its struct."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    picked = re.findall(r"max_by\(struct\((.*?)\), struct\(", plan)
    assert picked
    return any(", after, after#" in fields for fields in picked)


@pytest.mark.parametrize("report", ["hot_keys_top_k", "gmv_by_business_day", "schema_drift"])
def test_only_state_reports_shuffle_row_images(spark, sf001, report):
    assert carries_image(log_reports.latest_row_state(spark, sf001))
    assert not carries_image(getattr(log_reports, report)(spark, sf001))

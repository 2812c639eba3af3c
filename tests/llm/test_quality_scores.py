"""The quality scores decide well on labels that the model never saw."""

from __future__ import annotations

from orderlake.llm.queries import quality_scores
from tests.conftest import data_dir


def test_decisions_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality in (0, 1)")
    seen = quality_scores(spark, root).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    right = sum(r["predicted"] == r["quality"] for r in seen) / len(seen)
    bad = [r["predicted"] for r in seen if r["quality"] == 0]
    assert right >= 0.98 and sum(bad) < len(bad) / 4

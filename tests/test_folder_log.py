"""The change log as a folder of part files, whole-day backfills, unreadable state, long chains of links."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from orderlake.operators.components import connected_components
from orderlake.plans import stream_jobs
from orderlake.sources.tables import read_change_log
from orderlake.streaming import ingest
from orderlake.streaming.current_state import latest_committed
from tests.conftest import data_dir


def test_folder_of_part_files_lands_like_one_file(spark, tmp_path):
    small = data_dir("sf0.001")
    read_change_log(spark, small).repartition(4).write.parquet(f"{tmp_path}/change_log.parquet")
    key = ("topic", "partition", "offset", "entity")
    one = stream_jobs.ingest_stream(spark, small, "2026-04-01").select(*key).collect()
    many = stream_jobs.ingest_stream(spark, str(tmp_path), "2026-04-01").select(*key).collect()
    assert one and sorted(one) == sorted(many)


def test_missing_log_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_jobs.ingest_stream(spark, str(tmp_path))


def test_unreadable_commits_raise(spark, tmp_path):
    assert latest_committed(spark, str(tmp_path), "state") is None
    (tmp_path / "commits/state").mkdir(parents=True)
    (tmp_path / "commits/state/part-0.parquet").write_bytes(b"not a parquet file")  # damaged for this test
    with pytest.raises(Exception, match="(?i)parquet"):
        latest_committed(spark, str(tmp_path), "state")


def test_backfill_rerun_with_fewer_entities_leaves_no_stale_rows(spark, tmp_path):
    log, day = read_change_log(spark, data_dir("sf0.01")), "2026-02-15"
    ingest.backfill_day(log, str(tmp_path), day)
    before = {r["entity"] for r in ingest.read_lake_day(spark, str(tmp_path), day).select("entity").distinct().collect()}
    assert "product" in " ".join(before) and len(before) > 1
    ingest.backfill_day(log.where(~F.col("topic").contains("product")), str(tmp_path), day)
    after = {r["entity"] for r in ingest.read_lake_day(spark, str(tmp_path), day).select("entity").distinct().collect()}
    assert after == {e for e in before if "product" not in e}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1040)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 7)], "a long, b long")
    got = dict(connected_components(links, "a", "b").collect())
    assert got == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1040)}}
    assert connected_components(links.limit(0), "a", "b").count() == 0

"""The work folder: one checkpoint root per session, fresh folders under it."""

from __future__ import annotations

from orderlake.session import checkpoint_root, fresh_folder


def test_checkpoint_root_is_stable_and_fresh_folders_differ(spark):
    root = checkpoint_root(spark)
    assert checkpoint_root(spark) == root
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_instants_do_not_depend_on_the_session_time_zone(spark):
    from orderlake.operators.capture import capture_table
    from orderlake.operators.events import change_events
    from orderlake.operators.state import point_in_time_state
    from tests.logdata import build_log, log_frame
    from tests.test_capture import _rows
    rows, _ = build_log(seed=21)
    log = log_frame(spark, rows)
    old = _rows(spark, [("P1", "d", "A", "Books", "b", "10")])
    results = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Jakarta"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append((sorted(r.lsn for r in point_in_time_state(change_events(log), "2026-01-02 12:00:00").collect()),
                            sorted(r.after for r in capture_table(old, old, "product").collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]

"""Streaming jobs reach the same final state as their reference SQL, also after a restart."""

from __future__ import annotations

import pytest
from helpers import assert_same

from faultscope.plans import streams as st
from faultscope.streaming.jobs import WindowCounts

CASES = [
    (st.stream_failure_counts_by_equipment_month, st.STREAM_FAILURE_COUNTS_BY_EQUIPMENT_MONTH_SQL),
    (st.stream_dedup_log_lines, st.STREAM_DEDUP_LOG_LINES_SQL),
    (st.stream_burst_alerts, st.STREAM_BURST_ALERTS_SQL),
    (st.stream_windowed_failures_10min, st.STREAM_WINDOWED_FAILURES_10MIN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_state_matches_sql(spark, sf_medium, query, sql):
    assert_same(query(spark, sf_medium), sf_medium, sql)


def test_alerts_fire_at_a_low_threshold(spark, sf_medium):
    sql = st.STREAM_BURST_ALERTS_SQL.replace(">= 20", ">= 3")
    out = st.stream_burst_alerts(spark, sf_medium, threshold=3)
    assert out.count() > 0
    assert_same(out, sf_medium, sql)


def test_windows_keep_their_state_between_batches(spark, tmp_path):
    """Made-up arrivals: a copy in a later batch, a line behind the watermark, and a replayed batch."""
    day = "2020-01-{:02d} 08:0{}:00".format
    batches = [
        [("a", 1, day(20, 0), day(20, 1), 7), ("a", 2, day(20, 0), day(20, 2), 7)],
        [("a", 2, day(20, 0), day(20, 2), 7), ("b", 1, day(21, 0), day(2, 1), 7), ("b", 2, day(21, 0), day(19, 1), 7)],
    ]
    counts = WindowCounts(str(tmp_path))
    for batch_id, rows in [*enumerate(batches), (1, batches[1])]:
        lines = spark.createDataFrame(rows, "log_file string, line_no long, received_at string, log_ts string, sensor_id long")
        counts.add(lines.selectExpr("log_file", "line_no", "timestamp(received_at) received_at", "cast(log_ts as timestamp_ntz) log_ts", "sensor_id"), batch_id)
    assert sorted((r.window_start.day, r.lines) for r in counts.current(spark).collect()) == [(19, 1), (20, 2)]

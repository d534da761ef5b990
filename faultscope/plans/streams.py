"""Streaming versions of the load and the counts, run over the delivered log.

Each function starts a Structured Streaming query over the log table's files,
processes everything available, then runs the same query again from its
checkpoint (a restart: nothing is processed twice) and returns the sink's
current contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs
from faultscope.session import new_work_dir
from faultscope.sinks.storage import read_table
from faultscope.sources.tables import FAILURE_LOG, table_path
from faultscope.streaming import jobs

BURST_THRESHOLD = 20


def _restartable(run, times: int = 2) -> None:
    for _ in range(times):
        run()


def stream_failure_counts_by_equipment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched failures per month and equipment, maintained as log lines stream in."""
    work = new_work_dir(spark, "stream-counts")
    sink = jobs.UpdateLog(work, "equipment_month_counts", jobs.EQUIPMENT_MONTH_SCHEMA)
    streaming = jobs.streaming_session(spark)
    mapping = Inputs(streaming, data_dir).mapping_inner

    def run():
        lines = jobs.read_log_stream(streaming, table_path(data_dir, FAILURE_LOG))
        jobs.equipment_month_counts(lines, mapping, sink, f"{work}/_checkpoint")

    _restartable(run)
    return sink.current(spark, ["year_month", "equipment_id", "code", "group_name"], "failures")


def stream_dedup_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into the stored line table, each (log_file, line_no) written once."""
    work = new_work_dir(spark, "stream-load")
    target = f"{work}/failure_lines"

    streaming = jobs.streaming_session(spark)

    def run():
        jobs.load_lines(jobs.read_log_stream(streaming, table_path(data_dir, FAILURE_LOG)), target, f"{work}/_checkpoint")

    _restartable(run)
    return read_table(spark, work, "failure_lines").select(
        "log_file", "line_no", "log_ts", "sensor_id", "temperature", "vibration", "year_month"
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Alerts for equipment logging at least ``threshold`` matched failures within one clock hour."""
    work = new_work_dir(spark, "stream-alerts")
    sink = jobs.UpdateLog(work, "burst_alerts", jobs.ALERT_SCHEMA)
    streaming = jobs.streaming_session(spark)
    mapping = Inputs(streaming, data_dir).mapping_inner

    def run():
        lines = jobs.read_log_stream(streaming, table_path(data_dir, FAILURE_LOG))
        jobs.equipment_hour_counts(lines, mapping, sink, f"{work}/_checkpoint", threshold)

    _restartable(run)
    return sink.current(spark, ["equipment_id", "window_start"], "failures")


def stream_windowed_failures_10min(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines per sensor in ten-minute windows from the streamed log, without lines over seven days late."""
    work = new_work_dir(spark, "stream-windows")
    counts = jobs.WindowCounts(work)
    streaming = jobs.streaming_session(spark)

    def run():
        lines = jobs.read_log_stream(streaming, table_path(data_dir, FAILURE_LOG), files_per_trigger)
        jobs.windowed_sensor_counts(lines, counts, f"{work}/_checkpoint")

    _restartable(run)
    return counts.current(spark)


# Reference SQL (DuckDB).

STREAM_FAILURE_COUNTS_BY_EQUIPMENT_MONTH_SQL = with_cleaned("""
SELECT year_month, equipment_id, code, group_name, CAST(count(*) AS BIGINT) AS failures
FROM matched_all GROUP BY year_month, equipment_id, code, group_name
""")

STREAM_DEDUP_LOG_LINES_SQL = with_cleaned("""
SELECT log_file, line_no, log_ts, sensor_id, temperature, vibration, year_month FROM clean
""")

STREAM_BURST_ALERTS_SQL = with_cleaned("""
SELECT equipment_id, time_bucket(INTERVAL 1 HOUR, log_ts) AS window_start, CAST(count(*) AS BIGINT) AS failures
FROM matched_all GROUP BY equipment_id, time_bucket(INTERVAL 1 HOUR, log_ts) HAVING count(*) >= 20
""")

STREAM_WINDOWED_FAILURES_10MIN_SQL = with_cleaned("""
, arrivals AS (
    SELECT received_at, max(log_ts) AS latest FROM clean WHERE log_ts IS NOT NULL GROUP BY received_at
),
marks AS (
    SELECT received_at,
           max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS mark
    FROM arrivals
),
kept AS (
    SELECT c.sensor_id, time_bucket(INTERVAL 10 MINUTE, c.log_ts) AS window_start, m.mark
    FROM clean c LEFT JOIN marks m ON m.received_at = c.received_at
    WHERE c.log_ts IS NOT NULL AND c.sensor_id IS NOT NULL
)
SELECT sensor_id, window_start, CAST(count(*) AS BIGINT) AS lines
FROM kept WHERE mark IS NULL OR window_start + INTERVAL 10 MINUTE > mark
GROUP BY sensor_id, window_start
""")

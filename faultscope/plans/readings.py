"""Missing readings filled, and readings summarised once for any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions import epoch_micros_ntz
from faultscope.operators.ingest import received_day
from faultscope.operators.interpolation import fill_missing, filling_error
from faultscope.operators.summaries import add_delivery, read_summaries, span_answers
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs
from faultscope.session import new_work_dir
from faultscope.sinks.storage import read_table, write_table
from faultscope.sources.log import LINE_KEY
from faultscope.sources.tables import read_failure_log

READINGS = ["temperature", "vibration"]
LINES_TABLE = "lines_to_fill"
ERROR_TABLE = "filling_error"


def fill_missing_readings(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Every cleaned line with missing temperature and vibration filled from its sensor's own readings.

    How far such values lie from the truth is measured on known readings hidden
    for the purpose, and stored as table ``filling_error`` under ``location``.
    """
    location = location or new_work_dir(spark, "filled-readings")
    lines = Inputs(spark, data_dir).failures.select(*LINE_KEY, "log_ts", "sensor_id", *READINGS, epoch_micros_ntz("log_ts").alias("us"))
    write_table(lines, location, LINES_TABLE, "error", partition_by=[])  # the log is parsed once for all uses below
    lines = read_table(spark, location, LINES_TABLE)
    write_table(filling_error(lines, "sensor_id", READINGS, LINE_KEY), location, ERROR_TABLE, "error", partition_by=[])
    filled = fill_missing(lines, "sensor_id", READINGS)
    return filled.select(*LINE_KEY, "log_ts", "sensor_id", *READINGS, *[f"{r}_filled" for r in READINGS])


def stored_reading_summaries(spark: SparkSession, data_dir: str, months: int = 3, location: str | None = None) -> DataFrame:
    """For each month, lines, failing sensors and temperature quantiles of the ``months`` months that end with it.

    The log comes as two deliveries, split at its middle delivery day. The second
    is merged into the stored summaries of the first, and every span is answered
    from the stored summaries alone.
    """
    location = location or new_work_dir(spark, "reading-summaries")
    log = read_failure_log(spark, data_dir)
    middle = log.select(received_day().alias("day")).distinct().select(F.percentile_approx("day", 0.5)).scalar()
    add_delivery(log.where(received_day() <= middle), location)
    add_delivery(log.where(received_day() > middle), location)
    return span_answers(read_summaries(spark, location), months)


# Reference SQL (DuckDB).

FILL_MISSING_READINGS_SQL = with_cleaned("""
, timed AS (SELECT * FROM clean WHERE log_ts IS NOT NULL AND sensor_id IS NOT NULL),
t AS (SELECT sensor_id, log_ts, avg(temperature) AS v FROM timed WHERE isfinite(temperature) GROUP BY ALL),
v AS (SELECT sensor_id, log_ts, avg(vibration) AS v FROM timed WHERE isfinite(vibration) GROUP BY ALL),
near AS (
    SELECT c.log_file, c.line_no, c.log_ts, c.sensor_id, c.temperature, c.vibration,
           t0.v AS t_before, t0.log_ts AS t_before_ts, t1.v AS t_after, t1.log_ts AS t_after_ts,
           v0.v AS v_before, v0.log_ts AS v_before_ts, v1.v AS v_after, v1.log_ts AS v_after_ts
    FROM clean c
    ASOF LEFT JOIN t t0 ON t0.sensor_id = c.sensor_id AND t0.log_ts <= c.log_ts
    ASOF LEFT JOIN t t1 ON t1.sensor_id = c.sensor_id AND t1.log_ts >= c.log_ts
    ASOF LEFT JOIN v v0 ON v0.sensor_id = c.sensor_id AND v0.log_ts <= c.log_ts
    ASOF LEFT JOIN v v1 ON v1.sensor_id = c.sensor_id AND v1.log_ts >= c.log_ts
),
fills AS (
    SELECT *,
           CASE WHEN t_before_ts = t_after_ts THEN t_before
                ELSE t_before + (t_after - t_before) * (epoch_us(log_ts) - epoch_us(t_before_ts)) / (epoch_us(t_after_ts) - epoch_us(t_before_ts)) END AS t_fill,
           CASE WHEN v_before_ts = v_after_ts THEN v_before
                ELSE v_before + (v_after - v_before) * (epoch_us(log_ts) - epoch_us(v_before_ts)) / (epoch_us(v_after_ts) - epoch_us(v_before_ts)) END AS v_fill
    FROM near
)
SELECT log_file, line_no, log_ts, sensor_id, coalesce(temperature, t_fill) AS temperature, coalesce(vibration, v_fill) AS vibration,
       temperature IS NULL AND t_fill IS NOT NULL AS temperature_filled, vibration IS NULL AND v_fill IS NOT NULL AS vibration_filled
FROM fills
""")

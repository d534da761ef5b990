"""Profiles of the cleaned failures and the sensor sheet.

The cleaned failures are profiled on their four value columns (time, sensor
and the two readings) over all months; the sensor sheet on its two ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import profiling
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs

FAILURE_VALUE_COLUMNS = ["log_ts", "sensor_id", "temperature", "vibration"]


def _failure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).failures.select(*FAILURE_VALUE_COLUMNS)


def zero_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero and missing counts of each cleaned failure column."""
    counts = profiling.zero_missing_counts(_failure_values(spark, data_dir))
    return counts.select("column_name", "zero_count", "missing_count")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned failure columns that have missing values."""
    return profiling.missing_value_profile(_failure_values(spark, data_dir))


def sensor_sheet_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the sensor sheet columns that have missing values."""
    return profiling.missing_value_profile(Inputs(spark, data_dir).sensors)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column, row and missing-column counts of the cleaned failures and the sensor sheet."""
    inp = Inputs(spark, data_dir)
    failures = profiling.table_summary(inp.failures.select(*FAILURE_VALUE_COLUMNS), "failures")
    sensors = profiling.table_summary(inp.sensors, "equipment_sensors")
    return failures.unionByName(sensors)


# Reference SQL (DuckDB).

_FAILURE_COUNTS = """
counts AS (
    SELECT count(*) AS n,
           0 AS z_ts, count(*) - count(log_ts) AS m_ts,
           count_if(sensor_id = 0) AS z_sensor, count(*) - count(sensor_id) AS m_sensor,
           count_if(temperature = 0) AS z_temp, count_if(temperature IS NULL OR isnan(temperature)) AS m_temp,
           count_if(vibration = 0) AS z_vib, count_if(vibration IS NULL OR isnan(vibration)) AS m_vib
    FROM clean
),
per_column AS (
    SELECT n, 'log_ts' AS column_name, z_ts AS zero_count, m_ts AS missing_count, 'timestamp_ntz' AS data_type FROM counts
    UNION ALL SELECT n, 'sensor_id', z_sensor, m_sensor, 'bigint' FROM counts
    UNION ALL SELECT n, 'temperature', z_temp, m_temp, 'double' FROM counts
    UNION ALL SELECT n, 'vibration', z_vib, m_vib, 'double' FROM counts
)"""

ZERO_MISSING_COUNTS_SQL = with_cleaned(f"""
, {_FAILURE_COUNTS.strip()}
SELECT column_name, CAST(zero_count AS BIGINT) AS zero_count, CAST(missing_count AS BIGINT) AS missing_count
FROM per_column
""")

_PROFILE_SELECT = """
SELECT column_name, CAST(zero_count AS BIGINT) AS zero_count, CAST(missing_count AS BIGINT) AS missing_count,
       round_even(100.0 * missing_count / n, 1) AS missing_pct,
       CAST(zero_count + missing_count AS BIGINT) AS zero_or_missing_count,
       round_even(100.0 * (zero_count + missing_count) / n, 1) AS zero_or_missing_pct,
       data_type,
       CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS position
FROM per_column WHERE missing_count > 0
"""

MISSING_VALUE_PROFILE_SQL = with_cleaned(f"""
, {_FAILURE_COUNTS.strip()}
{_PROFILE_SELECT}
""")

SENSOR_SHEET_MISSING_PROFILE_SQL = f"""
WITH counts AS (
    SELECT count(*) AS n,
           count_if(equipment_id = 0) AS z_eq, count(*) - count(equipment_id) AS m_eq,
           count_if(sensor_id = 0) AS z_sensor, count(*) - count(sensor_id) AS m_sensor
    FROM equipment_sensors
),
per_column AS (
    SELECT n, 'equipment_id' AS column_name, z_eq AS zero_count, m_eq AS missing_count, 'bigint' AS data_type FROM counts
    UNION ALL SELECT n, 'sensor_id', z_sensor, m_sensor, 'bigint' FROM counts
)
{_PROFILE_SELECT}
"""

TABLE_SUMMARY_SQL = with_cleaned(f"""
, {_FAILURE_COUNTS.strip()}
SELECT 'failures' AS table_name, CAST(4 AS INTEGER) AS column_count, CAST(n AS BIGINT) AS row_count,
       CAST((m_ts > 0)::INT + (m_sensor > 0)::INT + (m_temp > 0)::INT + (m_vib > 0)::INT AS INTEGER) AS columns_with_missing
FROM counts
UNION ALL
SELECT 'equipment_sensors', CAST(2 AS INTEGER), CAST(count(*) AS BIGINT),
       CAST((count(*) > count(equipment_id))::INT + (count(*) > count(sensor_id))::INT AS INTEGER)
FROM equipment_sensors
""")

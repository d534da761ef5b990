"""Reading and cleaning the delivered inputs, as queries.

These expose the first stage of the job on its own: the positional field scan
of the log, the literal character scrub, the typed cleaned failures, and the
sensor sheet and equipment records as read by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators.cleaning import clean_failure_log as clean_lines
from faultscope.plans.common_sql import with_cleaned
from faultscope.sources.equipment import scan_equipment_records
from faultscope.sources.log import scan_log_fields as scan_fields
from faultscope.sources.log import scrub_log_characters as scrub_fields
from faultscope.sources.sensors import scan_sensor_sheet
from faultscope.sources.tables import read_equipment_rows, read_failure_log, read_sensor_rows


def clean_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed failure rows of the whole log, one per distinct non-blank line."""
    return clean_lines(read_failure_log(spark, data_dir))


def scan_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six raw text fields of every distinct non-blank line."""
    return scan_fields(read_failure_log(spark, data_dir))


def scrub_log_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six raw fields with every character but digits, ``+`` and ``-`` deleted."""
    return scrub_fields(read_failure_log(spark, data_dir))


def scan_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor sheet chosen by normalised header names, ids as integers."""
    return scan_sensor_sheet(read_sensor_rows(spark, data_dir))


def scan_equipment_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per equipment record with id, code and group, kept exactly."""
    return scan_equipment_records(read_equipment_rows(spark, data_dir))


# Reference SQL (DuckDB).

CLEAN_FAILURE_LOG_SQL = with_cleaned("""
SELECT log_file, line_no, log_ts, sensor_id, temperature, vibration, year_month FROM clean
""")

SCAN_LOG_FIELDS_SQL = with_cleaned("""
SELECT log_file, line_no, log_date, level, sensor, label, temperature_text AS temperature, vibration_text AS vibration
FROM clean
""")

SCRUB_LOG_CHARACTERS_SQL = with_cleaned("""
SELECT log_file, line_no,
       regexp_replace(log_date, '[^0-9+-]', '', 'g') AS log_date,
       regexp_replace(level, '[^0-9+-]', '', 'g') AS level,
       regexp_replace(sensor, '[^0-9+-]', '', 'g') AS sensor,
       regexp_replace(label, '[^0-9+-]', '', 'g') AS label,
       regexp_replace(temperature_text, '[^0-9+-]', '', 'g') AS temperature,
       regexp_replace(vibration_text, '[^0-9+-]', '', 'g') AS vibration
FROM clean
""")

SCAN_SENSOR_CSV_SQL = """
SELECT TRY_CAST(trim(CAST(equipment_id AS VARCHAR)) AS BIGINT) AS equipment_id,
       TRY_CAST(trim(CAST(sensor_id AS VARCHAR)) AS BIGINT) AS sensor_id
FROM equipment_sensors
"""

SCAN_EQUIPMENT_JSON_SQL = """
SELECT CAST(equipment_id AS BIGINT) AS equipment_id, code, group_name FROM equipment
"""

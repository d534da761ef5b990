"""The three input tables as delivered: one Parquet dataset each under a folder.

``failure_log`` holds one row per raw text line of the delivered log files,
``equipment_sensors`` the sensor-to-equipment sheet and ``equipment`` the
equipment records. Callers pass the folder; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FAILURE_LOG = "failure_log"
EQUIPMENT_SENSORS = "equipment_sensors"
EQUIPMENT = "equipment"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines: log_file, line_no, raw_line, received_at."""
    return read_table(spark, data_dir, FAILURE_LOG)


def read_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor sheet as delivered, columns named by its header."""
    return read_table(spark, data_dir, EQUIPMENT_SENSORS)


def read_equipment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equipment records as delivered, one row per JSON record."""
    return read_table(spark, data_dir, EQUIPMENT)

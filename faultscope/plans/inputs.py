"""Loading and preparing the three inputs of every report.

``Inputs`` reads the delivered tables from one folder and exposes the cleaned
failures and the two sensor-to-equipment mappings. Everything is lazy: a
report builds one plan over the tables it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators.cleaning import clean_failure_log
from faultscope.operators.joins import month_condition, sensor_equipment
from faultscope.sources.equipment import scan_equipment_records
from faultscope.sources.sensors import scan_sensor_sheet
from faultscope.sources.tables import read_equipment_rows, read_failure_log, read_sensor_rows


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    @cached_property
    def log(self) -> DataFrame:
        """Raw log lines as delivered."""
        return read_failure_log(self.spark, self.data_dir)

    @cached_property
    def failures(self) -> DataFrame:
        """Cleaned failures, one row per distinct non-blank line."""
        return clean_failure_log(self.log)

    def failures_with(self, *keep: str, where: Column | None = None) -> DataFrame:
        """Cleaned failures carrying extra parsed-line columns, optionally filtered."""
        return clean_failure_log(self.log, keep=keep, where=where)

    def failures_where(self, condition: Column) -> DataFrame:
        """Cleaned failures satisfying ``condition``; only matching lines are shuffled."""
        return self.failures_with(where=condition)

    def month_failures(self, year: int, month: int) -> DataFrame:
        """Cleaned failures of one calendar month."""
        return self.failures_where(month_condition(year, month))

    def timed_failures(self) -> DataFrame:
        """Cleaned failures with a parseable time."""
        return self.failures_where(F.col("log_ts").isNotNull())

    @cached_property
    def sensors(self) -> DataFrame:
        """Sensor sheet rows: equipment_id, sensor_id (repeats kept)."""
        return scan_sensor_sheet(read_sensor_rows(self.spark, self.data_dir))

    @cached_property
    def equipment(self) -> DataFrame:
        """Equipment records: equipment_id, code, group_name (repeats kept)."""
        return scan_equipment_records(read_equipment_rows(self.spark, self.data_dir))

    @cached_property
    def mapping_left(self) -> DataFrame:
        return sensor_equipment(self.sensors, self.equipment, "left")

    @cached_property
    def mapping_inner(self) -> DataFrame:
        return sensor_equipment(self.sensors, self.equipment, "inner")

"""Reports on repaired equipment data, beside the counts that repeated rows inflate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators.joins import sensor_counts, sensor_equipment
from faultscope.operators.quality import split_agreeing
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs
from faultscope.session import new_work_dir
from faultscope.sinks.storage import EQUIPMENT, EQUIPMENT_SENSORS, read_table, write_table

SET_ASIDE = "_set_aside"


def repair_assignments(sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sensors that all their sheet rows put on the same equipment, each once, and the rows of all others."""
    agreeing, conflicting = split_agreeing(sensors, "sensor_id")
    unplaced = agreeing.where("equipment_id is null").select("sensor_id")
    return agreeing.where("equipment_id is not null"), conflicting.unionByName(sensors.join(unplaced, "sensor_id", "left_semi"))


def repair_equipment_data(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Per month and group, failures as the reports count them and with every log line counted once.

    Sensors and equipment with conflicting rows are set aside, not guessed. The
    repaired sheet and records and the rows set aside are stored under
    ``location``; the report uses the stored ones.
    """
    location = location or new_work_dir(spark, "repaired-equipment")
    inp = Inputs(spark, data_dir)
    for name, (repaired, aside) in {
        EQUIPMENT_SENSORS: repair_assignments(inp.sensors), EQUIPMENT: split_agreeing(inp.equipment, "equipment_id")
    }.items():
        write_table(repaired, location, name)
        write_table(aside, location, name + SET_ASIDE, partition_by=[])
    repaired = sensor_equipment(read_table(spark, location, EQUIPMENT_SENSORS), read_table(spark, location, EQUIPMENT), "inner")

    # How often a line of the sensor counts for the group, as delivered and as repaired.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    paths = inp.mapping_inner.select("sensor_id", "group_name", one.alias("reported"), none.alias("repaired")).unionByName(
        repaired.select("sensor_id", "group_name", none.alias("reported"), one.alias("repaired")))
    weights = paths.groupBy("sensor_id", "group_name").agg(F.sum("reported").alias("reported"), F.sum("repaired").alias("repaired"))
    counts = sensor_counts(inp.timed_failures(), "year_month").join(weights, "sensor_id")
    return counts.groupBy("year_month", "group_name").agg(
        F.sum(F.col("n") * F.col("reported")).alias("reported_failures"), F.sum(F.col("n") * F.col("repaired")).alias("repaired_failures")
    )


# Reference SQL (DuckDB).

REPAIR_EQUIPMENT_DATA_SQL = with_cleaned("""
, sensors AS (
    SELECT sensor_id, min(equipment_id) AS equipment_id FROM equipment_sensors
    GROUP BY sensor_id HAVING count(*) = count(equipment_id) AND min(equipment_id) = max(equipment_id)
),
records AS (
    SELECT equipment_id, any_value(r).group_name AS group_name
    FROM (SELECT DISTINCT equipment_id, {'code': code, 'group_name': group_name} AS r FROM equipment)
    GROUP BY equipment_id HAVING count(*) = 1
),
repaired AS (
    SELECT c.year_month, r.group_name, count(*) AS failures
    FROM clean c JOIN sensors s ON s.sensor_id = c.sensor_id JOIN records r ON r.equipment_id = s.equipment_id
    WHERE c.log_ts IS NOT NULL GROUP BY ALL
),
reported AS (SELECT year_month, group_name, count(*) AS failures FROM matched_all GROUP BY ALL)
SELECT a.year_month, a.group_name, a.failures AS reported_failures, coalesce(b.failures, 0) AS repaired_failures
FROM reported a LEFT JOIN repaired b ON b.year_month = a.year_month AND b.group_name IS NOT DISTINCT FROM a.group_name
""")

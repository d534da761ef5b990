"""Patterns in the failure log: episodes, shared-sensor clusters and outlying readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators.graph import connected_components, star_edges
from faultscope.operators.joins import join_per_key
from faultscope.operators.sessions import gap_episodes
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs

EPISODE_GAP_SECONDS = 600
Z_LIMIT = 3.0


def failure_episodes(spark: SparkSession, data_dir: str, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Each sensor's lines grouped into episodes split by more than ``gap_seconds`` of silence."""
    lines = Inputs(spark, data_dir).failures_where(F.col("log_ts").isNotNull() & F.col("sensor_id").isNotNull())
    episodes = gap_episodes(lines, "sensor_id", "log_ts", gap_seconds=gap_seconds)
    return episodes.select("sensor_id", "start_ts", "end_ts", "lines")


def equipment_sensor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment linked through sensors assigned to more than one of them, grouped into clusters.

    ``cluster_id`` is the smallest equipment id of the cluster and ``size`` its
    number of equipment; only clusters of two or more are listed.
    """
    sheet = Inputs(spark, data_dir).sensors
    components = connected_components(star_edges(sheet, "sensor_id", "equipment_id"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    joined = components.join(sizes, "component").where(F.col("size") >= 2)
    return joined.select(F.col("node").alias("equipment_id"), F.col("component").alias("cluster_id"), "size")


def reading_zscore_outliers(spark: SparkSession, data_dir: str, limit: float = Z_LIMIT) -> DataFrame:
    """Lines whose temperature lies more than ``limit`` population standard deviations from its sensor's mean.

    Per-sensor statistics come from one aggregate and are joined back with each
    sensor's lines spread over several tasks.
    """
    lines = Inputs(spark, data_dir).failures_where(F.col("sensor_id").isNotNull() & F.col("temperature").isNotNull())
    stats = lines.groupBy("sensor_id").agg(F.avg("temperature").alias("mean"), F.stddev_pop("temperature").alias("std"))
    scored = join_per_key(lines, stats.where(F.col("std") > 0), "sensor_id").withColumn(
        "z", (F.col("temperature") - F.col("mean")) / F.col("std")
    )
    return scored.where(F.abs("z") > limit).select("log_file", "line_no", "sensor_id", "temperature", "z")


# Reference SQL (DuckDB).

FAILURE_EPISODES_SQL = with_cleaned("""
, ordered AS (
    SELECT sensor_id, log_ts,
           CASE WHEN lag(log_ts) OVER (PARTITION BY sensor_id ORDER BY log_ts) IS NULL
                  OR log_ts - lag(log_ts) OVER (PARTITION BY sensor_id ORDER BY log_ts) > INTERVAL 10 MINUTE
                THEN 1 ELSE 0 END AS start
    FROM clean WHERE log_ts IS NOT NULL AND sensor_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY sensor_id ORDER BY log_ts RANGE UNBOUNDED PRECEDING) AS episode FROM ordered
)
SELECT sensor_id, min(log_ts) AS start_ts, max(log_ts) AS end_ts, CAST(count(*) AS BIGINT) AS lines
FROM numbered GROUP BY sensor_id, episode
""")

EQUIPMENT_SENSOR_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.equipment_id AS src, b.equipment_id AS dst
    FROM equipment_sensors a JOIN equipment_sensors b ON a.sensor_id = b.sensor_id
    WHERE a.equipment_id IS NOT NULL AND b.equipment_id IS NOT NULL AND a.equipment_id <> b.equipment_id
),
reach(node, other) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.node, l.dst FROM reach r JOIN links l ON l.src = r.other
),
clusters AS (
    SELECT node AS equipment_id, least(node, min(other)) AS cluster_id FROM reach GROUP BY node
)
SELECT equipment_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS size FROM clusters
"""

READING_ZSCORE_OUTLIERS_SQL = with_cleaned("""
, stats AS (
    SELECT sensor_id, avg(temperature) AS mean, stddev_pop(temperature) AS std
    FROM clean WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL GROUP BY sensor_id
),
scored AS (
    SELECT c.log_file, c.line_no, c.sensor_id, c.temperature, (c.temperature - s.mean) / s.std AS z
    FROM clean c JOIN stats s ON s.sensor_id = c.sensor_id
    WHERE c.temperature IS NOT NULL AND s.std > 0
)
SELECT * FROM scored WHERE abs(z) > 3
""")

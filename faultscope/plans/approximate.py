"""Approximate summaries that stay cheap as the log grows.

Distinct sensors use HyperLogLog++ sketches and quantiles use Spark's
mergeable quantile summaries; both are partial aggregates, so each task ships a
fixed-size sketch instead of its rows. Heavy hitters are counted per sensor
with a map-side combine, which is exact and bounded by the number of sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators.joins import match
from faultscope.plans.inputs import Inputs

DISTINCT_RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_failing_sensors_month(spark: SparkSession, data_dir: str, rsd: float = DISTINCT_RELATIVE_ERROR) -> DataFrame:
    """Per month: estimated distinct failing sensors (relative standard deviation ``rsd``) and exact lines."""
    rows = Inputs(spark, data_dir).timed_failures()
    return rows.groupBy("year_month").agg(
        F.approx_count_distinct("sensor_id", rsd).cast("bigint").alias("sensors"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def approx_reading_quantiles_by_group(spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact count and estimated temperature quartiles and 99th percentile of matched lines.

    The rank error is at most ``n / accuracy``; a line counts once per
    equipment record it is matched to.
    """
    inp = Inputs(spark, data_dir)
    lines = inp.failures_where(F.col("log_ts").isNotNull() & F.col("temperature").isNotNull())
    matched = match(lines.select("sensor_id", "temperature"), inp.mapping_inner)
    q = F.percentile_approx("temperature", list(QUANTILES), accuracy)
    grouped = matched.groupBy("group_name").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return grouped.select(
        "group_name", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )


def approx_top_sensors(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Sensors writing at least ``share`` of all lines with a sensor id, with their line counts.

    The total is a scalar subquery evaluated once; per-sensor counts are
    combined on each task before the shuffle, so the result is exact.
    """
    rows = Inputs(spark, data_dir).failures_where(F.col("sensor_id").isNotNull())
    counts = rows.groupBy("sensor_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines_est"))
    total = counts.select(F.sum("lines_est")).scalar()
    return counts.where(F.col("lines_est") >= F.lit(share) * total)

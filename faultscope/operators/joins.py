"""Attaching equipment to failures.

Failures name a sensor; the sensor sheet maps sensors to equipment ids; the
equipment table gives code and group. Neither reference is enforced, and
repeated sheet rows or equipment records multiply a failure, as a SQL join
does.

The two dimension tables are joined to each other first (``sensor_equipment``),
so the large failure table takes part in a single join. Because
``(F LEFT JOIN S) LEFT JOIN E ON E.id = S.equipment_id`` only refers to ``S`` in
its second condition, it equals ``F LEFT JOIN (S LEFT JOIN E)``; the inner
variant likewise. The join strategy is left to the planner: the mapping is
broadcast while it is under ``spark.sql.autoBroadcastJoinThreshold`` and
shuffled otherwise, with adaptive execution splitting a hot sensor's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.sources.log import LINE_KEY

KEY_PARTS = 16

ENRICHED_COLUMNS = ["log_file", "line_no", "log_ts", "sensor_id", "equipment_id", "code", "group_name"]


def sensor_equipment(sensors: DataFrame, equipment: DataFrame, how: str = "left") -> DataFrame:
    """One row per (sheet row, equipment record) pair: sensor_id, equipment_id, code, group_name.

    With ``how="left"`` a sheet row whose equipment is null or unknown stays
    once with null equipment columns; ``equipment_id`` is always the equipment
    table's id, so it is null whenever no record matched. With ``how="inner"``
    such rows are dropped.
    """
    s = sensors.select("sensor_id", F.col("equipment_id").alias("sheet_equipment_id"))
    e = equipment.select("equipment_id", "code", "group_name")
    joined = s.join(e, s["sheet_equipment_id"] == e["equipment_id"], how)
    return joined.select("sensor_id", e["equipment_id"], "code", "group_name")


def month_condition(year: int, month: int) -> Column:
    """``year_month`` equal to the given month (false for a null time)."""
    return F.col("year_month") == F.lit(year * 100 + month)


def filter_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows whose ``year_month`` is the given month; null times never match.

    ``year_month`` is derived from ``log_ts``, so this equals the range test
    ``start <= log_ts < next start``, and on a table partitioned by
    ``year_month`` it prunes to one partition.
    """
    return df.where(month_condition(year, month))


def enrich(failures: DataFrame, mapping_left: DataFrame) -> DataFrame:
    """Every failure with its equipment; unknown sensors or equipment stay with nulls."""
    return failures.join(mapping_left, "sensor_id", "left")


def match(failures: DataFrame, mapping_inner: DataFrame) -> DataFrame:
    """Failures paired with every equipment they reach; unmatched ones dropped."""
    return failures.join(mapping_inner, "sensor_id", "inner")


def sensor_counts(failures: DataFrame, *keys: str) -> DataFrame:
    """Failure lines per ``sensor_id`` and extra keys, as ``n``.

    Counting before the join shrinks the fact side from one row per line to one
    per sensor and key; a hot sensor becomes a single row. Joined counts are
    then summed, which equals counting joined lines.
    """
    return failures.groupBy("sensor_id", *keys).agg(F.count(F.lit(1)).alias("n"))


def join_per_key(lines: DataFrame, per_key: DataFrame, key: str, how: str = "inner", parts: int | None = None) -> DataFrame:
    """Log lines joined to ``per_key``, which has one or a few rows per ``key``.

    The lines of a key are dealt over ``KEY_PARTS`` parts by their address and
    its rows are repeated for each part, so a sensor that writes much of the log
    is spread over as many tasks. ``parts`` fixes the number of tasks of the join.
    """
    # Never null, or the planner would filter on it below the de-duplication, which ``per_key`` may share.
    part = F.coalesce(F.pmod(F.xxhash64(*LINE_KEY), F.lit(KEY_PARTS)).cast("int"), F.lit(0))
    repeated = per_key.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))))
    lines = lines.withColumn("part", part)
    if parts:
        lines = lines.repartition(parts, key, "part")
    # The planner judges the repeated rows by the size of the single ones, and a broadcast would gather them all on the driver.
    return lines.join(repeated.hint("merge"), [key, "part"], how).drop("part")

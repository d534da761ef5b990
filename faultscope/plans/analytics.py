"""Failure analytics beyond the three month reports.

Matched failures (lines whose sensor reaches an equipment record) are counted
per group, day, hour, month and equipment. Every count is first taken per
sensor and grouping key on the fact table (a map-side partial aggregate), then
joined to the sensor-to-equipment mapping and summed. A sensor writing a large
share of all lines therefore contributes one row per key to the join instead
of one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.functions import epoch_micros_ntz
from faultscope.operators.aggregates import with_places
from faultscope.operators.joins import match, sensor_counts
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs
from faultscope.plans.reports import DEFAULT_MONTH, DEFAULT_YEAR, failures_by_equipment_code_month

MICROS_PER_HOUR = 3_600_000_000


def _timed(inp: Inputs) -> DataFrame:
    return inp.timed_failures()


def failures_by_group_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (year_month, group_name): matched failures, failing equipment and failing sensors."""
    inp = Inputs(spark, data_dir)
    joined = match(sensor_counts(_timed(inp), "year_month"), inp.mapping_inner)
    return joined.groupBy("year_month", "group_name").agg(
        F.sum("n").cast("bigint").alias("failures"),
        F.count_distinct("equipment_id").cast("bigint").alias("equipment"),
        F.count_distinct("sensor_id").cast("bigint").alias("sensors"),
    )


def daily_failures_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched failures per equipment and calendar day."""
    inp = Inputs(spark, data_dir)
    days = _timed(inp).withColumn("day", F.to_date("log_ts"))
    joined = match(sensor_counts(days, "day"), inp.mapping_inner)
    return joined.groupBy("equipment_id", "day").agg(F.sum("n").cast("bigint").alias("failures"))


def rolling_7day_failures_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per equipment and failure day: failures in the seven calendar days ending that day.

    The window ranges over day numbers, so days without failures count as 0.
    Each equipment's window holds at most one row per day of the log.
    """
    daily = daily_failures_by_equipment(spark, data_dir)
    w = Window.partitionBy("equipment_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("failures_7d", F.sum("failures").over(w).cast("bigint"))


def group_month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's matched failures per month against the preceding calendar month."""
    monthly = failures_by_group_month(spark, data_dir).select("group_name", "year_month", "failures")
    following = F.when(F.col("year_month") % 100 == 12, F.col("year_month") + 89).otherwise(F.col("year_month") + 1)
    prev = monthly.select(
        F.col("group_name").alias("prev_group"),
        following.alias("prev_next_month"),
        F.col("failures").alias("prev_failures"),
    )
    joined = monthly.join(
        prev,
        monthly["group_name"].eqNullSafe(prev["prev_group"]) & (monthly["year_month"] == prev["prev_next_month"]),
        "left",
    )
    prev_failures = F.coalesce(F.col("prev_failures"), F.lit(0)).cast("bigint")
    change = F.col("failures") - prev_failures
    return joined.select(
        "group_name",
        "year_month",
        "failures",
        prev_failures.alias("prev_failures"),
        change.cast("bigint").alias("change"),
        F.when(prev_failures != 0, change * 100.0 / prev_failures).cast("double").alias("change_pct"),
    )


def equipment_without_failures_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Distinct equipment records whose id has no matched failure in the month."""
    inp = Inputs(spark, data_dir)
    failing = match(sensor_counts(inp.month_failures(year, month)), inp.mapping_inner).select("equipment_id")
    records = inp.equipment.select("equipment_id", "code", "group_name").distinct()
    return records.join(failing.distinct(), "equipment_id", "left_anti")


def sensor_failure_counts_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor in the sheet or the log: failure lines, whether assigned, and sheet rows."""
    inp = Inputs(spark, data_dir)
    lines = inp.failures_where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("failures"))
    sheet = inp.sensors.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("assignments"))
    both = lines.join(sheet, "sensor_id", "full")
    return both.select(
        "sensor_id",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.col("assignments").isNotNull().alias("assigned"),
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
    )


def failure_rollup_group_equipment(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """A month's matched failures per (group, equipment), with group subtotals and a grand total."""
    inp = Inputs(spark, data_dir)
    joined = match(sensor_counts(inp.month_failures(year, month)), inp.mapping_inner)
    rolled = joined.rollup("group_name", "equipment_id").agg(
        F.sum("n").cast("bigint").alias("failures"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "group_name", "equipment_id", "failures")


def failures_by_level_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per (year_month, level text); levels are kept exactly as written."""
    lines = Inputs(spark, data_dir).failures_with("level")
    return lines.groupBy("year_month", "level").agg(F.count(F.lit(1)).alias("lines"))


def _moments(value: str, prefix: str) -> list:
    v = F.col(value)
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.min(v).alias(f"{prefix}_min"),
        F.max(v).alias(f"{prefix}_max"),
        F.avg(v).alias(f"{prefix}_mean"),
        (F.var_pop(v) * F.count(v)).alias(f"{prefix}_m2"),
    ]


def _group_moments(parts: DataFrame, keys: list[str], prefixes: tuple[str, ...]) -> DataFrame:
    """Merge per-part (n, min, max, mean, m2) of each reading into exact group statistics.

    Each part carries a weight ``w``: how often each of its lines is matched
    into the group. The group's count, mean, min and max come from one
    aggregate; the squared deviations of part means from the group mean are
    then added to the parts' own sums of squares (the parallel variance
    formula) in a second aggregate after joining the means back. This stays
    accurate without a pass over individual lines.
    """
    firsts = []
    for p in prefixes:
        n, w = F.col(f"{p}_n"), F.col("w")
        firsts += [
            F.sum(n * w).alias(f"{p}_total"),
            (F.sum(n * w * F.col(f"{p}_mean")) / F.sum(n * w)).alias(f"{p}_gmean"),
            F.min(f"{p}_min").alias(f"{p}_gmin"),
            F.max(f"{p}_max").alias(f"{p}_gmax"),
        ]
    totals = parts.groupBy(*keys).agg(*firsts)
    renamed = totals.select(*[F.col(k).alias(f"t_{k}") for k in keys], *[c for c in totals.columns if c not in keys])
    joined = parts.join(renamed, [parts[k].eqNullSafe(renamed[f"t_{k}"]) for k in keys])
    seconds = []
    for p in prefixes:
        n, w, mean = F.col(f"{p}_n"), F.col("w"), F.col(f"{p}_mean")
        spread_sq = F.when(n > 0, w * (F.col(f"{p}_m2") + n * (mean - F.col(f"{p}_gmean")) ** 2))
        N = F.first(f"{p}_total")
        seconds += [
            N.cast("bigint").alias(f"{p}_n"),
            F.first(f"{p}_gmin").alias(f"{p}_min"),
            F.first(f"{p}_gmax").alias(f"{p}_max"),
            F.first(f"{p}_gmean").alias(f"{p}_mean"),
            F.when(N > 1, F.sqrt(F.greatest(F.sum(spread_sq), F.lit(0.0)) / (N - 1))).alias(f"{p}_std"),
        ]
    return joined.groupBy(*keys).agg(*seconds)


def reading_stats_by_group_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and vibration statistics of matched failures per (year_month, group_name)."""
    inp = Inputs(spark, data_dir)
    per_sensor = _timed(inp).groupBy("sensor_id", "year_month").agg(
        *_moments("temperature", "temp"), *_moments("vibration", "vib")
    )
    weights = inp.mapping_inner.groupBy("sensor_id", "group_name").agg(F.count(F.lit(1)).alias("w"))
    parts = per_sensor.join(weights, "sensor_id")
    out = _group_moments(parts, ["year_month", "group_name"], ("temp", "vib"))
    return out.select(
        "year_month", "group_name",
        F.coalesce("temp_n", F.lit(0)).cast("bigint").alias("temp_n"), "temp_min", "temp_max", "temp_mean", "temp_std",
        F.coalesce("vib_n", F.lit(0)).cast("bigint").alias("vib_n"), "vib_min", "vib_max", "vib_mean", "vib_std",
    )


def top_sensors_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` sensors with most failure lines, assigned or not."""
    inp = Inputs(spark, data_dir)
    per_sensor = inp.failures_where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("lines"))
    order = [F.col("lines").desc(), F.col("sensor_id").asc()]
    top = per_sensor.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "sensor_id", "lines")


def mean_time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per equipment: matched failures, first and last failure time, mean hours between failures."""
    inp = Inputs(spark, data_dir)
    per_sensor = _timed(inp).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts")
    )
    per_equipment = match(per_sensor, inp.mapping_inner).groupBy("equipment_id").agg(
        F.sum("n").cast("bigint").alias("failures"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    span_hours = (epoch_micros_ntz("last_ts") - epoch_micros_ntz("first_ts")) / F.lit(MICROS_PER_HOUR)
    return per_equipment.withColumn(
        "mtbf_hours", F.when(F.col("failures") > 1, span_hours / (F.col("failures") - 1)).cast("double")
    )


def hourly_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched failures per (group_name, hour of day)."""
    inp = Inputs(spark, data_dir)
    hours = _timed(inp).withColumn("hour", F.hour("log_ts").cast("int"))
    joined = match(sensor_counts(hours, "hour"), inp.mapping_inner)
    return joined.groupBy("group_name", "hour").agg(F.sum("n").cast("bigint").alias("failures"))


def equipment_share_of_group(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Each failing equipment's share of its group's matched failures and its rank in the group."""
    counts = failures_by_equipment_code_month(spark, data_dir, year, month)
    return with_places(counts, "group_name").select(
        "equipment_id", "code", "group_name", "failures",
        (F.col("failures") * 100.0 / F.col("all_failures")).cast("double").alias("share_pct"),
        F.col("place").alias("rank_in_group"),
    )


def pareto_equipment(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, share: float = 80.0) -> DataFrame:
    """The fewest top equipment whose failures reach ``share`` percent of the month's matched failures."""
    ranked = with_places(failures_by_equipment_code_month(spark, data_dir, year, month))
    return ranked.where(F.col("failures_before") * 100 < F.lit(share) * F.col("all_failures")).select(
        F.col("place").alias("position"),
        "equipment_id",
        "code",
        "failures",
        ((F.col("failures_before") + F.col("failures")) * 100.0 / F.col("all_failures")).cast("double").alias("cum_pct"),
    )


def sensor_temperature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and month: lines, mean temperature, and its change against the previous calendar month.

    A sensor whose mean reading keeps climbing month after month is wearing
    out. ``prev_mean_temperature`` is null when the sensor has no temperature
    in the preceding calendar month.
    """
    lines = Inputs(spark, data_dir).failures_where(F.col("log_ts").isNotNull() & F.col("sensor_id").isNotNull())
    monthly = lines.groupBy("sensor_id", "year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.avg("temperature").alias("mean_temperature")
    )
    following = F.when(F.col("year_month") % 100 == 12, F.col("year_month") + 89).otherwise(F.col("year_month") + 1)
    prev = monthly.select(
        F.col("sensor_id").alias("prev_sensor"), following.alias("prev_next"), F.col("mean_temperature").alias("prev_mean_temperature")
    )
    joined = monthly.join(
        prev, (monthly["sensor_id"] == prev["prev_sensor"]) & (monthly["year_month"] == prev["prev_next"]), "left"
    )
    return joined.select(
        "sensor_id", "year_month", "lines", "mean_temperature", "prev_mean_temperature",
        (F.col("mean_temperature") - F.col("prev_mean_temperature")).alias("change"),
    )


def repeat_failure_sensors(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, min_days: int = 5
) -> DataFrame:
    """Sensors whose lines in the month fall on at least ``min_days`` distinct days."""
    inp = Inputs(spark, data_dir)
    lines = inp.month_failures(year, month).where(F.col("sensor_id").isNotNull())
    per_day = lines.groupBy("sensor_id", F.to_date("log_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_sensor = per_day.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"), F.sum("n").cast("bigint").alias("lines")
    )
    return per_sensor.where(F.col("days") >= min_days)



# Reference SQL (DuckDB); month parameters at their defaults.

FAILURES_BY_GROUP_MONTH_SQL = with_cleaned("""
SELECT year_month, group_name, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT equipment_id) AS BIGINT) AS equipment, CAST(count(DISTINCT sensor_id) AS BIGINT) AS sensors
FROM matched_all GROUP BY year_month, group_name
""")

DAILY_FAILURES_BY_EQUIPMENT_SQL = with_cleaned("""
SELECT equipment_id, CAST(log_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS failures
FROM matched_all GROUP BY equipment_id, CAST(log_ts AS DATE)
""")

ROLLING_7DAY_FAILURES_BY_EQUIPMENT_SQL = with_cleaned("""
, daily AS (
    SELECT equipment_id, CAST(log_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS failures
    FROM matched_all GROUP BY equipment_id, CAST(log_ts AS DATE)
)
SELECT d.equipment_id, d.day, d.failures, CAST(sum(p.failures) AS BIGINT) AS failures_7d
FROM daily d JOIN daily p ON p.equipment_id = d.equipment_id AND p.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.equipment_id, d.day, d.failures
""")

GROUP_MONTH_OVER_MONTH_CHANGE_SQL = with_cleaned("""
, monthly AS (
    SELECT group_name, year_month, CAST(count(*) AS BIGINT) AS failures FROM matched_all GROUP BY group_name, year_month
),
paired AS (
    SELECT m.group_name, m.year_month, m.failures, CAST(coalesce(p.failures, 0) AS BIGINT) AS prev_failures
    FROM monthly m LEFT JOIN monthly p
      ON p.group_name IS NOT DISTINCT FROM m.group_name
     AND (CASE WHEN p.year_month % 100 = 12 THEN p.year_month + 89 ELSE p.year_month + 1 END) = m.year_month
)
SELECT group_name, year_month, failures, prev_failures, CAST(failures - prev_failures AS BIGINT) AS change,
       CASE WHEN prev_failures <> 0 THEN 100.0 * (failures - prev_failures) / prev_failures END AS change_pct
FROM paired
""")

EQUIPMENT_WITHOUT_FAILURES_MONTH_SQL = with_cleaned("""
SELECT DISTINCT equipment_id, code, group_name FROM equipment
WHERE equipment_id NOT IN (SELECT equipment_id FROM matched_all WHERE year_month = 202001)
""")

SENSOR_FAILURE_COUNTS_ALL_SENSORS_SQL = with_cleaned("""
, lines AS (SELECT sensor_id, count(*) AS failures FROM clean WHERE sensor_id IS NOT NULL GROUP BY sensor_id),
sheet AS (SELECT sensor_id, count(*) AS assignments FROM equipment_sensors GROUP BY sensor_id)
SELECT coalesce(l.sensor_id, s.sensor_id) AS sensor_id, CAST(coalesce(l.failures, 0) AS BIGINT) AS failures,
       s.sensor_id IS NOT NULL AS assigned, CAST(coalesce(s.assignments, 0) AS BIGINT) AS assignments
FROM lines l FULL OUTER JOIN sheet s ON s.sensor_id = l.sensor_id
""")

FAILURE_ROLLUP_GROUP_EQUIPMENT_SQL = with_cleaned("""
SELECT CAST(2 - grouping(group_name) - grouping(equipment_id) AS INTEGER) AS level, group_name, equipment_id,
       CAST(count(*) AS BIGINT) AS failures
FROM matched_all WHERE year_month = 202001
GROUP BY ROLLUP (group_name, equipment_id)
""")

FAILURES_BY_LEVEL_MONTH_SQL = with_cleaned("""
SELECT year_month, level, CAST(count(*) AS BIGINT) AS lines FROM clean GROUP BY year_month, level
""")

READING_STATS_BY_GROUP_MONTH_SQL = with_cleaned("""
SELECT year_month, group_name,
       CAST(count(temperature) AS BIGINT) AS temp_n, min(temperature) AS temp_min, max(temperature) AS temp_max,
       avg(temperature) AS temp_mean, stddev_samp(temperature) AS temp_std,
       CAST(count(vibration) AS BIGINT) AS vib_n, min(vibration) AS vib_min, max(vibration) AS vib_max,
       avg(vibration) AS vib_mean, stddev_samp(vibration) AS vib_std
FROM matched_all GROUP BY year_month, group_name
""")

TOP_SENSORS_OVERALL_SQL = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, sensor_id) AS INTEGER) AS position, sensor_id, lines
FROM (SELECT sensor_id, CAST(count(*) AS BIGINT) AS lines FROM clean WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
ORDER BY lines DESC, sensor_id LIMIT 10
""")

MEAN_TIME_BETWEEN_FAILURES_SQL = with_cleaned("""
SELECT equipment_id, CAST(count(*) AS BIGINT) AS failures, min(log_ts) AS first_ts, max(log_ts) AS last_ts,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(log_ts)) - epoch_us(min(log_ts))) / 3600000000.0 / (count(*) - 1) END AS mtbf_hours
FROM matched_all GROUP BY equipment_id
""")

HOURLY_FAILURE_PROFILE_SQL = with_cleaned("""
SELECT group_name, CAST(hour(log_ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS failures
FROM matched_all GROUP BY group_name, hour(log_ts)
""")

_MONTH_CODE_COUNTS = """
code_counts AS (
    SELECT equipment_id, code, group_name, CAST(count(*) AS BIGINT) AS failures
    FROM matched_all WHERE year_month = 202001 GROUP BY equipment_id, code, group_name
)"""

EQUIPMENT_SHARE_OF_GROUP_SQL = with_cleaned(f"""
, {_MONTH_CODE_COUNTS.strip()}
SELECT equipment_id, code, group_name, failures,
       100.0 * failures / sum(failures) OVER (PARTITION BY group_name) AS share_pct,
       CAST(row_number() OVER (PARTITION BY group_name
            ORDER BY failures DESC, code ASC NULLS LAST, equipment_id, group_name ASC NULLS LAST) AS INTEGER) AS rank_in_group
FROM code_counts
""")

PARETO_EQUIPMENT_SQL = with_cleaned(f"""
, {_MONTH_CODE_COUNTS.strip()},
ordered AS (
    SELECT equipment_id, code, failures,
           row_number() OVER w AS position,
           sum(failures) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(failures) OVER () AS total
    FROM code_counts
    WINDOW w AS (ORDER BY failures DESC, code ASC NULLS LAST, equipment_id, group_name ASC NULLS LAST)
)
SELECT CAST(position AS INTEGER) AS position, equipment_id, code, failures, 100.0 * running / total AS cum_pct
FROM ordered WHERE (running - failures) * 100 < 80.0 * total
""")

REPEAT_FAILURE_SENSORS_SQL = with_cleaned("""
SELECT sensor_id, CAST(count(DISTINCT CAST(log_ts AS DATE)) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS lines
FROM clean WHERE year_month = 202001 AND sensor_id IS NOT NULL
GROUP BY sensor_id HAVING count(DISTINCT CAST(log_ts AS DATE)) >= 5
""")

SENSOR_TEMPERATURE_DRIFT_SQL = with_cleaned("""
, monthly AS (
    SELECT sensor_id, year_month, CAST(count(*) AS BIGINT) AS lines, avg(temperature) AS mean_temperature
    FROM clean WHERE log_ts IS NOT NULL AND sensor_id IS NOT NULL GROUP BY sensor_id, year_month
)
SELECT m.sensor_id, m.year_month, m.lines, m.mean_temperature, p.mean_temperature AS prev_mean_temperature,
       m.mean_temperature - p.mean_temperature AS change
FROM monthly m LEFT JOIN monthly p
  ON p.sensor_id = m.sensor_id
 AND (CASE WHEN p.year_month % 100 = 12 THEN p.year_month + 89 ELSE p.year_month + 1 END) = m.year_month
""")

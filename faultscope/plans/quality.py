"""Data-quality reports on the delivered log, sheet and records.

They explain where the month reports' numbers come from: lines loaded twice,
repeated device lines, late files, lines that cannot be parsed, sensors with no
assignment and equipment records that are incomplete or ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions import epoch_micros_ntz, is_blank, parse_log_timestamp, split_fields, strip_final_cr
from faultscope.functions import field as nth_field
from faultscope.operators.cleaning import CLEAN_COLUMNS, parse_lines
from faultscope.operators.joins import join_per_key, sensor_counts
from faultscope.operators.quality import consecutive_runs, reasons, redelivered_rows
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs
from faultscope.sources.log import LINE_KEY, distinct_lines, parts_for
from faultscope.sources.tables import FAILURE_LOG, read_table

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
LATE_HOURS = 48
VERY_LATE_HOURS = 480


def _utc_year_month(ts_col: str) -> Column:
    """year*100+month of a zoned timestamp in UTC, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def unknown_equipment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows whose equipment is null or has no record, with copies and the sensor's failure lines."""
    inp = Inputs(spark, data_dir)
    known = inp.equipment.select("equipment_id").distinct()
    orphan = inp.sensors.join(known, "equipment_id", "left_anti")
    grouped = orphan.groupBy("sensor_id", "equipment_id").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    lines = sensor_counts(inp.failures_where(F.col("sensor_id").isNotNull()))
    joined = grouped.join(lines, "sensor_id", "left")
    return joined.select("sensor_id", "equipment_id", "copies", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"))


def _by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines hashed by ``log_file``.

    De-duplication by (log_file, line_no) and the per-file step after it both
    reuse this one exchange; a delivered file is bounded in size, so no task
    receives a hot key.
    """
    log = read_table(spark, data_dir, FAILURE_LOG)
    return log.repartition(parts_for(log), "log_file")


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of two or more consecutive lines of a file with identical text."""
    lines = distinct_lines(_by_file(spark, data_dir), "raw_line")
    runs = consecutive_runs(lines, "log_file", "line_no", "raw_line")
    return runs.select(
        "log_file", F.col("first_position").cast("bigint").alias("first_line"), F.col("copies").cast("bigint"), "raw_line"
    )


def redelivered_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(log_file, line_no) pairs loaded more than once, and whether the copies are identical."""
    return redelivered_rows(Inputs(spark, data_dir).log, LINE_KEY)


def late_arriving_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: lines, lines arriving over 48 and over 480 hours late, and the longest delay."""
    rows = Inputs(spark, data_dir).failures_with("received_at", where=F.col("log_ts").isNotNull())
    delay = (F.unix_micros("received_at") - epoch_micros_ntz("log_ts")) / F.lit(MICROS_PER_HOUR)
    timed = rows.select("year_month", delay.alias("delay_hours"))
    return timed.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("delay_hours") > LATE_HOURS).cast("bigint").alias("late_lines"),
        F.count_if(F.col("delay_hours") > VERY_LATE_HOURS).cast("bigint").alias("very_late_lines"),
        F.max("delay_hours").cast("double").alias("max_delay_hours"),
    )


def join_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: all failures, matched ones, and unmatched ones split by cause."""
    inp = Inputs(spark, data_dir)
    counts = sensor_counts(inp.timed_failures(), "year_month")
    mapping = inp.mapping_left.withColumn("has_sheet_row", F.lit(True))
    joined = counts.join(mapping, "sensor_id", "left")
    n = F.col("n")
    return joined.groupBy("year_month").agg(
        F.sum(n).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("equipment_id").isNotNull(), n)), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(F.when(F.col("has_sheet_row").isNull(), n)), F.lit(0)).cast("bigint").alias("no_sensor_row"),
        F.coalesce(
            F.sum(F.when(F.col("has_sheet_row") & F.col("equipment_id").isNull(), n)), F.lit(0)
        ).cast("bigint").alias("no_equipment"),
    )


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered file: lines, blank lines, lines with a bad time, time range, arrival."""
    log = read_table(spark, data_dir, FAILURE_LOG)
    line = strip_final_cr("raw_line")
    blank = is_blank(line)
    ts = F.when(~blank, parse_log_timestamp(nth_field(split_fields(line), 1)))
    typed = log.select(*LINE_KEY, "received_at", blank.alias("blank"), ts.alias("log_ts")).repartition(parts_for(log), "log_file")
    lines = distinct_lines(typed, "received_at", "blank", "log_ts")
    return lines.groupBy("log_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if("blank").cast("bigint").alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("log_ts").isNull()).cast("bigint").alias("bad_time_lines"),
        F.min("log_ts").alias("first_ts"),
        F.max("log_ts").alias("last_ts"),
        F.min("received_at").alias("received_at"),
    )


def unparseable_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery month (UTC): non-blank lines and how many failed to parse in each field."""
    rows = Inputs(spark, data_dir).failures_with("received_at")
    return rows.groupBy(_utc_year_month("received_at").alias("received_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("log_ts").isNull()).cast("bigint").alias("null_time"),
        F.count_if(F.col("sensor_id").isNull()).cast("bigint").alias("null_sensor"),
        F.count_if(F.col("temperature").isNull()).cast("bigint").alias("null_temperature"),
        F.count_if(F.col("vibration").isNull()).cast("bigint").alias("null_vibration"),
    )


def collector_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector (the folder part of ``log_file``): files, lines, and lines arriving late.

    A line is late when its file arrived more than 48 hours after the line's
    time, very late beyond 480 hours; lines without a time are counted apart.
    """
    rows = Inputs(spark, data_dir).failures_with("received_at")
    collector = F.substring_index(F.col("log_file"), "/", 1)
    delay = (F.unix_micros("received_at") - epoch_micros_ntz("log_ts")) / F.lit(MICROS_PER_HOUR)
    timed = rows.select(collector.alias("collector"), "log_file", delay.alias("delay_hours"))
    return timed.groupBy("collector").agg(
        F.count_distinct("log_file").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("delay_hours").isNull()).cast("bigint").alias("untimed_lines"),
        F.count_if(F.col("delay_hours") > LATE_HOURS).cast("bigint").alias("late_lines"),
        F.count_if(F.col("delay_hours") > VERY_LATE_HOURS).cast("bigint").alias("very_late_lines"),
    )


QUARANTINE_COLUMNS = ["log_file", "line_no", "raw_line", "reasons"]


def quarantine_reasons(inp: Inputs) -> DataFrame:
    """Every distinct non-blank line with the list of checks it fails (possibly empty).

    Only failing lines keep their ``raw_line``; it is null for the others, so
    the text of good lines is not carried through de-duplication.
    """
    assigned = inp.sensors.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    parts = parts_for(inp.log)
    lines = parse_lines(inp.log).select(*LINE_KEY, "raw_line", "field_count", *CLEAN_COLUMNS)
    flagged = join_per_key(lines, assigned.withColumn("assigned", F.lit(True)), "sensor_id", "left", parts)
    checks = reasons(
        ("bad_time", F.col("log_ts").isNull()),
        ("no_sensor", F.col("sensor_id").isNull()),
        ("short_line", F.col("field_count") < 6),
        ("bad_reading", F.col("temperature").isNull() | F.col("vibration").isNull()),
        ("unknown_sensor", F.col("sensor_id").isNotNull() & F.col("assigned").isNull()),
    )
    checked = flagged.withColumn("reasons", checks).withColumn("raw_line", F.when(F.size("reasons") > 0, F.col("raw_line")))
    return distinct_lines(checked, *CLEAN_COLUMNS, "raw_line", "reasons", parts=parts)


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines failing any check, with the raw text and the reasons in fixed order."""
    flagged = quarantine_reasons(Inputs(spark, data_dir))
    return flagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)


def validate_equipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct equipment records with missing keys, repeats or conflicting ids, and their copies."""
    records = Inputs(spark, data_dir).equipment
    triples = records.groupBy("equipment_id", "code", "group_name").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    variants = triples.groupBy(F.col("equipment_id").alias("id")).agg(F.count(F.lit(1)).alias("variants"))
    joined = triples.join(variants, triples["equipment_id"].eqNullSafe(variants["id"]), "left")
    checked = joined.select(
        "equipment_id", "code", "group_name", "copies",
        reasons(
            ("missing_code", F.col("code").isNull()),
            ("missing_group", F.col("group_name").isNull()),
            ("repeated_record", F.col("copies") > 1),
            ("conflicting_id", F.col("variants") > 1),
        ).alias("reasons"),
    )
    return checked.where(F.size("reasons") > 0)


def duplicate_sensor_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors with two or more sheet rows: their equipment ids and whether these conflict."""
    sheet = Inputs(spark, data_dir).sensors
    grouped = sheet.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.array_sort(F.collect_set("equipment_id")).alias("equipment_ids"),
        F.count_distinct("equipment_id").alias("ids"),
        F.count_if(F.col("equipment_id").isNull()).alias("nulls"),
    )
    conflicting = (F.col("ids") + F.when(F.col("nulls") > 0, 1).otherwise(0)) > 1
    return grouped.where(F.col("rows") >= 2).select("sensor_id", "rows", "equipment_ids", conflicting.alias("conflicting"))


def orphan_sensor_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and sensor: timed lines whose sensor is null or absent from the sheet."""
    inp = Inputs(spark, data_dir)
    counts = sensor_counts(inp.timed_failures(), "year_month")
    assigned = inp.sensors.select("sensor_id").distinct()
    orphan = counts.join(assigned, "sensor_id", "left_anti")
    return orphan.select("year_month", "sensor_id", F.col("n").cast("bigint").alias("lines"))


# Reference SQL (DuckDB).

UNKNOWN_EQUIPMENT_ASSIGNMENTS_SQL = with_cleaned("""
, orphan AS (
    SELECT sensor_id, equipment_id, CAST(count(*) AS BIGINT) AS copies FROM equipment_sensors
    WHERE equipment_id IS NULL OR equipment_id NOT IN (SELECT equipment_id FROM equipment WHERE equipment_id IS NOT NULL)
    GROUP BY sensor_id, equipment_id
),
lines AS (SELECT sensor_id, count(*) AS n FROM clean WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT o.sensor_id, o.equipment_id, o.copies, CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM orphan o LEFT JOIN lines l ON l.sensor_id = o.sensor_id
""")

DUPLICATE_LOG_LINES_SQL = """
WITH lines AS (
    SELECT log_file, line_no, any_value(raw_line) AS raw_line FROM failure_log GROUP BY log_file, line_no
),
marked AS (
    SELECT *, CASE WHEN lag(line_no) OVER w = line_no - 1 AND lag(raw_line) OVER w = raw_line THEN 0 ELSE 1 END AS start
    FROM lines WINDOW w AS (PARTITION BY log_file ORDER BY line_no)
),
runs AS (
    SELECT *, sum(start) OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run FROM marked
)
SELECT log_file, CAST(min(line_no) AS BIGINT) AS first_line, CAST(count(*) AS BIGINT) AS copies, any_value(raw_line) AS raw_line
FROM runs GROUP BY log_file, run HAVING count(*) >= 2
"""

REDELIVERED_LOG_ROWS_SQL = """
SELECT log_file, line_no, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (raw_line, received_at)) = 1 AS identical
FROM failure_log GROUP BY log_file, line_no HAVING count(*) > 1
"""

LATE_ARRIVING_LINES_SQL = with_cleaned("""
, delays AS (
    SELECT year_month, (epoch_us(received_at) - epoch_us(log_ts)) / 3600000000.0 AS delay_hours
    FROM clean WHERE log_ts IS NOT NULL
)
SELECT year_month, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(delay_hours > 48) AS BIGINT) AS late_lines,
       CAST(count_if(delay_hours > 480) AS BIGINT) AS very_late_lines, max(delay_hours) AS max_delay_hours
FROM delays GROUP BY year_month
""")

JOIN_COVERAGE_BY_MONTH_SQL = with_cleaned("""
, flagged AS (
    SELECT c.year_month, m.equipment_id, m.sensor_id AS sheet_sensor
    FROM clean c LEFT JOIN mapping_left m ON m.sensor_id = c.sensor_id
    WHERE c.log_ts IS NOT NULL
)
SELECT year_month, CAST(count(*) AS BIGINT) AS total, CAST(count(equipment_id) AS BIGINT) AS matched,
       CAST(count_if(sheet_sensor IS NULL) AS BIGINT) AS no_sensor_row,
       CAST(count_if(sheet_sensor IS NOT NULL AND equipment_id IS NULL) AS BIGINT) AS no_equipment
FROM flagged GROUP BY year_month
""")

LOG_FILE_INVENTORY_SQL = with_cleaned("""
, all_lines AS (
    SELECT s.log_file, s.line_no, s.received_at,
           regexp_full_match(s.line, '[ \\t\\n\\x0B\\f\\r]*') AS blank, c.log_ts
    FROM stripped s LEFT JOIN clean c ON c.log_file = s.log_file AND c.line_no = s.line_no
)
SELECT log_file, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(blank) AS BIGINT) AS blank_lines,
       CAST(count_if(NOT blank AND log_ts IS NULL) AS BIGINT) AS bad_time_lines,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts, min(received_at) AS received_at
FROM all_lines GROUP BY log_file
""")

UNPARSEABLE_FIELD_COUNTS_SQL = with_cleaned("""
SELECT CAST(year(timezone('UTC', received_at)) * 100 + month(timezone('UTC', received_at)) AS INTEGER) AS received_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(log_ts IS NULL) AS BIGINT) AS null_time,
       CAST(count_if(sensor_id IS NULL) AS BIGINT) AS null_sensor,
       CAST(count_if(temperature IS NULL) AS BIGINT) AS null_temperature,
       CAST(count_if(vibration IS NULL) AS BIGINT) AS null_vibration
FROM clean GROUP BY 1
""")

QUARANTINE_BAD_LOG_LINES_SQL = with_cleaned("""
, checked AS (
    SELECT c.log_file, c.line_no, c.raw_line,
           list_filter([
               CASE WHEN c.log_ts IS NULL THEN 'bad_time' END,
               CASE WHEN c.sensor_id IS NULL THEN 'no_sensor' END,
               CASE WHEN c.field_count < 6 THEN 'short_line' END,
               CASE WHEN c.temperature IS NULL OR c.vibration IS NULL THEN 'bad_reading' END,
               CASE WHEN c.sensor_id IS NOT NULL
                         AND c.sensor_id NOT IN (SELECT sensor_id FROM equipment_sensors) THEN 'unknown_sensor' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM clean c
)
SELECT log_file, line_no, raw_line, reasons FROM checked WHERE len(reasons) > 0
""")

VALIDATE_EQUIPMENT_RECORDS_SQL = """
WITH triples AS (
    SELECT equipment_id, code, group_name, CAST(count(*) AS BIGINT) AS copies
    FROM equipment GROUP BY equipment_id, code, group_name
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN code IS NULL THEN 'missing_code' END,
        CASE WHEN group_name IS NULL THEN 'missing_group' END,
        CASE WHEN copies > 1 THEN 'repeated_record' END,
        CASE WHEN count(*) OVER (PARTITION BY equipment_id) > 1 THEN 'conflicting_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM triples
)
SELECT equipment_id, code, group_name, copies, reasons FROM checked WHERE len(reasons) > 0
"""

DUPLICATE_SENSOR_ASSIGNMENTS_SQL = """
SELECT sensor_id, CAST(count(*) AS BIGINT) AS rows,
       coalesce(list_sort(list_distinct(list(equipment_id) FILTER (WHERE equipment_id IS NOT NULL))), []::BIGINT[]) AS equipment_ids,
       count(DISTINCT equipment_id) + (CASE WHEN count(*) > count(equipment_id) THEN 1 ELSE 0 END) > 1 AS conflicting
FROM equipment_sensors GROUP BY sensor_id HAVING count(*) >= 2
"""

ORPHAN_SENSOR_FAILURES_SQL = with_cleaned("""
SELECT year_month, sensor_id, CAST(count(*) AS BIGINT) AS lines
FROM clean
WHERE log_ts IS NOT NULL
  AND (sensor_id IS NULL OR sensor_id NOT IN (SELECT sensor_id FROM equipment_sensors))
GROUP BY year_month, sensor_id
""")

COLLECTOR_DELIVERY_HEALTH_SQL = with_cleaned("""
SELECT split_part(log_file, '/', 1) AS collector, CAST(count(DISTINCT log_file) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(log_ts IS NULL) AS BIGINT) AS untimed_lines,
       CAST(count_if((epoch_us(received_at) - epoch_us(log_ts)) / 3600000000.0 > 48) AS BIGINT) AS late_lines,
       CAST(count_if((epoch_us(received_at) - epoch_us(log_ts)) / 3600000000.0 > 480) AS BIGINT) AS very_late_lines
FROM clean GROUP BY 1
""")

"""The month reports: total failures, the top equipment and group averages.

Each function takes a Spark session and the folder holding the delivered
tables, plus the month and options, and returns a lazy DataFrame.

Three questions are asked of a month:

* how many failures there were, counting lines whose sensor or equipment is
  unknown (``total_failures_month``);
* which equipment failed most (``top_failing_equipment_month``); the literal
  "greatest code among failing equipment" reading is kept as
  ``max_failed_code_month``;
* the average failures per failing equipment of each group, in ascending
  order of total failures (``avg_failures_by_group_month``), or of failing
  equipment count (``groups_by_failing_equipment_count``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.functions import year_month
from faultscope.operators.aggregates import (
    equipment_code_counts,
    equipment_id_counts,
    group_totals,
    order_groups,
    top_k_equipment,
)
from faultscope.operators.ingest import received_day
from faultscope.operators.joins import ENRICHED_COLUMNS, enrich, filter_month, match, sensor_counts
from faultscope.plans.common_sql import with_cleaned
from faultscope.plans.inputs import Inputs

DEFAULT_YEAR = 2020
DEFAULT_MONTH = 1

GROUP_AVERAGE_COLUMNS = ["group_name", "equipment_count", "total_failures", "avg_failures", "position"]


def _month_counts(inp: Inputs, year: int, month: int) -> DataFrame:
    return sensor_counts(inp.month_failures(year, month))


def enriched_failures(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Every failure line of the month with its equipment, unknowns kept with nulls."""
    inp = Inputs(spark, data_dir)
    lines = inp.month_failures(year, month)
    return enrich(lines, inp.mapping_left).select(*ENRICHED_COLUMNS)


def matched_failures(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Failure lines of the month paired with every equipment record they reach."""
    inp = Inputs(spark, data_dir)
    lines = inp.month_failures(year, month)
    return match(lines, inp.mapping_inner).select(*ENRICHED_COLUMNS)


def failures_by_equipment_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Failures per equipment id of the month; unknown sensors and equipment form the null id."""
    inp = Inputs(spark, data_dir)
    return equipment_id_counts(_month_counts(inp, year, month), inp.mapping_left)


def failures_by_equipment_code_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Matched failures of the month per (equipment_id, code, group_name)."""
    inp = Inputs(spark, data_dir)
    return equipment_code_counts(_month_counts(inp, year, month), inp.mapping_inner)


def total_failures_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One row: all failures of the month, unmatched lines included; null for an empty month."""
    inp = Inputs(spark, data_dir)
    joined = _month_counts(inp, year, month).join(inp.mapping_left, "sensor_id", "left")
    return joined.agg(F.sum("n").cast("bigint").alias("total_failures"))


def top_failing_equipment_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, k: int = 1) -> DataFrame:
    """The ``k`` equipment with most matched failures in the month."""
    code_counts = failures_by_equipment_code_month(spark, data_dir, year, month)
    top = top_k_equipment(code_counts, k)
    return top.select("equipment_id", "code", "failures", F.col("position").cast("int"))


def max_failed_code_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """One row: the greatest code (binary text order) among equipment with matched failures."""
    code_counts = failures_by_equipment_code_month(spark, data_dir, year, month)
    return code_counts.agg(F.max("code").alias("fault_equipment"))


def group_averages(
    failures: DataFrame, mapping_inner: DataFrame, year: int, month: int, order_by: str = "total_failures"
) -> DataFrame:
    """Group averages of a month from cleaned (or stored) failures and a matched mapping.

    On a stored table partitioned by ``year_month`` the month filter prunes
    to one partition.
    """
    code_counts = equipment_code_counts(sensor_counts(filter_month(failures, year, month)), mapping_inner)
    groups = order_groups(group_totals(code_counts), order_by)
    return groups.select(*GROUP_AVERAGE_COLUMNS[:-1], F.col("position").cast("int"))


def avg_failures_by_group_month(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    order_by: str = "total_failures",
) -> DataFrame:
    """Per group: failing equipment, total failures and their average, numbered by ``order_by``."""
    inp = Inputs(spark, data_dir)
    return group_averages(inp.month_failures(year, month), inp.mapping_inner, year, month, order_by)


def groups_by_failing_equipment_count(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """The group averages numbered by how many of each group's equipment failed."""
    return avg_failures_by_group_month(spark, data_dir, year, month, order_by="equipment_count")


def monthly_totals_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month with lines: all failures and matched failures."""
    inp = Inputs(spark, data_dir)
    counts = sensor_counts(inp.failures_where(F.col("year_month").isNotNull()), "year_month")
    joined = counts.join(inp.mapping_left, "sensor_id", "left")
    return joined.groupBy("year_month").agg(
        F.sum("n").cast("bigint").alias("total_failures"),
        F.coalesce(F.sum(F.when(F.col("equipment_id").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_failures"),
    )


def month_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's total and matched failures as they read after every later month of deliveries.

    One pass counts lines per sensor, failure month and delivery month; running
    totals over the delivery months then give every restatement.
    """
    inp = Inputs(spark, data_dir)
    lines = inp.failures_with("received_at", where=F.col("year_month").isNotNull())
    counts = sensor_counts(lines.withColumn("received_month", year_month(received_day())), "year_month", "received_month")
    joined = counts.join(inp.mapping_left, "sensor_id", "left")
    matched = F.sum(F.when(F.col("equipment_id").isNotNull(), F.col("n")))
    monthly = joined.groupBy("year_month", "received_month").agg(F.sum("n").alias("total"), F.coalesce(matched, F.lit(0)).alias("matched"))
    month = Window.partitionBy("year_month").orderBy("received_month")
    so_far = monthly.select(
        "year_month",
        "received_month",
        F.sum("total").over(month).alias("total_failures"),
        F.sum("matched").over(month).alias("matched_failures"),
        F.sum("total").over(Window.partitionBy("year_month")).alias("final"),
    )
    return so_far.withColumn("complete_pct", 100 * F.col("total_failures") / F.col("final")).drop("final")


def top_equipment_each_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every month with matched failures, its ``k`` top equipment."""
    inp = Inputs(spark, data_dir)
    counts = sensor_counts(inp.failures_where(F.col("year_month").isNotNull()), "year_month")
    code_counts = equipment_code_counts(counts, inp.mapping_inner, "year_month")
    top = top_k_equipment(code_counts, k, "year_month")
    return top.select("year_month", F.col("position").cast("int"), "equipment_id", "code", "failures")


def group_averages_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month with matched failures, the group averages in default order."""
    inp = Inputs(spark, data_dir)
    counts = sensor_counts(inp.failures_where(F.col("year_month").isNotNull()), "year_month")
    code_counts = equipment_code_counts(counts, inp.mapping_inner, "year_month")
    groups = order_groups(group_totals(code_counts, "year_month"), "total_failures", "year_month")
    return groups.select("year_month", *GROUP_AVERAGE_COLUMNS[:-1], F.col("position").cast("int"))


# Reference SQL (DuckDB) for the default month, January 2020.

ENRICHED_FAILURES_SQL = with_cleaned("""
SELECT log_file, line_no, log_ts, sensor_id, equipment_id, code, group_name
FROM enriched_all WHERE year_month = 202001
""")

MATCHED_FAILURES_SQL = with_cleaned("""
SELECT log_file, line_no, log_ts, sensor_id, equipment_id, code, group_name
FROM matched_all WHERE year_month = 202001
""")

FAILURES_BY_EQUIPMENT_MONTH_SQL = with_cleaned("""
SELECT equipment_id, CAST(count(*) AS BIGINT) AS failures
FROM enriched_all WHERE year_month = 202001
GROUP BY equipment_id
""")

FAILURES_BY_EQUIPMENT_CODE_MONTH_SQL = with_cleaned("""
SELECT equipment_id, code, group_name, CAST(count(*) AS BIGINT) AS failures
FROM matched_all WHERE year_month = 202001
GROUP BY equipment_id, code, group_name
""")

TOTAL_FAILURES_MONTH_SQL = with_cleaned("""
SELECT CAST(sum(n) AS BIGINT) AS total_failures
FROM (SELECT equipment_id, count(*) AS n FROM enriched_all WHERE year_month = 202001 GROUP BY equipment_id)
""")

TOP_FAILING_EQUIPMENT_MONTH_SQL = with_cleaned("""
SELECT equipment_id, code, failures, CAST(position AS INTEGER) AS position
FROM (
    SELECT equipment_id, code, failures,
           row_number() OVER (ORDER BY failures DESC, code ASC NULLS LAST, equipment_id ASC, group_name ASC NULLS LAST) AS position
    FROM (SELECT equipment_id, code, group_name, count(*) AS failures
          FROM matched_all WHERE year_month = 202001 GROUP BY equipment_id, code, group_name)
)
WHERE position <= 1
""")

MAX_FAILED_CODE_MONTH_SQL = with_cleaned("""
SELECT max(code) AS fault_equipment
FROM (SELECT equipment_id, code, group_name FROM matched_all WHERE year_month = 202001
      GROUP BY equipment_id, code, group_name)
""")

_GROUP_TOTALS_202001 = """
group_totals AS (
    SELECT group_name, CAST(count(*) AS BIGINT) AS equipment_count, CAST(sum(failures) AS BIGINT) AS total_failures,
           CAST((200 * sum(failures) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS avg_failures
    FROM (SELECT equipment_id, code, group_name, count(*) AS failures
          FROM matched_all WHERE year_month = 202001 GROUP BY equipment_id, code, group_name)
    GROUP BY group_name
)"""

AVG_FAILURES_BY_GROUP_MONTH_SQL = with_cleaned(f"""
, {_GROUP_TOTALS_202001.strip()}
SELECT group_name, equipment_count, total_failures, avg_failures,
       CAST(row_number() OVER (ORDER BY total_failures, group_name ASC NULLS LAST) AS INTEGER) AS position
FROM group_totals
""")

GROUPS_BY_FAILING_EQUIPMENT_COUNT_SQL = with_cleaned(f"""
, {_GROUP_TOTALS_202001.strip()}
SELECT group_name, equipment_count, total_failures, avg_failures,
       CAST(row_number() OVER (ORDER BY equipment_count, group_name ASC NULLS LAST) AS INTEGER) AS position
FROM group_totals
""")

MONTHLY_TOTALS_ALL_MONTHS_SQL = with_cleaned("""
SELECT year_month, CAST(count(*) AS BIGINT) AS total_failures,
       CAST(count(equipment_id) AS BIGINT) AS matched_failures
FROM enriched_all
GROUP BY year_month
""")

TOP_EQUIPMENT_EACH_MONTH_SQL = with_cleaned("""
SELECT year_month, CAST(position AS INTEGER) AS position, equipment_id, code, failures
FROM (
    SELECT year_month, equipment_id, code, failures,
           row_number() OVER (PARTITION BY year_month
                              ORDER BY failures DESC, code ASC NULLS LAST, equipment_id ASC, group_name ASC NULLS LAST) AS position
    FROM (SELECT year_month, equipment_id, code, group_name, count(*) AS failures
          FROM matched_all GROUP BY year_month, equipment_id, code, group_name)
)
WHERE position <= 3
""")

GROUP_AVERAGES_ALL_MONTHS_SQL = with_cleaned("""
, month_groups AS (
    SELECT year_month, group_name, CAST(count(*) AS BIGINT) AS equipment_count, CAST(sum(failures) AS BIGINT) AS total_failures,
           CAST((200 * sum(failures) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS avg_failures
    FROM (SELECT year_month, equipment_id, code, group_name, count(*) AS failures
          FROM matched_all GROUP BY year_month, equipment_id, code, group_name)
    GROUP BY year_month, group_name
)
SELECT year_month, group_name, equipment_count, total_failures, avg_failures,
       CAST(row_number() OVER (PARTITION BY year_month ORDER BY total_failures, group_name ASC NULLS LAST) AS INTEGER) AS position
FROM month_groups
""")

MONTH_REPORT_RESTATEMENTS_SQL = with_cleaned("""
, received AS (
    SELECT c.year_month, m.equipment_id, c.received_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS received
    FROM clean c LEFT JOIN mapping_left m ON m.sensor_id = c.sensor_id
    WHERE c.log_ts IS NOT NULL
),
monthly AS (
    SELECT year_month, CAST(year(received) * 100 + month(received) AS INTEGER) AS received_month,
           count(*) AS total, count(equipment_id) AS matched
    FROM received GROUP BY ALL
)
SELECT a.year_month, a.received_month, CAST(sum(b.total) AS BIGINT) AS total_failures, CAST(sum(b.matched) AS BIGINT) AS matched_failures,
       CAST(100 * sum(b.total) / (SELECT sum(c.total) FROM monthly c WHERE c.year_month = a.year_month) AS DOUBLE) AS complete_pct
FROM monthly a JOIN monthly b ON b.year_month = a.year_month AND b.received_month <= a.received_month
GROUP BY a.year_month, a.received_month
""")

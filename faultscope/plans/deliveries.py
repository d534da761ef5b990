"""What the log deliveries look like: files that never came and line layouts that appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions import split_fields
from faultscope.operators.quality import missing_days
from faultscope.plans.common_sql import with_cleaned
from faultscope.sources.log import RAW_FIELDS, distinct_lines, nonblank_lines
from faultscope.sources.tables import read_failure_log

# A collector's folder, then the delivery day in the file's name.
FILE_NAME = r"(?s)\A(?:(.*)/)?failures-([0-9]{4})([0-9]{2})([0-9]{2})\.log\z"


def missing_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a collector's first and last file for which it delivered none, as unbroken runs.

    Files with another name than ``<collector>/failures-YYYYMMDD.log`` are ignored.
    """
    files = read_failure_log(spark, data_dir).select("log_file").distinct().where(F.col("log_file").rlike(FILE_NAME))
    day = F.regexp_replace("log_file", FILE_NAME, "$2-$3-$4").try_cast("date")
    dated = files.select(F.regexp_extract("log_file", FILE_NAME, 1).alias("collector"), day.alias("day"))
    return missing_days(dated.where("day is not null"), "collector", "day")


def log_line_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line layout (the first fields, with each number written as 0), how common it is and when it was delivered.

    Lines are counted per layout and file first, so the usual layout, which
    most of the log has, is a row per file when layouts are brought together.
    """
    fields = len(RAW_FIELDS)
    layout = F.regexp_replace(F.substring_index("line", "\t", fields), "[0-9]+", "0")
    lines = nonblank_lines(read_failure_log(spark, data_dir)).select(
        "log_file", "line_no", "received_at", layout.alias("layout"), (F.size(split_fields("line")) > fields).alias("longer")
    )
    per_file = distinct_lines(lines, "layout", "longer", "received_at").groupBy("layout", "log_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("longer").alias("longer_lines"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    )
    return per_file.groupBy("layout").agg(
        F.sum("lines").alias("lines"), F.sum("longer_lines").alias("longer_lines"), F.count(F.lit(1)).alias("files"),
        F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"),
    )


# Reference SQL (DuckDB).

MISSING_LOG_FILES_SQL = r"""
WITH names AS (
    SELECT DISTINCT CASE WHEN contains(log_file, '/') THEN regexp_replace(log_file, '/[^/]*$', '') ELSE '' END AS collector,
           regexp_extract(log_file, '[^/]*$') AS name
    FROM failure_log
),
days AS (
    SELECT collector, CAST(try_strptime(substr(name, 10, 8), '%Y%m%d') AS DATE) AS day FROM names
    WHERE regexp_full_match(name, 'failures-[0-9]{8}\.log')
),
bounds AS (SELECT collector, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY collector),
missing AS (
    SELECT collector, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
    EXCEPT SELECT collector, day FROM days
),
runs AS (SELECT collector, day, day - CAST(row_number() OVER (PARTITION BY collector ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT collector, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM runs GROUP BY collector, run
"""

LOG_LINE_LAYOUTS_SQL = with_cleaned(r"""
SELECT regexp_replace(array_to_string(string_split(line, chr(9))[1:6], chr(9)), '[0-9]+', '0', 'g') AS layout,
       count(*) AS lines, count(*) FILTER (field_count > 6) AS longer_lines, count(DISTINCT log_file) AS files,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM clean GROUP BY 1
""")

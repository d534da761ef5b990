"""Small stored summaries per month, so that questions about any span of months need no log.

A month's summary holds exact counts and two mergeable sketches: one of the
distinct sensors, one of the temperatures' distribution. Sketches of several
months merge into the sketch of their span. A delivery of new log files is
summarised by itself and merged into the stored months; earlier lines are not
read again.

The stored summaries are versions of one small table. A list of the files that
have been taken in names the version that holds them and is written last, so a
run that stops before it is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators.cleaning import clean_failure_log
from faultscope.session import shared_dir
from faultscope.sinks.storage import read_table, table_exists, write_table

SUMMARY_TABLE = "reading_summaries"
SUMMARISED_FILES = "summarised_files"
# 2^14 registers estimate distinct counts within about 0.8% (one standard deviation).
DISTINCT_LOG2_REGISTERS = 14
# Ranks are off by less than about 0.3% at this size.
QUANTILE_SIZE = 1200
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarise(failures: DataFrame) -> DataFrame:
    """One summary per ``year_month`` of cleaned failures; lines without a time are left out."""
    return failures.where("year_month is not null").groupBy("year_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("temperature").alias("readings"),
        F.hll_sketch_agg("sensor_id", F.lit(DISTINCT_LOG2_REGISTERS)).alias("sensors"),
        F.kll_sketch_agg_double("temperature", F.lit(QUANTILE_SIZE)).alias("temperatures"),
    )


def merge(summaries: DataFrame) -> DataFrame:
    """Summaries with the same ``year_month`` merged into one."""
    return summaries.groupBy("year_month").agg(
        F.sum("lines").alias("lines"),
        F.sum("readings").alias("readings"),
        F.hll_union_agg("sensors").alias("sensors"),
        F.kll_merge_agg_double("temperatures", F.lit(QUANTILE_SIZE)).alias("temperatures"),
    )


def _newest(spark: SparkSession, location: str) -> int:
    if not table_exists(spark, location, SUMMARISED_FILES):
        return 0
    return read_table(spark, location, SUMMARISED_FILES).agg(F.max("version")).first()[0]


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, f"{SUMMARY_TABLE}/version={_newest(spark, location)}")


def add_delivery(log: DataFrame, location: str) -> int:
    """Merge the log files that are new to the stored summaries into them; returns how many there were.

    ``log`` may hold all files or only new ones. A file must be complete: lines
    added to it later are not seen.
    """
    spark = log.sparkSession
    shared_dir(spark)
    version = _newest(spark, location)
    files = log.select("log_file").distinct()
    if version:
        files = files.join(read_table(spark, location, SUMMARISED_FILES).select("log_file"), "log_file", "left_anti")
    files = files.checkpoint()
    count = files.count()
    if count:
        new = summarise(clean_failure_log(log.join(files, "log_file", "left_semi")))
        merged = merge(new.unionByName(read_summaries(spark, location))) if version else new
        write_table(merged.coalesce(1), location, f"{SUMMARY_TABLE}/version={version + 1}", "overwrite", partition_by=[])
        write_table(files.withColumn("version", F.lit(version + 1)), location, SUMMARISED_FILES, "append", partition_by=[])
    return count


def span_answers(summaries: DataFrame, months: int) -> DataFrame:
    """For every stored month, the span of ``months`` calendar months that ends with it.

    ``lines`` and ``readings`` are exact, ``sensors`` and the quantiles estimated.
    """
    number = F.floor(F.col("year_month") / 100) * 12 + F.col("year_month") % 100 - 1
    ending = F.explode(F.sequence(number, number + months - 1))
    spread = summaries.withColumn("ending", ending)
    spread = spread.withColumn("span", (F.floor(F.col("ending") / 12) * 100 + F.col("ending") % 12 + 1).cast("int"))
    spans = merge(spread.join(summaries.select(F.col("year_month").alias("span")), "span").drop("year_month").withColumnRenamed("span", "year_month"))
    return spans.select(
        "year_month",
        "lines",
        "readings",
        F.hll_sketch_estimate("sensors").alias("sensors"),
        *[F.when(F.col("readings") > 0, F.kll_sketch_get_quantile_double("temperatures", F.lit(q))).alias(name) for name, q in QUANTILES.items()],
    )

"""Turning raw log lines into typed failure rows.

Each distinct (log_file, line_no) of a non-blank line becomes one failure row:
the time, the sensor id, the two readings and ``year_month``. Level and label
are dropped: every line is one failure whatever its level, and the same text on
two lines counts twice. Parsing happens before deduplication so the shuffle
that removes re-loaded copies carries a few typed columns, not the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions import first_decimal, first_integer, parse_log_timestamp, year_month
from faultscope.sources.log import LINE_KEY, distinct_lines, nonblank_lines, with_fields

CLEAN_COLUMNS = ["log_ts", "sensor_id", "temperature", "vibration", "year_month"]
MONTH_SLICES = 16


def parse_lines(log: DataFrame) -> DataFrame:
    """Every non-blank line with its raw fields and typed values (no dedup)."""
    fields = with_fields(nonblank_lines(log))
    return fields.select(
        "*",
        parse_log_timestamp("log_date").alias("log_ts"),
        first_integer("sensor").alias("sensor_id"),
        first_decimal("temperature").alias("temperature_value"),
        first_decimal("vibration").alias("vibration_value"),
    ).select(
        *[c for c in fields.columns if c not in ("temperature", "vibration")],
        F.col("temperature").alias("temperature_text"),
        F.col("vibration").alias("vibration_text"),
        "log_ts",
        "sensor_id",
        F.col("temperature_value").alias("temperature"),
        F.col("vibration_value").alias("vibration"),
        year_month("log_ts").alias("year_month"),
    )


def clean_failure_log(log: DataFrame, keep: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Typed failure rows, one per distinct non-blank (log_file, line_no).

    ``keep`` names extra columns of the parsed line to carry along, such as
    ``received_at``, ``raw_line`` or ``level``. ``where`` filters parsed lines
    before de-duplication: copies of a line are identical, so the result is
    the same as filtering afterwards, but only matching lines are shuffled.
    """
    parsed = parse_lines(log)
    if where is not None:
        parsed = parsed.where(where)
    return distinct_lines(parsed, *CLEAN_COLUMNS, *keep)


def failure_rows(log: DataFrame) -> DataFrame:
    """The cleaned failures without their line address, as stored.

    One shuffle both removes copies and gathers each month in at most
    ``MONTH_SLICES`` tasks, so a write partitioned by month needs no other.
    """
    part = F.pmod(F.xxhash64(*LINE_KEY), F.lit(MONTH_SLICES)).cast("int")
    lines = parse_lines(log).select(*LINE_KEY, *CLEAN_COLUMNS, part.alias("slice"))
    # Copies are identical, so they share month and slice.
    return lines.repartition("year_month", "slice").dropDuplicates(["year_month", "slice", *LINE_KEY]).select(*CLEAN_COLUMNS)


__all__ = ["CLEAN_COLUMNS", "LINE_KEY", "clean_failure_log", "failure_rows", "parse_lines"]

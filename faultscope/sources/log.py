"""Reading the failure log: raw text files and the positional field scan.

A delivered log file is tab-separated text with no header. Each line holds a
time, a level, a sensor, a label, a temperature and a vibration field, in that
order. Lines are addressed by (log_file, line_no); a row repeating that pair is
the same line loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.functions import field, is_blank, scrub_characters, split_fields, strip_final_cr

LINE_KEY = ["log_file", "line_no"]
RAW_FIELDS = ["log_date", "level", "sensor", "label", "temperature", "vibration"]
PARTS_PER_SPLIT = 16


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered log text files into one row per line.

    Each file is read whole (log files are per collector and day, so a file is
    bounded) and split at line feeds; ``line_no`` is the 1-based position in
    the file. A final line feed ends the last line rather than starting an
    empty one. ``received_at`` is the file's modification time.
    """
    files = (
        spark.read.text(path, wholetext=True)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    parts = F.split(F.col("value"), "\n", -1)
    lines = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(
        "log_file",
        "received_at",
        F.posexplode(lines).alias("pos", "raw_line"),
    ).select("log_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "raw_line", "received_at")


def read_log_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated log files by field position into six text columns.

    Quotes have no meaning (a quote cannot swallow a tab), short lines are
    padded with nulls, fields after the sixth are dropped and blank lines are
    skipped. This view has no line addresses; ``read_log_files`` keeps them.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])
    return spark.read.csv(path, sep="\t", header=False, quote="", escape="", schema=schema, mode="PERMISSIVE")


def parts_for(table: DataFrame) -> int:
    """A number of shuffle partitions that grows with ``table``, which should be a plain read.

    Adaptive execution merges shuffle partitions down to the number of cores, so
    the memory of a task would grow with the log. It keeps a number that is given
    to ``repartition``.
    """
    return PARTS_PER_SPLIT * max(1, table.rdd.getNumPartitions())


def distinct_lines(log: DataFrame, *columns: str, parts: int | None = None) -> DataFrame:
    """One row per (log_file, line_no), keeping the named columns.

    Copies of a line are identical, so any copy may stand for the line. Project
    before calling: the deduplicating shuffle then carries only what follows.
    ``parts`` fixes the number of tasks that share the work (see ``parts_for``).
    """
    lines = log.select(*LINE_KEY, *columns)
    return (lines.repartition(parts, *LINE_KEY) if parts else lines).dropDuplicates(LINE_KEY)


def nonblank_lines(log: DataFrame) -> DataFrame:
    """Lines with the final carriage return removed, blank ones skipped.

    Adds ``line`` (the text without a final ``\\r``) and keeps every input
    column. Does not deduplicate.
    """
    return log.withColumn("line", strip_final_cr("raw_line")).where(~is_blank("line"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the six positional text fields of ``line`` and its field count.

    Short lines give null for the missing fields.
    """
    parts = split_fields("line")
    return lines.select(
        "*",
        *[field(parts, i + 1).alias(name) for i, name in enumerate(RAW_FIELDS)],
        F.size(parts).alias("field_count"),
    )


def scan_log_fields(log: DataFrame) -> DataFrame:
    """The six raw text fields of every distinct non-blank line.

    Fields are taken by position, unchanged; fields after the sixth are dropped.
    """
    lines = with_fields(nonblank_lines(log))
    return distinct_lines(lines, *RAW_FIELDS)


def scrub_log_characters(log: DataFrame) -> DataFrame:
    """The literal scrub: keep only digits, ``+`` and ``-`` in every raw field.

    Decimal points and separators are lost on purpose (``310.25`` becomes
    ``31025``); a field with none of those characters becomes empty text.
    """
    fields = scan_log_fields(log)
    return fields.select(*LINE_KEY, *[scrub_characters(c).alias(c) for c in RAW_FIELDS])

"""Generic data-quality operators: repeated keys, runs of equal values, reasons.

These look for rows the reports would count more than once or could not use,
without moving more data than needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def redelivered_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per repeated key: ``copies`` and whether every copy is equal in all columns.

    One aggregate: copies are equal when the smallest equals the largest, nulls
    counting as values. Texts are compared by their SHA-256 digest, so the
    shuffle does not carry them.
    """
    others = [F.sha2(name, 256).alias(name) if kind == "string" else F.col(name) for name, kind in df.dtypes if name not in keys]
    rows = df.select(*keys, F.struct(*others).alias("rest"))
    grouped = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("rest").alias("low"), F.max("rest").alias("high"))
    return grouped.where(F.col("copies") > 1).select(*keys, "copies", F.col("low").eqNullSafe(F.col("high")).alias("identical"))


def consecutive_runs(df: DataFrame, partition: str, position: str, value: str, min_length: int = 2) -> DataFrame:
    """Maximal runs of consecutive positions holding an equal value.

    A run starts where the position does not follow the previous one by 1 or
    the value differs (exact, null-safe). Returns partition, first position,
    run length (``copies``) and the value, for runs of ``min_length`` or more.
    The window is per partition (one log file), which bounds each task.
    """
    w = Window.partitionBy(partition).orderBy(position)
    prev_pos = F.lag(position).over(w)
    prev_val = F.lag(value).over(w)
    starts = (prev_pos.isNull()) | (F.col(position) != prev_pos + 1) | ~F.col(value).eqNullSafe(prev_val)
    marked = df.select(partition, position, value, F.when(starts, 1).otherwise(0).alias("start"))
    runs = marked.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy(partition, "run").agg(
        F.min(position).alias("first_position"),
        F.count(F.lit(1)).alias("copies"),
        F.first(value).alias(value),
    )
    return grouped.where(F.col("copies") >= min_length).drop("run")


def reasons(*checks: tuple[str, Column]) -> Column:
    """An array of the names whose condition holds, in the given order."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def split_agreeing(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of keys whose rows all agree, each once, and all rows of the other keys.

    Null agrees with null, and text compares exactly.
    """
    distinct = rows.distinct()
    agreeing = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where("versions = 1").select(F.col(key).alias("agreed"))
    same = F.col(key).eqNullSafe(F.col("agreed"))
    return distinct.join(agreeing, same, "left_semi"), rows.join(agreeing, same, "left_anti")


def missing_days(days: DataFrame, key: str, day: str) -> DataFrame:
    """Unbroken runs of days without a row between a key's first and last: first_missing, last_missing, missing_days.

    ``days`` is reduced to one row per key and calendar day, which bounds what one task orders.
    """
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    gaps = days.select(key, day).distinct().withColumn("following", following).where(F.date_diff("following", day) > 1)
    return gaps.select(
        key,
        F.date_add(day, 1).alias("first_missing"),
        F.date_sub("following", 1).alias("last_missing"),
        (F.date_diff("following", day) - 1).cast("bigint").alias("missing_days"),
    )

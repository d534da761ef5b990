"""How long things last: survival shares from spells that ended and spells still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spells_between(days: DataFrame, keys: list[str], day: str, last_day: Column) -> DataFrame:
    """A spell for every distinct ``day`` of the keys: ``days`` it lasted, ``failed`` if the keys' next day ended it.

    The spell after the last day stays open until ``last_day``. A key has at most
    one row per calendar day, which bounds what one task orders.
    """
    distinct = days.select(*keys, day).distinct()
    following = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    return distinct.select(
        *keys,
        F.date_diff(F.coalesce(following, last_day), F.col(day)).alias("days"),
        following.isNotNull().alias("failed"),
    )


def survival_shares(spells: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and spell length with failures: ``at_risk``, ``failed`` and the share that ``survival`` leaves.

    This is the product-limit estimate: open spells count as at risk up to their
    length and never as failed. Spells are counted per length first, so a group
    is one row per length from then on.
    """
    counts = spells.groupBy(group, "days").agg(
        F.count(F.lit(1)).alias("spells"), F.count_if("failed").alias("failed")
    )
    by_length = Window.partitionBy(group).orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("spells").over(by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    left = F.product(1 - F.col("failed") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(group, "days", "at_risk", "failed", left.alias("survival")).where("failed > 0")

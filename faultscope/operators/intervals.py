"""Joining intervals that overlap in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_DAYS = 1
MICROS_PER_DAY = 86_400_000_000


def overlapping_pairs(intervals: DataFrame, group: str, owner: str, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Every two intervals of one ``group`` and different owners that overlap, touching ends included.

    ``intervals`` has ``group``, ``owner``, and ``first_us`` and ``last_us`` in
    microseconds. Of two overlapping intervals, the later one starts inside the
    earlier one. So each is looked up once, by its start, among those that cover
    the same time bucket, and a pair is found exactly once however many buckets
    both cover. A group that is busy all year is spread over its buckets.
    ``bucket_days`` doesn't change the result.

    Returns ``group`` and, as ``_a`` and ``_b``, owner, first_us and last_us of
    the two, with the smaller owner first.
    """
    size = F.lit(bucket_days * MICROS_PER_DAY)

    def bucket(us: str) -> Column:
        return F.floor(F.col(us) / size)

    fields = [owner, "first_us", "last_us"]
    starts = intervals.select(group, F.struct(*fields).alias("late"), bucket("first_us").alias("bucket"))
    covered = F.explode(F.sequence(bucket("first_us"), bucket("last_us")))
    running = intervals.select(group, F.struct(*fields).alias("early"), covered.alias("bucket"))
    # Of two that start together, the smaller owner counts as the earlier one.
    earlier = (F.col("early.first_us") < F.col("late.first_us")) | (
        (F.col("early.first_us") == F.col("late.first_us")) & (F.col(f"early.{owner}") < F.col(f"late.{owner}"))
    )
    overlap = earlier & (F.col("late.first_us") <= F.col("early.last_us")) & (F.col(f"early.{owner}") != F.col(f"late.{owner}"))
    pairs = starts.join(running, [group, "bucket"]).where(overlap)
    in_order = F.col(f"early.{owner}") < F.col(f"late.{owner}")
    a, b = F.when(in_order, F.col("early")).otherwise(F.col("late")), F.when(in_order, F.col("late")).otherwise(F.col("early"))
    return pairs.select(group, a.alias("a"), b.alias("b")).select(
        group, *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("a", "b") for c in fields]
    )

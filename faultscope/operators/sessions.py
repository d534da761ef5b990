"""Gap-based episodes: consecutive events of a key separated by at most a gap.

A per-key window over all of a key's events would put a hot key (one sensor
writing a tenth of the log) into a single task. Instead events are cut into
time buckets; ordering happens per (key, bucket), and buckets are stitched
together through a small per-bucket summary:

* within a bucket, an event starts an episode when it comes more than ``gap``
  after the previous event of that bucket;
* the first event of a bucket starts one when it comes more than ``gap`` after
  the last event of the key's previous non-empty bucket (or there is none);
* an event's episode is identified by the latest start at or before it, which
  is either inside its bucket or inherited from the nearest earlier bucket
  holding a start.

The summary has one row per (key, non-empty bucket); the per-key window over it
is bounded by the number of buckets, not the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions import epoch_micros_ntz, timestamp_from_micros

MICROS = 1_000_000


def gap_episodes(df: DataFrame, key: str, ts: str, gap_seconds: int = 600, bucket_seconds: int = 3600) -> DataFrame:
    """Episodes per ``key``: start_ts, end_ts and the number of events (repeats counted).

    Events at equal times share an episode; a gap of exactly ``gap_seconds``
    stays inside it. ``bucket_seconds`` bounds the work of one ordering task
    and does not change the result.
    """
    gap = F.lit(gap_seconds * MICROS)
    # Both branches below carry the same two columns, so they share the shuffles of ``df``.
    events = df.select(key, epoch_micros_ntz(ts).alias("us")).withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_seconds * MICROS)))
    in_bucket = Window.partitionBy(key, "bucket").orderBy("us")
    events = events.withColumn("prev_us", F.lag("us").over(in_bucket))
    events = events.withColumn("inner_start", F.col("prev_us").isNotNull() & ((F.col("us") - F.col("prev_us")) > gap))

    buckets = events.groupBy(key, "bucket").agg(
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.max(F.when(F.col("inner_start"), F.col("us"))).alias("last_inner_start"),
    )
    by_bucket = Window.partitionBy(key).orderBy("bucket")
    prev_last = F.lag("last_us").over(by_bucket)
    buckets = buckets.withColumn("first_is_start", prev_last.isNull() | ((F.col("first_us") - prev_last) > gap))
    buckets = buckets.withColumn(
        "bucket_last_start", F.coalesce("last_inner_start", F.when(F.col("first_is_start"), F.col("first_us")))
    )
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("inherited_start", F.last("bucket_last_start", ignorenulls=True).over(earlier))

    marked = events.join(buckets.select(key, "bucket", "first_is_start", "inherited_start"), [key, "bucket"])
    starts = F.col("inner_start") | (F.col("prev_us").isNull() & F.col("first_is_start"))
    # A range frame treats events at equal times as peers, so a start is seen
    # by every event sharing its time, whatever order the tie is sorted in.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local_start = F.max(F.when(starts, F.col("us"))).over(running)
    marked = marked.withColumn("episode", F.coalesce(local_start, F.col("inherited_start")))
    return marked.groupBy(key, "episode").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).cast("bigint").alias("lines")
    ).select(key, timestamp_from_micros("first_us").alias("start_ts"), timestamp_from_micros("last_us").alias("end_ts"), "lines")

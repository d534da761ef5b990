"""Filling missing values from the same key's values before and after in time.

Rows are dealt by (key, time bucket) once. There, values are averaged per time and
these points are ordered. A bucket starts and ends with the nearest points of the
buckets around it, so a key that writes much of the log is spread over many tasks.
Only points that have something to fill leave their bucket's task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 7 * 86400


def _finite(value: str) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), F.col(value))


def neighbours(points: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Every ``wanted`` point with, for each value, the nearest non-null one before (``<value>_before``) and after it.

    ``points`` has each (``key``, ``us``) once, with its time ``bucket``, and
    should be partitioned by ``key`` and ``bucket``. The neighbours are structs of
    us and value, null where there are none.
    """

    def point(v: str) -> Column:
        return F.when(F.col(v).isNotNull(), F.struct("us", F.col(v).alias("value")))

    ends = points.groupBy(key, "bucket").agg(
        *[F.min_by(point(v), F.when(F.col(v).isNotNull(), F.col("us"))).alias(f"{v}_first") for v in values],
        *[F.max_by(point(v), F.when(F.col(v).isNotNull(), F.col("us"))).alias(f"{v}_last") for v in values],
        F.max("wanted").alias("wanted"),
    )
    buckets = Window.partitionBy(key).orderBy("bucket")
    around = ends.select(
        F.col(key),
        F.col("bucket"),
        F.col("wanted").alias("any_wanted"),
        *[F.last(f"{v}_last", ignorenulls=True).over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{v}_left") for v in values],
        *[F.first(f"{v}_first", ignorenulls=True).over(buckets.rowsBetween(1, Window.unboundedFollowing)).alias(f"{v}_right") for v in values],
    ).where("any_wanted")
    inside = Window.partitionBy(key, "bucket")
    # Running backwards keeps both sides a running value instead of a frame that is scanned again for every row.
    forwards = inside.orderBy("us").rowsBetween(Window.unboundedPreceding, -1)
    backwards = inside.orderBy(F.desc("us")).rowsBetween(Window.unboundedPreceding, -1)
    near = points.select(
        "*",
        *[F.last(point(v), ignorenulls=True).over(forwards).alias(f"{v}_near_before") for v in values],
        *[F.last(point(v), ignorenulls=True).over(backwards).alias(f"{v}_near_after") for v in values],
    ).where("wanted")
    return near.join(around, [key, "bucket"]).select(
        *[c for c in points.columns if c not in ("bucket", "wanted")],
        *[F.coalesce(f"{v}_near_before", f"{v}_left").alias(f"{v}_before") for v in values],
        *[F.coalesce(f"{v}_near_after", f"{v}_right").alias(f"{v}_after") for v in values],
    )


def _on_line(v: str) -> Column:
    """The value at ``us`` on the straight line between the neighbours of ``v``."""
    before, after = F.col(f"{v}_before"), F.col(f"{v}_after")
    share = (F.col("us") - before["us"]) / (after["us"] - before["us"])
    straight = before["value"] * (1 - share) + after["value"] * share
    # Rounding never carries it past a neighbour.
    return F.greatest(F.least(before["value"], after["value"]), F.least(straight, F.greatest(before["value"], after["value"])))


def fill_missing(rows: DataFrame, key: str, values: list[str], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``rows`` with missing ``values`` filled, and ``<value>_filled`` telling where.

    A null becomes the mean of the key's values at the same ``us``; failing that,
    it lies on the straight line between the nearest earlier and later times with
    values. Without values on both sides, or without key or time, it stays null.
    Only finite values are used, and filled ones never serve to fill others.
    """
    usable = rows.where(F.col(key).isNotNull() & F.col("us").isNotNull())
    missing = F.lit(False)
    for v in values:
        missing = missing | F.col(v).isNull()
    bucket = F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000))
    dealt = usable.select(key, "us", *values, bucket.alias("bucket")).repartition(key, "bucket")
    points = dealt.groupBy(key, "bucket", "us").agg(*[F.avg(_finite(v)).alias(v) for v in values], F.max(missing).alias("wanted"))
    fills = neighbours(points, key, values).select(
        F.col(key).alias("fill_key"), F.col("us").alias("fill_us"),
        *[F.coalesce(F.col(v), F.when(F.col(f"{v}_before").isNotNull() & F.col(f"{v}_after").isNotNull(), _on_line(v))).alias(f"{v}_fill") for v in values],
    )
    # Complete rows need no lookup and aren't shuffled again.
    gaps = rows.where(missing)
    filled = gaps.join(fills, (F.col(key) == F.col("fill_key")) & (F.col("us") == F.col("fill_us")), "left")
    others = [c for c in rows.columns if c not in values]
    result = filled.select(
        *others,
        *[F.coalesce(v, f"{v}_fill").alias(v) for v in values],
        *[(F.col(v).isNull() & F.col(f"{v}_fill").isNotNull()).alias(f"{v}_filled") for v in values],
    )
    complete = rows.where(~missing).select(*others, *values, *[F.lit(False).alias(f"{v}_filled") for v in values])
    return complete.unionByName(result)


def filling_error(rows: DataFrame, key: str, values: list[str], row_key: list[str], one_in: int = 10) -> DataFrame:
    """How far filled values lie from the truth, on known values hidden for the purpose.

    One in ``one_in`` rows, chosen by a hash of ``row_key``, loses its values and
    has them filled from the rest. One row per value: ``hidden``, ``filled``, the
    root mean squared error of filling, and that of taking the key's mean instead.
    """
    hidden = F.pmod(F.xxhash64(*row_key), F.lit(one_in)) == 0
    known = [F.struct(_finite(v).alias("v")).alias(f"{v}_known") for v in values]
    tested = rows.select(*row_key, key, "us", hidden.alias("hidden"), *known)
    masked = tested.select("*", *[F.when(~F.col("hidden"), F.col(f"{v}_known.v")).alias(v) for v in values])
    filled = fill_missing(masked, key, values).where("hidden")
    means = masked.groupBy(key).agg(*[F.avg(v).alias(f"{v}_mean") for v in values])
    compared = filled.join(means, key)
    each = F.explode(F.array(*[
        F.struct(F.lit(v).alias("column_name"), F.col(f"{v}_known.v").alias("truth"), F.col(v).alias("value"), F.col(f"{v}_mean").alias("mean")) for v in values
    ]))
    both = compared.select(each.alias("r")).select("r.*").where("truth is not null")
    done = F.col("value").isNotNull()
    return both.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("hidden"),
        F.count("value").alias("filled"),
        F.sqrt(F.avg((F.col("value") - F.col("truth")) ** 2)).alias("filling_rmse"),
        F.sqrt(F.avg(F.when(done, (F.col("mean") - F.col("truth")) ** 2))).alias("mean_rmse"),
    )

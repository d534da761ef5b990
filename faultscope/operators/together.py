"""Pairs of members that occur in the same places, such as sensors that fail in the same hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS_PER_BLOCK = 1000


def shared_places(occurrences: DataFrame, keys: list[str], member: str, block_size: int = MEMBERS_PER_BLOCK) -> DataFrame:
    """Every two members with a common place: ``member_a`` < ``member_b`` and ``keys``, one row per place.

    ``occurrences`` has each (keys, member) once; ``keys`` name the place. The
    members of a place are dealt into blocks of about ``block_size``, and each
    pair of blocks is joined by itself, so a place with very many members is
    spread over tasks. Most places are one block.
    """
    sizes = occurrences.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / F.lit(block_size)).cast("int")
    dealt = occurrences.join(sizes.select(*keys, blocks.alias("blocks")), keys).withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select(*keys, F.col(member).alias("member_a"), F.col("block").alias("block_a"), others.alias("block_b"))
    right = dealt.select(*keys, F.col(member).alias("member_b"), others.alias("block_a"), F.col("block").alias("block_b"))
    return left.join(right, [*keys, "block_a", "block_b"]).where("member_a < member_b").select(*keys, "member_a", "member_b")

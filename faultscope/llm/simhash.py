"""SimHash near-duplicate groups, linked by a self-join of binary tries.

Every document gets a 64-bit fingerprint: a bit is set when more than half of
its word-shingle hashes have it set. Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form a group.

The links come from tries over the distinct fingerprints. Two fingerprints
within the budget agree on at least one of ``max_bits + 1`` equal blocks, so
there is one trie per block, with that block's bits first; its traversal starts
at the nodes below the block, each paired with itself. A step replaces a pair of
nodes by the pairs of their children, adds the bits in which those differ, and
drops every pair beyond the budget. Each step is a join on node keys, so no
group of similar documents ever has to fit into one task, and identical
fingerprints are one leaf however many documents share them.

Null texts count as empty; an empty text has no shingles and fingerprint zero,
which links like any other. Repeated rows give repeated results, other columns
of the input are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, one_of_each_group, read_table, stored
from faultscope.operators.graph import connected_components

HASH_SEED = 42
STEP_BITS = 7
BLOCK_HASHES = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK_HASHES):
        block = np.array(hashes[i : i + BLOCK_HASHES], dtype="<u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits in a long) for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [text_fingerprint(t, shingle_words) for t in batch["text"]]})

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), run, "doc_id long, fingerprint long")


def _prefix(bits: Column, depth: int) -> Column:
    return F.shiftrightunsigned(bits, 64 - depth) if depth < 64 else bits


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``src``, ``dst``: every two of the distinct ``fingerprint`` values that differ in at most ``max_bits`` bits."""
    block = 64 // (max_bits + 1)
    value = F.col("fingerprint")
    turned = [F.shiftleft(value, k * block).bitwiseOR(F.shiftrightunsigned(value, 64 - k * block)) if k else value for k in range(max_bits + 1)]
    leaves = prints.select("fingerprint", F.posexplode(F.array(*turned)).alias("trie", "bits"))
    roots = leaves.groupBy("trie", _prefix(F.col("bits"), block).alias("node")).agg(F.count("*").alias("n")).where("n > 1")
    leaves = leaves.withColumn("node", _prefix(F.col("bits"), block)).join(roots.drop("n"), ["trie", "node"], "left_semi").drop("node")
    leaves = stored(leaves, "trie-leaves")

    pairs = roots.select("trie", F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).alias("differing"))
    for depth in range(block, 64, STEP_BITS):
        below = min(depth + STEP_BITS, 64)
        children = leaves.groupBy("trie", _prefix(F.col("bits"), depth).alias("node"), _prefix(F.col("bits"), below).alias("child")).agg(F.count("*").alias("n"))
        left = children.select("trie", F.col("node").alias("a"), F.col("child").alias("next_a"), F.col("n").alias("n_a"))
        right = children.select("trie", F.col("node").alias("b"), F.col("child").alias("next_b"))
        new_bits = F.bit_count(F.col("next_a").bitwiseXOR(F.col("next_b")).bitwiseAND(F.lit((1 << (below - depth)) - 1)))
        step = (
            pairs.join(left, ["trie", "a"])
            .join(right, ["trie", "b"])
            .where((F.col("a") != F.col("b")) | (F.col("next_a") <= F.col("next_b")))
            .withColumn("differing", F.col("differing") + new_bits)
            .where(F.col("differing") <= max_bits)
            .where((F.col("next_a") != F.col("next_b")) | (F.col("n_a") > 1))
            .select("trie", F.col("next_a").alias("a"), F.col("next_b").alias("b"), "differing")
        )
        pairs = stored(step, "trie-pairs")  # one short plan for each step

    def turned_back(name: str) -> Column:
        back = F.col(name)
        for k in range(1, max_bits + 1):
            shift = k * block
            back = F.when(F.col("trie") == k, F.shiftrightunsigned(name, shift).bitwiseOR(F.shiftleft(name, 64 - shift))).otherwise(back)
        return back

    ends = pairs.where("a != b").select(turned_back("a").alias("x"), turned_back("b").alias("y"))
    return ends.select(F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` (the smallest doc_id of the group) for every row of ``docs``."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that both sides of the last join are plain shuffles and a fingerprint with very many documents can be split.
    groups = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of every group, the one with the smallest id; ids may be null or repeated."""
    return one_of_each_group(docs, lambda rows: near_duplicate_groups(rows, shingle_words, max_bits).withColumnRenamed("component_id", "group"), largest=False)

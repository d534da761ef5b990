"""Near-duplicate groups by MinHash, with odd sketches to verify candidates.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of ``threshold`` or more, and linked documents form a group.

* Documents with equal sets are one node, however many there are.
* Every set gets ``BANDS * BAND_ROWS`` MinHash samples. Sets that agree in all
  samples of a band are candidates. At a similarity of 0.85, two sets miss each
  other in all bands with a chance of 3 in 10 million.
* The samples are also folded into an odd sketch: each flips one bit of a bitmap.
  The number of bits in which two sketches differ estimates a high similarity
  closely, so most false candidates go without a look at their sets. A second
  bitmap is flipped by the shingles themselves. It differs in no more bits than
  the sets differ in shingles, which is exact enough to sort out short texts.
* What is left is confirmed on the full sets.

A large group of near copies is joined without forming its pairs. In each round,
all sets of a bucket are compared with one of them: first with the most typical
one, which shares most buckets with others, then with any. What is found joins
groups, and sets that are in one group needn't be compared. When rounds no longer
join many, or few pairs are left, those between different groups are all compared,
so no candidate is left out.

Texts are lower-cased (A to Z only) and split at ASCII white space. With fewer
words than a shingle, the whole sequence is the only one. Null and empty texts
have no shingles and are linked with nothing. Every row gives one row, repeated
and null ids included; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.shared import join_dealt, map_rows, read_table, stored
from faultscope.operators.graph import connected_components

BANDS, BAND_ROWS = 32, 6
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
MARGIN = 6  # standard deviations of the estimate that a true link is granted
BLOCK_SHINGLES = 1 << 12
ROWS_PER_BLOCK = 2000
ROUNDS = 6
WORTHWHILE = 0.05  # share of a round's candidates that must be links for another round
PAIRS_PER_ROW = 4  # with fewer pairs left than this for each row, all of them are compared
THRESHOLD = 0.85

_random = np.random.default_rng(85)
MULTIPLIERS = _random.integers(0, 1 << 63, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WEIGHTS = _random.integers(0, 1 << 63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * WEIGHTS[0]
    x = (x ^ (x >> np.uint64(29))) * WEIGHTS[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes."""
    words = text.encode().lower().split()
    if len(words) < shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    last = len(words) - shingle_words + 1
    joined = np.zeros(last, dtype=np.uint64)
    for k in range(shingle_words):
        joined = _mix(joined + hashes[k : last + k]) * WEIGHTS[2]
    return np.unique(joined)


def minhash(shingles: np.ndarray) -> np.ndarray:
    samples = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for lo in range(0, len(shingles), BLOCK_SHINGLES):
        np.minimum(samples, np.multiply.outer(MULTIPLIERS, shingles[lo : lo + BLOCK_SHINGLES]).min(axis=1), out=samples)
    return samples


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = _mix(key + rows[:, k])
    return key.view(np.int64)


def parity_bitmap(items: np.ndarray) -> np.ndarray:
    """A bitmap in which every item flips one bit."""
    flips = np.bincount((_mix(items) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(flips % 2 == 1).view(np.int64)


def odd_sketch(shingles: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """The bitmap of the samples, each with its number, that of the shingles, and the number of shingles."""
    return np.concatenate([parity_bitmap(samples + MULTIPLIERS), parity_bitmap(shingles), [len(shingles)]])


def most_differing_bits(threshold: float) -> int:
    """Bits in which the sample bitmaps of two sets with similarity ``threshold`` may differ."""
    low = threshold - MARGIN * (threshold * (1 - threshold) / SAMPLES) ** 0.5
    flips = 2 * SAMPLES * (1 - low)
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips))


def can_be_similar(a: str, b: str, threshold: float) -> Column:
    """Whether two odd sketches allow a similarity of ``threshold``."""
    words = SKETCH_BITS // 64
    differing = [F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(2 * words)]
    of_samples, of_shingles = sum(differing[1:words], differing[0]), sum(differing[words + 1 :], differing[words])
    percent, shingles = round(100 * threshold), F.get(a, 2 * words) + F.get(b, 2 * words)
    return (of_samples <= most_differing_bits(threshold)) & ((100 + percent) * of_shingles <= (100 - percent) * shingles)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (digest of the set, null if empty), ``odd`` and ``bands`` of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch["text"]]
            samples = [minhash(s) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "odd": [None if m is None else odd_sketch(s, m) for s, m in zip(sets, samples)],
                "bands": [None if m is None else band_keys(m) for m in samples],
            })

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_rows(rows, run, "doc_id long, n_shingles long, node binary, odd array<long>, bands array<long>")


def full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` for each of ``nodes``, which names a document of each (``any_id``)."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = nodes.select("any_id").distinct()
    rows = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["any_id"]), "left_semi").select("text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for s in (shingle_set(t, shingle_words) for t in batch["text"]) if len(s)]
            yield pd.DataFrame({"node": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    # A document that shares its id with a wanted one may bring another set.
    found = map_rows(rows, run, "node binary, shingles array<long>")
    return found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full sets are similar enough, as links between their groups."""
    for side in ("a", "b"):
        pairs = join_dealt(pairs, full.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    similar = 100 * shared >= round(100 * threshold) * union
    return pairs.where(similar).select(F.least("a_label", "b_label").alias("src"), F.greatest("a_label", "b_label").alias("dst")).distinct()


def led_pairs(rows: DataFrame, first_round: bool, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Each set with one set of its bucket from another group, and ``rows`` without those chosen."""
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size"))
    if first_round:
        typical = rows.join(sizes, "band").groupBy("node").agg(F.sum("size").alias("rank"))
        ranked = rows.join(typical, "node")
    else:
        ranked = rows.withColumn("rank", F.xxhash64("node"))
    chosen = ranked.groupBy("band").agg(F.max_by(F.struct(F.col("node").alias("b"), F.col("label").alias("b_label"), F.col("odd").alias("b_odd")), F.struct("rank", "node")).alias("c"))
    led = rows.join(chosen.select("band", "c.*"), "band").where("node != b")
    close = (F.col("label") != F.col("b_label")) & can_be_similar("odd", "b_odd", threshold)
    pairs = led.where(close).select(F.col("node").alias("a"), "b", F.col("label").alias("a_label"), "b_label").distinct()
    return pairs, led.select(*rows.columns)


def mixed_buckets(rows: DataFrame) -> DataFrame:
    """``band``, its ``main`` group, ``size`` and number of ``others``, for buckets with more than one group."""
    labels = rows.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = labels.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("size"), F.max("n").alias("most"))
    return mixed.where("size > most").select("band", "main", "size", (F.col("size") - F.col("most")).alias("others"))


def parted_pairs(rows: DataFrame, mixed: DataFrame, threshold: float) -> DataFrame:
    """All pairs in a bucket that are in different groups and whose sketches are close enough."""
    rows = rows.join(mixed, "band")
    # Sets of the main group needn't be compared with each other, so one side leaves them out.
    blocks = F.ceil(F.col("size") / F.lit(ROWS_PER_BLOCK)).cast("int")
    left = rows.where("label != main").select(
        "band", F.col("node").alias("a"), F.col("label").alias("a_label"), F.col("odd").alias("a_odd"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")
    )
    right = rows.select(
        "band", F.col("node").alias("b"), F.col("label").alias("b_label"), F.col("odd").alias("b_odd"), "main", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")
    )
    once = (F.col("b_label") == F.col("main")) | (F.col("a") < F.col("b"))
    pairs = left.join(right, ["band", "block"]).where((F.col("a_label") != F.col("b_label")) & once & can_be_similar("a_odd", "b_odd", threshold))
    return pairs.select("a", "b", "a_label", "b_label").distinct()


def relabelled(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the new names of their groups, where ``joined`` (node, component) has one."""
    names = joined.select(F.col("node").alias("label"), "component")
    renamed = join_dealt(rows, names, "label", "left").withColumn("label", F.coalesce("component", "label"))
    return renamed.select(*rows.columns)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id of the group, for every row of ``docs``."""
    rows = stored(sketches(docs, shingle_words), "odd-sketches")
    sets = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("any_id"), F.first("odd").alias("odd"), F.first("bands").alias("bands"))
    sets = stored(sets, "distinct-sets")
    members = sets.select("node", F.explode("bands").alias("band")).repartition("band")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    shared = stored(members.join(shared, "band"), "shared-buckets")
    partners = sets.join(shared.select("node").distinct(), "node", "left_semi")
    full = stored(full_sets(docs, partners.select("node", "any_id"), shingle_words), "shingle-sets")
    buckets = stored(shared.join(partners.select("node", F.col("node").alias("label"), "odd"), "node"), "labelled-buckets")

    worthwhile = True
    groups = partners.select("node", F.col("node").alias("label"))
    for step in range(ROUNDS + 1):
        mixed = stored(mixed_buckets(buckets), "mixed-buckets")
        left = mixed.agg(F.sum("size").alias("rows"), F.sum(F.col("others") * F.col("size")).alias("pairs")).first()
        if not left["rows"]:
            break
        everything = step == ROUNDS or not worthwhile or left["pairs"] <= PAIRS_PER_ROW * left["rows"]
        if everything:
            pairs = parted_pairs(buckets, mixed, threshold)
        else:
            pairs, buckets = led_pairs(buckets.join(mixed.select("band"), "band", "left_semi"), step == 0, threshold)
        pairs = stored(pairs, "candidate-pairs")
        links = stored(confirmed(pairs, full, threshold), "group-links")
        worthwhile = links.count() > WORTHWHILE * pairs.count()
        joined = connected_components(links)
        groups = stored(relabelled(groups, joined), "groups")
        if everything:
            break
        buckets = stored(relabelled(buckets, joined), "labelled-buckets")

    rooted = sets.select("node", "any_id").join(groups, "node", "left").withColumn("root", F.coalesce("label", "node"))
    smallest = rooted.groupBy("root").agg(F.min("any_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("node", "component_id"), "named-sets")
    rows = rows.select("doc_id", "n_shingles", "node")
    grouped = join_dealt(rows.where("node is not null"), named, "node").select("doc_id", "n_shingles", "component_id")
    return grouped.unionByName(rows.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def odd_sketch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; the one with the group's smallest id is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

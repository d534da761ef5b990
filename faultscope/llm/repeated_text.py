"""Removes long byte strings that occur more than once, by sorting sampled suffixes.

A byte goes when a string of ``LENGTH`` bytes over it also starts anywhere else.
Sorting every suffix of a corpus would move it hundreds of times over, so only
suffixes at *anchors* are sorted: the places where the hash of ``GRAM`` bytes is
smallest within some string of ``LENGTH`` bytes. Equal strings have equal
anchors, and every string has one. Grams found in very many places are anchors
only where a string has no others. So a common line with different text around
it is compared at the rarer grams beside it, and not in all its places at once.

1. Every anchor gets a digest of its context: all bytes of the strings that have
   it as their anchor. Equal contexts are repeats as a whole and take part only once.
2. Where a gram has several contexts, each task sorts the suffixes of its own and
   sends them front-coded (without the prefix shared with the suffix before).
   The runs are merged by a loser tree that keeps the common prefixes it has
   found and compares only the bytes after them.
3. In the merged order, neighbours share the longest prefixes. The same order of
   the bytes before the anchor gives, for each pair that parts at a given length,
   the longest stretch the two have in common around the anchor.
4. Stretches of at least ``LENGTH`` bytes are cut from the texts.

All lengths come from comparing bytes; hashes only choose what to compare. Null
texts count as empty. Texts are told apart by content, so repeated rows and null
ids are fine; copies of a long text are all removed. Other columns are ignored,
and an empty table gives an empty result. The different contexts of one gram are
resolved in one task. Which grams are common is judged on one text in ``SHARE``;
this steers only where texts are compared, never what is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, read_table, share_library, stored

LENGTH = 400
GRAM = 64
BEFORE = LENGTH - GRAM  # how far a string over an anchor's gram can start before it
SHARE = 256  # one text in so many shows which grams are common
COMMON = 8  # times that a common gram stands in these
MOST_COMMON = 1_000_000  # more common grams than this are treated as rare ones
RUN = "bucket int, shared array<int>, rest array<binary>, before array<binary>, context array<binary>"


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, built by joining halves."""
    hashes = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,)).copy()
    width = 8
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        width *= 2
    return hashes ^ (hashes >> np.uint64(32))


def sliding(values: np.ndarray, width: int, extreme: np.ufunc, fill: int) -> np.ndarray:
    """The extreme of every ``width`` neighbouring values, from running extremes of blocks."""
    blocks = np.concatenate([values, np.full(-len(values) % width, fill, dtype=values.dtype)]).reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: bytes, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of a text, the gram hash at each, and how far its strings reach before and after it.

    ``common`` tells by the last bits of a gram's hash whether it comes after all others.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none, none
    hashes = gram_hashes(data)
    ranks = hashes >> np.uint64(1) | common[hashes & np.uint64(len(common) - 1)].astype(np.uint64) << np.uint64(63)
    lowest = sliding(ranks, BEFORE + 1, np.minimum, 2**64 - 1)
    edge = np.zeros(BEFORE, dtype=np.uint64)
    at = np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), BEFORE + 1, np.maximum, 0) == ranks)
    # Strings with the same lowest rank start next to each other, and their anchors follow in the same order.
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [len(lowest)]])
    stretch = np.concatenate([[0], np.cumsum(ranks[at[1:]] != ranks[at[:-1]])])
    return at, hashes[at], np.minimum(at - starts[stretch], BEFORE), np.minimum(starts[stretch + 1] - 1 - at, 0) + LENGTH


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two byte strings that agree on the first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (prefix shared with the run's previous string, string, value).

    Every waiting string carries the prefix it shares with the last one that
    left the tree, so two strings are compared from there on only, and not at
    all when these lengths differ: the longer one is the smaller string.
    """
    end = (-1, None, None)
    heads = [next(run, end) for run in runs]
    shared = [0] * len(runs)
    size = 1
    while size < len(runs):
        size *= 2
    losers = [-1] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; -1 stands for none."""
        if a < 0 or heads[a][1] is None:
            return b, a
        if b < 0 or heads[b][1] is None:
            return a, b
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        same = shared_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[same : same + 1] <= y[same : same + 1] else (b, a)
        shared[loser] = same
        return winner, loser

    winners = [i if i < len(runs) else -1 for i in range(size)]
    level = size
    while level > 1:  # the first round, from the leaves up
        level //= 2
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        winners = [winner for winner, _ in pairs]
        losers[level : 2 * level] = [loser for _, loser in pairs]
    best = winners[0]
    while best >= 0 and heads[best][1] is not None:
        yield shared[best], heads[best][1], heads[best][2]
        heads[best] = next(runs[best], end)
        shared[best] = heads[best][0]
        node, best = (best + size) // 2, best
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    shared = [0, *(shared_prefix(a, b) for a, b in zip(suffixes, suffixes[1:]))]
    return shared, [s[n:] for n, s in zip(shared, suffixes)]


def decoded(shared: list[int], rest: list[bytes], values: list) -> Iterator[tuple[int, bytes, object]]:
    suffix = b""
    for n, tail, value in zip(shared, rest, values):
        suffix = suffix[:n] + tail
        yield n, suffix, value


def nearest_of_other_branch(branch: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For members in order, the prefix each shares with the last one before it that is on another branch.

    ``near`` is the prefix shared with the member just before. It is the
    running minimum within each stretch of one branch; lowering every further
    stretch by more than any prefix lets one pass do for all of them.
    """
    lower = np.cumsum(np.concatenate([[0], branch[1:] != branch[:-1]])) * (LENGTH + 1)
    return np.minimum.accumulate(near - lower) + lower


def common_stretches(lcp: list[int], before: list[bytes]) -> list[tuple[int, int]]:
    """For suffixes in order, how far repeats of at least ``LENGTH`` bytes reach before and after each anchor.

    ``lcp[i]`` is the prefix suffix i shares with i - 1; ``before`` holds the
    bytes before each anchor, nearest first. Suffixes that part at the same
    length form a node; among its members in order of ``before``, the nearest
    one from another branch has the longest common bytes before the anchor.
    """
    lcps = np.array(lcp)
    reach = np.zeros((len(before), 2), dtype=np.int64)
    order = sorted(range(len(before)), key=before.__getitem__)
    near = [0, *(shared_prefix(before[a], before[b]) for a, b in zip(order, order[1:]))]
    nodes = [(0, len(before), np.array(order), np.array(near))]
    while nodes:
        low, high, members, near = nodes.pop()
        inner = lcps[low + 1 : high]
        after = inner.min()
        starts = np.flatnonzero(inner == after) + low + 1
        branch = np.searchsorted(starts, members, side="right")
        if after + BEFORE >= LENGTH:
            behind = np.concatenate([[0], near[:0:-1]])
            ahead = np.maximum(nearest_of_other_branch(branch, near), nearest_of_other_branch(branch[::-1], behind)[::-1])
            long = ahead + after >= LENGTH
            at = members[long]
            reach[at] = np.maximum(reach[at], np.column_stack([ahead[long], np.full(len(at), after)]))
        edges = [low, *starts.tolist(), high]
        if len(edges) <= high - low:  # some branch has several members
            places = np.argsort(branch, kind="stable")
            for start, end in zip(edges, edges[1:]):
                if end - start > 1:
                    own = places[start - low : end - low]
                    between = np.minimum.reduceat(near[: own[-1] + 1], own[:-1] + 1)
                    nodes.append((start, end, members[own], np.concatenate([[0], between])))
    return [tuple(r) for r in reach.tolist()]


def text_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (digest of the text) and ``packed`` (the compressed UTF-8 bytes) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            data = [text.encode() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": [hashlib.md5(d).digest() for d in data], "packed": list(map(compress, data))})

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), run, "doc_id long, key binary, packed binary")


def common_grams(docs: DataFrame) -> np.ndarray:
    """A table over the last bits of gram hashes, true for the grams that stand in very many places."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"gram": gram_hashes(text.encode()).view(np.int64)})

    some = docs.select("text").where((F.octet_length("text") >= LENGTH) & (F.pmod(F.xxhash64("text"), F.lit(SHARE)) == 0)).distinct()
    counts = map_rows(some, run, "gram long").groupBy("gram").count().where(F.col("count") >= COMMON)
    grams = counts.orderBy(F.desc("count"), "gram").limit(MOST_COMMON).select("gram").toPandas()["gram"].to_numpy(dtype=np.int64)
    table = np.zeros(max(2**16, 1 << (16 * len(grams)).bit_length()), dtype=bool)
    table[grams & (len(table) - 1)] = True
    return table


def anchor_contexts(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """One row per anchor: its text's key, place, gram, and the digest and extent of its context."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, contexts, columns = [], [], []
            for text in batch["text"]:
                data = text.encode()
                at, grams, before, after = anchors(data, common)
                keys += [hashlib.md5(data).digest()] * len(at)
                contexts += [xxhash.xxh3_128_digest(data[a - b : a + c] + b"%d" % b) for a, b, c in zip(at.tolist(), before.tolist(), after.tolist())]
                columns.append((at, grams.view(np.int64), before, after))
            numbers = {name: np.concatenate(parts) for name, parts in zip(("at", "gram", "before", "after"), zip(*columns))}
            if keys:
                yield pd.DataFrame({"key": keys, "context": contexts, **numbers})

    return map_rows(docs.select(F.coalesce("text", F.lit("")).alias("text")), run, "key binary, at int, gram long, context binary, before int, after int")


def suffix_runs(chosen: DataFrame, buckets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at the ``places`` of each text, by bucket of the gram."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            entries: dict[int, list] = {}
            for packed, places in zip(batch["packed"], batch["places"]):
                data = unpack(packed)
                for p in places:
                    at = p["at"]
                    entries.setdefault(p["gram"] % buckets, []).append((data[at : at + p["after"]], data[at - p["before"] : at][::-1], p["context"]))
            rows = []
            for bucket, own in entries.items():
                own.sort()
                shared, rest = front_coded([e[0] for e in own])
                rows.append((bucket, shared, rest, [e[1] for e in own], [e[2] for e in own]))
            yield pd.DataFrame(rows, columns=["bucket", "shared", "rest", "before", "context"])

    return map_rows(chosen, run, RUN)


def resolve_bucket(runs: pd.DataFrame) -> pd.DataFrame:
    """How far repeats reach around the anchor in each context of a bucket."""
    sources = [decoded(s, r, list(zip(b, c))) for s, r, b, c in zip(runs["shared"], runs["rest"], runs["before"], runs["context"])]
    found, lcp, before, contexts = [], [], [], []

    def close() -> None:
        if len(before) > 1:
            found.extend((c, *reach) for c, reach in zip(contexts, common_stretches(lcp, before)) if reach[0] + reach[1])

    for shared, _, (ahead, context) in merge_runs(sources):
        if shared < GRAM:  # another gram
            close()
            lcp, before, contexts = [], [], []
        lcp.append(shared)
        before.append(ahead)
        contexts.append(context)
    close()
    return pd.DataFrame(found, columns=["context", "before", "after"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``key``, ``spans``: for each text with repeats, [start, end) around its anchors; spans may overlap."""
    share_library(docs.sparkSession)
    every = stored(anchor_contexts(docs, common_grams(docs)), "anchors")
    contexts = every.groupBy("gram", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "at", "before", "after")).alias("first"))
    contexts = stored(contexts, "contexts")
    several = contexts.groupBy("gram").agg(F.count("*").alias("contexts")).where("contexts > 1").select("gram")
    places = contexts.join(several, "gram", "left_semi").groupBy("first.key").agg(F.collect_list(F.struct("first.at", "first.before", "first.after", "gram", "context")).alias("places"))
    texts = text_bytes(docs).select("key", "packed")
    one_each = texts.join(places, "key").dropDuplicates(["key"])
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # one is in memory at a time
    runs = suffix_runs(one_each.select("packed", "places"), buckets)
    resolved = runs.groupBy("bucket").applyInPandas(resolve_bucket, "context binary, before int, after int")
    whole = contexts.where("n > 1").select("context", "first.before", "first.after")
    reach = stored(resolved.unionByName(whole).groupBy("context").agg(F.max("before").alias("reach_before"), F.max("after").alias("reach_after")), "repeats")
    spans = every.select("key", "at", "context").join(reach, "context")
    # Copies of a text bring the same spans, which are kept once.
    span = F.struct((F.col("at") - F.col("reach_before")).alias("start"), (F.col("at") + F.col("reach_after")).alias("end"))
    return spans.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (maximal spans) and ``kept`` (the other bytes) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for doc_id, packed, spans in zip(batch["doc_id"], batch["packed"], batch["spans"]):
                data = unpack(packed)
                removed = joined_spans([(s["start"], s["end"]) for s in spans] if spans is not None else [])
                edges = [0, *(edge for span in removed for edge in span), len(data)]
                rows.append((doc_id, len(data), removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    spans = stored(repeated_stretches(docs), "repeated-spans")
    joined = text_bytes(docs).join(spans, "key", "left").select("doc_id", "packed", "spans")
    return map_rows(joined, run, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after removing byte strings of 400 or more that occur elsewhere."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

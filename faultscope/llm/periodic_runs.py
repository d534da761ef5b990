"""Stretches of text that repeat with a fixed period, such as a sentence written over and over.

A run is a stretch of consecutive words in which words one period apart are
equal, at least two periods and ``min_words`` words long, and that no
neighbouring word extends. Its period is the smallest one.

A run with period q holds two neighbouring multiples of q. So all pairs of places
(i, i + q) with i a multiple of q are candidates, n log n of them in a text of n
words; those whose next or previous words differ at once are put aside. How far
the others extend to both sides is asked of a run-length grammar of the text and
one of its reverse. The texts of a batch share the grammars, kept apart by
symbols that occur once.

Words are separated by ASCII white space and compared by their 64-bit hashes. Null and empty
texts have no words and no runs. Every row gives one row, repeated ids included;
columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.grammar import SPREAD, Grammar
from faultscope.llm.shared import map_rows

MIN_WORDS = 12
BATCH_WORDS = 1 << 20
GRID_BLOCK = 1 << 21
QUERY_BLOCK = 1 << 18
RUNS = "array<struct<start: long, length: long, period: long>>"


def grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All (i, q) with i a multiple of q and i + q < n, for periods up to n / 2, in bounded blocks."""
    first = 1
    while first <= n // 2:
        per_period = (n - 1) // first
        periods = np.arange(first, min(n // 2, first + max(GRID_BLOCK // per_period, 1) - 1) + 1)
        counts = (n - 1) // periods
        q = np.repeat(periods, counts)
        yield (np.arange(len(q)) - np.repeat(np.cumsum(counts) - counts, counts)) * q, q
        first = int(periods[-1]) + 1


def candidates(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid pairs that can lie in a run: the ``near`` words from i on, or up to i, are equal at both places.

    In a run, at least min_words / 2 places in a row agree with those a period on.
    """
    near = max((min_words // 2 + 2) // 2, 1)
    n = len(words)
    none = np.empty(0, dtype=np.int64)
    if n < max(min_words, 2):
        return none, none
    grams = words[: n - near + 1].copy()
    for k in range(1, near):
        grams = grams * SPREAD + words[k : n - near + 1 + k]
    if len(np.unique(grams)) == len(grams):
        return none, none
    found = [(none, none)]
    for i, q in grid(n):
        ahead = np.minimum(i + q, len(grams) - 1)
        back = np.maximum(i - near + 1, 0)
        fits = ((grams[np.minimum(i, len(grams) - 1)] == grams[ahead]) & (i + q < len(grams))) | ((grams[back] == grams[np.minimum(back + q, len(grams) - 1)]) & (i >= near - 1))
        found.append((i[fits], q[fits]))
    return np.concatenate([i for i, _ in found]), np.concatenate([q for _, q in found])


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """For each text, an array of words as numbers, its runs as rows (start, length, period), in this order."""
    runs = [np.empty((0, 3), dtype=np.int64) for _ in texts]
    asked = [(t, *candidates(words, min_words)) for t, words in enumerate(texts)]
    asked = [a for a in asked if len(a[1])]
    if not asked:
        return runs
    known = np.unique(np.concatenate([texts[t] for t, _, _ in asked]), return_inverse=True)[1]
    # One symbol that occurs nowhere else stands before, between and after the texts.
    sizes = np.array([len(texts[t]) for t, _, _ in asked])
    begins = np.cumsum(sizes + 1) - sizes
    joined = np.arange(known.max() + 1, known.max() + 1 + sizes.sum() + len(sizes) + 1)
    joined[np.arange(len(known)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = known
    ahead, back, last = Grammar(joined), Grammar(joined[::-1]), len(joined) - 1
    places = np.concatenate([i + begin for (_, i, _), begin in zip(asked, begins)])
    periods = np.concatenate([q for _, _, q in asked])
    found = []
    for lo in range(0, len(places), QUERY_BLOCK):
        at, period = places[lo : lo + QUERY_BLOCK], periods[lo : lo + QUERY_BLOCK]
        after = ahead.common(at, at + period)
        before = back.common(last - at + 1, last - at - period + 1)
        long_enough = (after + before >= period) & (after + before + period >= min_words)
        found.append(np.stack([at - before, after + before + period, period], axis=1)[long_enough])
    rows = np.concatenate(found)
    # Multiples of a run's period give the same stretch; the smallest comes first.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    rows = rows[np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)][: len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    borders = np.searchsorted(rows[:, 0], [*begins, len(joined)])
    for (t, _, _), begin, lo, hi in zip(asked, begins, borders, borders[1:]):
        runs[t] = rows[lo:hi] - [begin, 0, 0]
    return runs


def repeated_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words some run holds after its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` by start and period, and ``collapsed``, the text with each run cut to one period.

    The words of ``collapsed`` are joined by single spaces.
    """

    def flush(ids: list, texts: list[list[bytes]], numbers: list[np.ndarray]) -> pd.DataFrame:
        found = find_runs(numbers, min_words)
        collapsed = []
        for words, runs in zip(texts, found):
            if len(runs):
                words = [w for w, gone in zip(words, repeated_words(len(words), runs)) if not gone]
            collapsed.append(b" ".join(words).decode())
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()] for runs in found]
        return pd.DataFrame({"doc_id": ids, "runs": rows, "collapsed": collapsed})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, numbers, size = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.encode().split()
                ids.append(doc_id)
                texts.append(words)
                numbers.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)))
                size += len(words)
                if size >= BATCH_WORDS:
                    yield flush(ids, texts, numbers)
                    ids, texts, numbers, size = [], [], [], 0
            if ids:
                yield flush(ids, texts, numbers)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_rows(rows, run, f"doc_id {id_type}, runs {RUNS}, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One row per document: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of the longest runs the first counts, then the one with the smallest period.
    ``exponent_milli`` says how often it repeats, in thousandths. Without runs
    these columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("place"), (-r["period"]).alias("size"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.size")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.place")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

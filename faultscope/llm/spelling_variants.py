"""Spelling variants: rare words grouped under the common word they differ from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. They are found through pivotal grams. Letter pairs are ordered by how
rare they are, and a word's prefix is its rarest three (with their equals). One
edit cannot touch two pairs without a common letter, so one of two such pivots,
taken from the prefix, also stands in the other word, in its prefix or with the
roles exchanged. Dynamic programming picks the two pivots that meet the fewest
words. Pivots are looked up among all prefixes by pair, place and word length,
as one edit moves a letter by one place at most; the distance is then computed.

Words are runs of Latin letters, lower-cased from A to Z only. Null texts have
none. Counts cover all rows, repeated ones included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
PREFIX_PAIRS = 3  # one edit spoils two pairs at most
COMMONER = 2
BATCH_WORDS = 1 << 20
ROWS_PER_BLOCK = 2000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall(text.encode().lower().decode()))
                if len(counts) > BATCH_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return map_rows(docs.where("text is not null").select("text"), run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def cheapest_disjoint(prefix: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Places of ``wanted`` pairs of a prefix without a common letter, with the smallest total cost.

    ``prefix`` holds (place, cost). The best choice among the pairs up to one is
    either that of the pairs before it, or this pair with the best choice of one
    less among those that end before it.
    """
    prefix = sorted(prefix)
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * wanted]
    for at, (place, cost) in enumerate(prefix):
        clear = next((k for k in range(at, 0, -1) if prefix[k - 1][0] < place - 1), 0)
        row = list(best[-1])
        for k in range(1, wanted + 1):
            before = best[clear][k - 1]
            if before is not None and (row[k] is None or before[0] + cost < row[k][0]):
                row[k] = (before[0] + cost, [*before[1], place])
        best.append(row)
    return best[-1][wanted][1]


def _key(*parts: object) -> int:
    return xxhash.xxh64_intdigest("|".join(map(str, parts))) - (1 << 63)


def entry_keys(word: str, place: int) -> list[int]:
    """Keys under which a word is listed for its pair at ``place``: an unchanged side with either half of the other."""
    left, pair, right, size = word[:place], word[place : place + 2], word[place + 2 :], len(word)
    half_left, half_right = len(left) // 2, len(right) // 2
    return [
        _key("right", size, pair, left, 1, right[:half_right]),
        _key("right", size, pair, left, 2, right[half_right:]),
        _key("left", size, pair, right, 1, left[:half_left]),
        _key("left", size, pair, right, 2, left[half_left:]),
    ]


def lookup_keys(word: str, place: int) -> list[int]:
    """Keys of all words that have the pair of ``word`` at ``place`` unchanged and one edit beside it."""
    left, pair, right = word[:place], word[place : place + 2], word[place + 2 :]
    keys = []
    for size in (len(word) - 1, len(word), len(word) + 1):
        for side, same, edited in (("right", left, right), ("left", right, left)):
            other = size - len(same) - 2  # letters on the other word's edited side
            half = other // 2
            if other >= 0:
                keys.append(_key(side, size, pair, same, 1, edited[:half]))
                if other - half <= len(edited):
                    keys.append(_key(side, size, pair, same, 2, edited[len(edited) - other + half :]))
    return keys


def pivotal_keys(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """``word`` with the keys that list it (``entries``) and those it looks up (``lookups``)."""

    def keys(word: str) -> tuple[list[int], list[int]]:
        pairs = sorted((frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
        last = pairs[PREFIX_PAIRS - 1][:2]
        prefix = [(i, cost) for cost, pair, i in pairs if (cost, pair) <= last]  # equal pairs stay together
        pivots = cheapest_disjoint(prefix)
        return [k for i, _ in prefix for k in entry_keys(word, i)], [k for i in pivots for k in lookup_keys(word, i)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [keys(w) for w in batch["word"]]
            yield pd.DataFrame({"word": batch["word"], "entries": [e for e, _ in found], "lookups": [a for _, a in found]})

    # Few bytes but much work: the words are spread over as many tasks as a shuffle has.
    spread = words.select("word").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return map_rows(spread, run, "word string, entries array<long>, lookups array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``: all pairs of the distinct ``word`` values that are one edit apart, both ways round.

    Words need four letters or more, so that they have three pairs.
    """
    pairs = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2))))
    # At most as many rows as there are pairs of letters.
    frequency = {r.pair: r.n for r in words.select(pairs.alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).toLocalIterator()}
    keys = stored(pivotal_keys(words, frequency), "pivotal-keys")
    index = keys.select(F.col("word").alias("b"), F.explode("entries").alias("key"))
    # The words of a frequent key are dealt into blocks, and a lookup is sent to each.
    sizes = index.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_BLOCK).cast("int").alias("blocks"))
    index = index.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("b"), "blocks").cast("int")).drop("blocks")
    asked = keys.select(F.col("word").alias("a"), F.explode("lookups").alias("key")).join(sizes, "key")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    found = asked.join(index, ["key", "block"]).where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = found.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p"))
    return both.select("p.*").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the word that following ``form`` from word to word ends at.

    A form is commoner than its word, so there are no circles. Every step
    doubles the distance covered.
    """
    ends = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        following = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(ends.join(following, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "word-roots")
        ends = further.select("word", "root")
        if further.where("moved").isEmpty():
            return forms.join(ends, "word")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_letters`` letters and ``min_count`` occurrences with their common form.

    ``form`` is the near word that occurs most (of equals the first in code-point
    order), if it occurs at least twice as often; else null. ``root`` is where
    following forms ends, the word itself if it has none. ``n_near`` counts near
    words and ``form_n`` the form's occurrences.
    """
    if min_letters <= PREFIX_PAIRS:
        raise ValueError(f"words need more than {PREFIX_PAIRS} letters, not {min_letters}")
    words = stored(word_counts(docs).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)), "word-counts")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    common = -F.col("best.minus_n") >= COMMONER * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(common, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.minus_n")).alias("form_n"),
    )
    return with_roots(stored(forms, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")

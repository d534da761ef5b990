"""Near-duplicate groups, spelling variants and periodic runs against plain versions, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from faultscope.llm import odd_sketches, periodic_runs, spelling_variants
from faultscope.llm.grammar import Grammar

SCHEMA = "doc_id long, text string, runs string, band int, word string, node int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1, "clash", 2) for i, t in rows], SCHEMA)


def shingles(text: str | None) -> set[bytes]:
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def near_copies() -> list[tuple[int | None, str | None]]:
    """Random texts, and groups around some of them whose members are often no copies of each other."""
    pick = random.Random(3)
    texts: list[str | None] = [" ".join(pick.choices("abcdefghijklmnop", k=pick.randint(1, 90))) for _ in range(30)]
    for base in texts[:3]:
        words = str(base).split() * 2
        for _ in range(40):
            copy = list(words)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = pick.choice(["X", "Y", "Z"])
            texts.append(" ".join(copy))
    texts += [None, "", " \t", "one two", "One TWO", "one", "two one"]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("pairs_per_row", [0, odd_sketches.PAIRS_PER_ROW])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, pairs_per_row):
    monkeypatch.setattr(odd_sketches, "PAIRS_PER_ROW", pairs_per_row)
    rows = near_copies()
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in odd_sketches.near_duplicate_groups(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, "a b c d"), (1, "e f g h"), (None, "A b c d"), (None, None), (5, "e f g h"), (5, "e f g h")]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in odd_sketches.near_duplicate_groups(table(spark, rows)).collect())
    assert got == [(0, 0, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (5, 2, 1), (5, 2, 1)]
    assert odd_sketches.near_duplicate_groups(table(spark, [])).count() == 0


def test_odd_sketches_let_similar_sets_through():
    random_sets = np.random.default_rng(1)
    most = odd_sketches.most_differing_bits(0.85)
    for size in (20, 400, 5000):
        for _ in range(20):
            items = random_sets.integers(0, 1 << 63, size=size, dtype=np.uint64)
            changed = items[int(size * 0.081) :]  # the shorter set holds over 85% of the longer
            if len(changed) / size < 0.85:
                continue
            a, b = (odd_sketches.parity_bitmap(odd_sketches.minhash(np.unique(s)) + odd_sketches.MULTIPLIERS) for s in (items, changed))
            assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= most


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_one_edit_apart_are_all_found(spark):
    pick = random.Random(11)
    words = {"".join(pick.choices("abé", k=pick.randint(4, 7))) for _ in range(250)} | {"aaaaa", "aaaaaa", "ababab", "bababa"}
    got = {(r.word, r.near) for r in spelling_variants.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_forms_and_roots(spark):
    # Made-up misspellings: a chain of ever commoner words, a tie, and a word that is too common to be a variant.
    counts = {"lettter": 3, "letter": 6, "letters": 12, "Straße": 3, "strasse": 9, "house": 5, "mouse": 10, "louse": 10, "rare": 9, "seldom": 2}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(table(spark, [(1, text), (None, None), (1, "")])).collect()}
    assert got == {
        "lettter": ("letter", "letters", 3, 1, 6), "letter": ("letters", "letters", 6, 2, 12), "letters": (None, "letters", 12, 1, None),
        "straße": (None, "straße", 3, 0, None), "strasse": (None, "strasse", 9, 0, None),
        "house": ("louse", "louse", 5, 2, 10), "mouse": (None, "mouse", 10, 2, None), "louse": (None, "louse", 10, 2, None),
    }
    assert spelling_variants.spelling_variants(table(spark, [])).count() == 0


def test_grammar_tells_how_far_places_agree():
    pick = random.Random(2)
    for size in (2, 9, 60, 400):
        text = np.array(pick.choices(range(pick.choice((1, 2, 5))), k=size - 1) + [99])
        a = np.array([pick.randrange(size) for _ in range(300)])
        b = (a + np.array([pick.randrange(1, size) for _ in a])) % size
        expected = [next(k for k in range(size) if text[x + k] != text[y + k]) for x, y in zip(a, b)]
        assert Grammar(text).common(a, b).tolist() == expected


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end - i + q >= max(shortest, 2 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_every_start_and_period(spark):
    pick = random.Random(4)
    texts: list[str | None] = [None, "", " a ", "x " * 40, "a b " * 20 + "a c", "Ab\x1cb " * 15]
    for _ in range(60):
        words = pick.choices("abcd"[: pick.randint(1, 4)], k=pick.randint(0, 60))
        period = pick.randint(1, 9)
        for i in range(pick.randint(period, 30), min(len(words), 55)):
            words[i] = words[i - period]
        texts.append(" \n".join(words))
    rows = [(None if i % 7 == 0 else i // 2, t) for i, t in enumerate(texts)]
    got = sorted((r.doc_id or 0, str([tuple(x) for x in r.runs]), r.collapsed) for r in periodic_runs.periodic_runs(table(spark, rows)).collect())
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, 12)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((doc_id or 0, str(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)
    assert periodic_runs.run_report(periodic_runs.periodic_runs(table(spark, []))).count() == 0

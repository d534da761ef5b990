"""The corpus operators against plain versions of themselves, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from faultscope.llm import exact_dedup, fingerprints, merge_dropout, packing, repeated_text, secret_scan, simhash, token_counts, tool_calls, toxicity
from faultscope.llm.shared import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, component_id string, n_chars long"


def made_up_texts(n: int, seed: int = 1) -> list[str | None]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeé\U0001f642", k=pick.randint(1, 6))) for _ in range(60)]
    texts: list[str | None] = [" ".join(pick.choices(words, k=pick.randint(0, 250))) for _ in range(n)]
    passage = " ".join(pick.choices(words, k=140))
    texts += [None, "", "a", texts[0], texts[1] + " x", "z" * 3000, *(t[:200] + passage + t[200:] for t in texts[2:8])]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(40)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sketches_estimate_shared_shingles(docs, empty, texts):
    pairs = docs.select("doc_id", fingerprints.sketch(F.col("text")).alias("a"), fingerprints.sketch(F.lit(texts[0])).alias("b"))
    rows = pairs.select("doc_id", fingerprints.resemblance(F.col("a"), F.col("b")).alias("r"), fingerprints.distinct_shingles(F.col("a")).alias("n")).collect()

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for row in rows:
        a, b = shingles(texts[row.doc_id]), shingles(texts[0])
        assert row.n == pytest.approx(len(a), rel=0.25 if len(a) >= fingerprints.SKETCH_SIZE else 0)
        assert row.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.1)
    assert empty.select(fingerprints.sketch(F.col("text"))).count() == 0


def test_simhash_groups_match_all_pairs(docs, empty, texts):
    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_close_pairs_find_every_pair_within_the_budget(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(20)}
    values |= {v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in values for _ in range(4)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.sha2(F.substring(text, 1, 1), 256))], ids=["sha256", "colliding"])
def test_exact_duplicates_compare_full_texts(docs, empty, texts, digest):
    same = [[j for j, other in enumerate(texts) if (other or "") == (t or "")] for t in texts]
    rows = exact_dedup.exact_duplicates(docs, digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == {i: (max(s), len(s)) for i, s in enumerate(same)}
    assert exact_dedup.exact_duplicates(empty, digest).count() == 0


def test_seen_texts_are_remembered_between_runs(spark, docs, tmp_path):
    store = str(tmp_path / "seen")
    exact_dedup.remember(docs, store)
    twice = exact_dedup.remember(docs, store).agg(F.sum("group_size")).first()[0]
    assert twice == 2 * docs.count() == exact_dedup.continue_stream(spark, store).agg(F.sum("group_size")).first()[0]


def test_repeated_strings_are_removed(docs, empty, texts):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] = seen.get(d[i : i + 400], 0) + 1
    expected = {}
    for i, d in enumerate(data):
        gone = {b for at in range(len(d) - 399) if seen[d[at : at + 400]] > 1 for b in range(at, at + 400)}
        expected[i] = bytes(b for at, b in enumerate(d) if at not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()} == expected
    assert any(len(expected[i]) < len(d) for i, d in enumerate(data))
    assert repeated_text.remove_repeats(empty).count() == 0


def test_a_common_line_is_compared_at_the_rarer_text_beside_it(spark):
    pick = random.Random(4)
    line, *tails = ("".join(pick.choices("abcdefghijklmnop", k=n)) for n in (350, *[250] * 4000))
    heads = ["".join(pick.choices("abcdefghijklmnop", k=250)) + "xy"[i % 2] for i in range(4000)]
    tails[1:20:2] = tails[0:20:2]  # ten pairs of texts go on alike after the line
    docs = spark.createDataFrame([(i, h + line + t, "en", None, None) for i, (h, t) in enumerate(zip(heads, tails))], SCHEMA)

    def most_contexts(common):
        contexts = repeated_text.anchor_contexts(docs, common).groupBy("gram").agg(F.count_distinct("context").alias("n"))
        return contexts.agg(F.max("n")).first()[0]

    assert most_contexts(np.zeros(1, dtype=bool)) > 2000
    assert most_contexts(repeated_text.common_grams(docs)) < 500
    cut = {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).where("size(removed) > 0").collect()}
    assert cut == dict(enumerate(heads[:20]))


def test_merge_encoder_is_lossless_and_varies(docs, texts):
    path = tokenizer_path("piece_bpe_32k.model")
    library = merge_dropout.sentencepiece.SentencePieceProcessor(model_file=path)
    plain, varied, other = (merge_dropout.MergeEncoder(path, *args) for args in ((), (0.2, 1), (0.2, 2)))
    for text in [*filter(None, texts), "  two  spaces\n\n\tand lines "]:
        assert plain.encode(text).tolist() == library.encode(text)
        assert varied.decode(varied.encode(text)) == text
    assert varied.decode(varied.encode("a ▁ b")) == "a ▁ b"
    assert varied.encode("interesting segmentations").tolist() != other.encode("interesting segmentations").tolist()
    assert merge_dropout.encode_documents(docs, path).where("lossless").count() == len(texts)


def plain_merges(word: str, score, dropout: float, pick: random.Random) -> tuple[str, ...]:
    """The pieces of a word: the best pair is merged or skipped for good, until none is left."""
    parts, skipped = list(word), set()
    while True:
        edges = [len("".join(parts[:i])) for i in range(len(parts) + 1)]
        pairs = [(-score(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if score(a + b) is not None and (*edges[i : i + 3],) not in skipped]
        if not pairs:
            return tuple(parts)
        i = min(pairs)[1]
        if pick.random() < dropout:
            skipped.add((*edges[i : i + 3],))
        else:
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_every_occurrence_of_a_word_is_split_anew(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    model = merge_dropout.sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    pick = random.Random(1)
    expected = Counter(plain_merges("▁interesting", scores.get, 0.1, pick) for _ in range(10_000))
    docs = spark.createDataFrame([(i, " ".join(["interesting"] * 100)) for i in range(100)], "doc_id long, text string")
    rows, again = (sorted(merge_dropout.encode_documents(docs, path, 0.1).collect()) for _ in range(2))
    assert rows == again
    found = Counter(tuple(f"▁{word}".split("|")) for r in rows for word in "|".join(map(model.id_to_piece, r.ids)).removeprefix("▁").split("|▁"))
    assert found.total() == 10_000 and len(found) > 20
    assert all(abs(found[way] - expected[way]) < 300 for way in found | expected)


def test_long_texts_are_encoded_in_parts():
    path = tokenizer_path("piece_bpe_32k.model")
    model = merge_dropout.sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ("one  two   " * 5000, "ab   \n   cd ef\n" * 3000, " " * 30_000, "a" * 30_000 + " b"):
        assert merge_dropout.MergeEncoder(path).encode(text).tolist() == model.encode(text)


def test_packing_holds_every_token_once(docs, empty, texts):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, limit=128, slack=2).collect()
    lengths = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in lengths} == lengths
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 128
    assert packing.pack_documents(empty, path).count() == 0


def test_best_fit_on_counts_is_best_fit_on_pieces():
    pick = random.Random(7)
    for _ in range(50):
        lengths = sorted(pick.choices(range(1, 65), k=pick.randint(1, 300)), reverse=True)
        rooms: list[int] = []
        for n in lengths:
            space = min((r for r in rooms if r >= n), default=None)
            if space is not None:
                rooms.remove(space)
            rooms.append((64 if space is None else space) - n)
        runs = packing.best_fit({n: lengths.count(n) for n in lengths}, 64)
        assert 1 + max(sequence for _, _, sequence, _, _ in runs) <= len(rooms)
    # Millions of sequences that take no second piece are one run.
    assert packing.best_fit({2500: 50_000_000}, 4096) == [(2500, 0, 0, 1, 0)]


def test_word_encoder_knows_control_characters():
    # Texts with control characters made up for this test.
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer, encoder = packing.Tokenizer.from_file(path), packing.WordEncoder(path)
    for text in [*(f"a{chr(c)}b {chr(c)} é{chr(c)}" for c in range(256)), "\x1b[31mred\x1b[0m text", "nul\0\0 end"]:
        assert encoder.encode(text) == packing._as_bytes(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_length_histogram_answers_every_limit(docs, texts):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    lengths = [len(token_counts.encoding(path).encode_ordinary(t or "")) for t in texts]
    for row in token_counts.context_limits(token_counts.length_histogram(docs, path)).collect():
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
        assert row.documents_cut == sum(n > row.n_tokens for n in lengths)


def test_weak_parts_need_a_complement(spark):
    # Credentials made up for this test.
    texts = ["user: maria", "user: maria password=abcdefgh1", "see 10.0.0.1", "AKIAABCDEFGHIJKL at https://x.example", None, "user: maria" + " " * 500 + "token=abcdefgh1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [secret_scan.KINDS[s["rank"]] for s in r.found] for r in secret_scan.scan_secrets(docs).collect()}
    assert kinds == {0: [], 1: ["identifier", "assign"], 2: [], 3: ["access"], 4: [], 5: ["assign"]}
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}[1] == "[secret] [secret]"


def test_secrets_inside_urls_are_found(spark):
    # Credentials made up for this test.
    hook = "https://hooks.example/T0/Ab3dEf6hIj9kLmN2pQr5"
    texts = [f"user: maria {hook} end", f"see {hook}", "user: Ab3dEf6hIj9kLmN2pQr5", "see https://www.example/about"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [secret_scan.KINDS[s["rank"]] for s in r.found] for r in secret_scan.scan_secrets(docs).collect()}
    assert kinds == {0: ["identifier", "endpoint", "random"], 1: ["endpoint", "random"], 2: [], 3: []}
    assert {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()} == {0: "[secret] [secret] end", 1: "see [secret]", 2: texts[2], 3: texts[3]}


def test_rows_with_null_or_repeated_ids_are_masked(spark):
    # Credentials made up for this test.
    docs = spark.createDataFrame([(None, "password=abcdefgh1"), (1, "token=abcdefgh2"), (1, "token=abcdefgh2"), (1, "plain")], "doc_id long, text string")
    assert sorted(r.text for r in secret_scan.redact_secrets(docs).collect()) == ["[secret]"] * 3 + ["plain"]


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(5)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)]
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, " ".join(pick.choices(words, k=30) + pick.choices(["idiot", "trash", "moron"], k=2 * toxic)), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.learn_toxicity(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    guess = chain.predict(chain.features([r[1] for r in rows[300:]]))[:, -1] >= 0.5
    assert guess.tolist() == [bool(r[2]) for r in rows[300:]]
    assert toxicity.drop_toxic(docs, docs.select("doc_id", "toxic").limit(0)).count() == 400


def test_toxicity_is_learned_within_each_language(spark):
    # Texts made up for this test: the small language shows its telling stem in ever new forms.
    pick = random.Random(6)
    endings = ["".join(pick.choices("abcdefg", k=4)) for _ in range(300)]
    rows = []
    for i in range(800):
        lang, toxic = "ab" if i % 4 == 0 else "en", i % 5 == 0
        telling = [f"gromul{pick.choice(endings)}" for _ in range(3)] if lang == "ab" else ["idiot", "trash"]
        rows.append((i, " ".join(pick.choices([lang[0] + e for e in endings], k=40) + telling * toxic), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    chain = toxicity.learn_toxicity(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    guess = chain.predict(chain.features([r[1] for r in rows[600:]]))[:, -1] >= 0.5
    for lang in ("ab", "en"):
        own = [(g, r[3]) for g, r in zip(guess, rows[600:]) if r[2] == lang]
        assert sum(g for g, y in own if y) >= 0.9 * sum(y for _, y in own)
        assert sum(g for g, y in own if not y) <= 0.02 * len(own)


def test_tool_calls_are_ordered_and_checked(spark):
    # A chat's calls made up for this test: b uses a, c and d wait for each other.
    use = '{"x": {"$result": "%s"}}'
    calls = [(1, 3, "b", "f", use % "a"), (1, 1, "a", "f", '{"x": 1, "a": "é"}'), (1, 5, "c", "f", use % "d"), (1, 6, "d", "f", use % "c"), (1, 7, "e", "g", "no"), (2, 1, None, "f", None)]
    results = [(1, 2, "a", "one"), (1, 9, "a", "late")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"f": {"properties": {"x": {"type": "string"}}}},
    )
    rows = {r.call_id: r for r in linked.collect()}
    assert {k: r.step for k, r in rows.items()} == {"a": 0, "b": 1, "c": None, "d": None, "e": 0, None: None}
    assert rows["a"].errors == ["arguments.x: not of type string"] and rows["e"].errors == ["arguments: not JSON"]
    assert rows["a"].record == '{"arguments":{"a":"é","x":1},"id":"a","name":"f","result":"one"}'

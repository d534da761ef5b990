"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another. Each category's logistic model
sees how dense the telling word starts are in a text and the probabilities of
the categories before it. In training those probabilities are out-of-fold: they come from
models that did not see the row, so a later model learns how far earlier
predictions can be trusted.

The chain is fitted on at most ``max_rows`` labelled documents, chosen by a hash
of the id, and scores every document. Spark counts the word starts of the sample
and picks, within each language, the ``n_stems`` that depend most on the label:
inflected languages show a telling stem in many forms, and a small language must
not be outvoted by a large one. Only the densities of those in each sample row
reach the driver, where the small models are fitted.

Null texts count as empty, and documents without a ``lang`` are one language. Labelled rows without a document or without a label
are not used. Without labelled rows every probability is 0. Repeated rows are
scored each time, other columns are ignored, and an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.shared import map_rows, read_table, share_library, stored

# What a labelled toxic document is called when one of its words starts like this.
CATEGORY_TERMS = {
    "insult": (
        *("clown", "idiot", "loser", "moron", "scum", "stupid"),
        *("abschaum", "dummkopf", "trottel", "versager"),
        *("abruti", "crétin", "imbécile"),
        *("escoria", "estúpid", "imbécil", "payas"),
    ),
    "contempt": (
        *("disgusting", "pathetic", "trash", "worthless"),
        *("ekelhaft", "erbärmlich", "widerlich", "wertlos"),
        *("dégoûtant", "minable", "pathétique"),
        *("asqueros", "basura", "despreciable", "patétic"),
    ),
}
CATEGORIES = (*CATEGORY_TERMS, "toxic")
WORD = re.compile(r"[^\W\d_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces; pairs of characters stand for words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
SHORTEST, LONGEST = 3, 8


def word_counts(text: str) -> Counter[str]:
    found = Counter(WORD.findall(text.lower()))
    if UNSPACED.search(text):
        for word in [w for w in found if UNSPACED.search(w)]:
            n = found.pop(word)
            for i in range(max(1, len(word) - 1)):
                found[word[i : i + 2]] += n
    return found


def stems(word: str) -> set[str]:
    """The starts of a word, and the whole word with a space after it."""
    whole = word + " "
    return {whole, *(whole[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))}


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression, the free intercept last, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = logistic(x @ weights)
        gradient = x.T @ (p - y) + penalty @ weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, gradient)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def predict(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return logistic(x @ weights[:-1] + weights[-1])


@dataclass
class ToxicityChain:
    """A fitted chain; without models it knows nothing and predicts 0."""

    vocabulary: list[str]
    weights: list[np.ndarray] = field(default_factory=list)

    def features(self, texts: list[str]) -> np.ndarray:
        return self.densities([word_counts(text) for text in texts])

    def densities(self, counted: list[dict[str, int]]) -> np.ndarray:
        """The logarithm of how often each stem of the vocabulary comes in 300 words, by one row for each text."""
        at = {stem: i for i, stem in enumerate(self.vocabulary)}
        heads = {stem[:2] for stem in at}
        x = np.zeros((len(counted), len(at)))
        for row, counts in enumerate(counted):
            for word, n in counts.items():
                if (word + " ")[:2] in heads:
                    for stem in stems(word) & at.keys():
                        x[row, at[stem]] += n
        total = np.array([sum(counts.values()) for counts in counted])
        return np.log1p(x * 300 / np.maximum(total, 30)[:, None])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One column of probabilities for each category; each model also sees the columns before its own."""
        for weights in self.weights:
            x = np.column_stack([x, predict(weights, x)])
        return x[:, len(self.vocabulary) :] if self.weights else np.zeros((len(x), len(CATEGORIES)))


def fit_chain(vocabulary: list[str], x: np.ndarray, labels: np.ndarray, fold: np.ndarray) -> ToxicityChain:
    """Fit one model per column of ``labels``; the next one gets this one's out-of-fold probabilities."""
    chain = ToxicityChain(vocabulary)
    for y in labels.T:
        chain.weights.append(fit_logistic(x, y))
        held_out = np.full(len(y), y.mean())
        for f in np.unique(fold):
            inside = fold == f
            if not inside.all():
                held_out[inside] = predict(fit_logistic(x[~inside], y[~inside]), x[inside])
        x = np.column_stack([x, held_out])
    return chain


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``doc_id``, ``toxic``, ``lang`` and counted words of at most ``max_rows`` labelled documents, the same ones in every run."""
    chosen = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    lang = F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    texts = docs.select(F.col("doc_id").cast("long"), lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")  # bounded by max_rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [sorted(word_counts(t).items()) for t in batch["text"]]
            yield batch[["doc_id", "toxic", "lang"]].assign(words=[[w for w, _ in c] for c in counted], counts=[[n for _, n in c] for c in counted])

    rows = map_rows(texts, run, "doc_id long, toxic int, lang string, words array<string>, counts array<int>")
    return rows.groupBy("toxic", "lang", "words", "counts").agg(F.min("doc_id").alias("doc_id"))  # copies would make chance words telling


def telling_stems(sample: DataFrame, n_stems: int, min_documents: int) -> list[str]:
    """For each language the stems whose presence depends most on the toxic flag, by the chi-squared statistic.

    Of nested stems that the same number of documents have, the longest stands for all.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, str], list[int]] = {}
            for lang, toxic, own in zip(batch["lang"], batch["toxic"], batch["words"]):
                for stem in set().union(*map(stems, own)):
                    count = found.setdefault((lang, stem), [0, 0])
                    count[0] += 1
                    count[1] += toxic
            yield pd.DataFrame([(*key, *count) for key, count in found.items()], columns=["lang", "stem", "n", "toxic"])

    totals = sample.groupBy("lang").agg(F.count("*").alias("all_n"), F.sum("toxic").alias("all_toxic")).where("all_toxic > 0 and all_toxic < all_n")
    counts = map_rows(sample.select("lang", "toxic", "words"), run, "lang string, stem string, n long, toxic long")
    counts = counts.groupBy("lang", "stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= min_documents)
    longest = F.max_by("stem", F.struct(F.length("stem"), "stem")).alias("stem")
    counts = counts.groupBy("lang", F.substring("stem", 1, SHORTEST).alias("head"), "n", "toxic").agg(longest).join(F.broadcast(totals), "lang")  # one row for each language
    share = F.col("all_toxic") / F.col("all_n")
    gap = F.col("toxic") - F.col("n") * share
    chi = gap * gap / (share * (1 - share)) * (1 / F.col("n") + 1 / F.greatest(F.col("all_n") - F.col("n"), F.lit(1)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("chi"), "stem"))
    best = counts.withColumn("chi", chi).withColumn("place", place).where(F.col("place") <= n_stems)
    return sorted({row["stem"] for row in best.select("stem").collect()})


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, n_stems: int = 32, min_documents: int = 5, folds: int = 5) -> ToxicityChain:
    """Fit the chain on the labelled ones among ``docs``."""
    sample = stored(labelled_sample(docs, labels, max_rows), "toxicity-sample")
    chain = ToxicityChain(telling_stems(sample, n_stems, min_documents))
    if not chain.vocabulary:
        return chain

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = chain.densities([dict(zip(*own)) for own in zip(batch["words"], batch["counts"])])
            named = [[float(any(w.startswith(terms) for w in own)) for terms in CATEGORY_TERMS.values()] for own in batch["words"]]
            yield batch[["doc_id", "toxic"]].assign(named=named, x=list(x))

    rows = map_rows(sample, run, "doc_id long, toxic int, named array<double>, x array<double>").orderBy("doc_id", "toxic").toPandas()
    toxic = rows["toxic"].to_numpy(dtype=float)
    labels_of = np.column_stack([np.stack(rows["named"]) * toxic[:, None], toxic])
    return fit_chain(chain.vocabulary, np.stack(rows["x"]), labels_of, np.arange(len(rows)) % folds)


def category_probabilities(spark: SparkSession, chain: ToxicityChain) -> Callable[[str], Column]:
    """A function of a text column giving a struct with the probability of each category."""
    share_library(spark)

    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.predict(chain.features(texts.fillna("").tolist())), columns=list(CATEGORIES))

    return score


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Category probabilities of every document and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    score = category_probabilities(spark, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", score("text").alias("p"))
    return scored.select("doc_id", *(f"p.{c}" for c in CATEGORIES[:-1]), F.col("p.toxic").alias("toxic_probability"), (F.col("p.toxic") >= threshold).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that count as toxic, by a chain learned from the labelled ones among them."""
    score = category_probabilities(docs.sparkSession, learn_toxicity(docs, labels))
    return docs.where(score("text")["toxic"] < threshold)

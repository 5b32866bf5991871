"""Toxic documents by multiple-instance learning over their sentences.

Labels exist for documents only. Each sentence gets a probability from a
logistic model of its words; the document's is their noisy-or: toxic if any
sentence is. Trained on document labels, the model learns which sentences
carry them, and so can point at the offending ones.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import annotate, nested

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
# Word beginnings are features too: inflected and compounded insults share them.
BEGINNINGS = (4, 5, 6, 7)
# Labelled documents that a model is fitted on at most; each text is held on the driver.
TRAIN_ROWS = 8000
# Longest labelled document that is used for the fit, which bounds what the driver holds. All are scored whole.
TRAIN_CHARS = 20_000
LEAST_TEXTS, SURPRISE = 3, 24.0
EPOCHS, RATE, SHRINK = 300, 0.05, 1e-4
CACHED_WORDS = 500_000

Model = tuple[dict[str, float], float]


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def telling(texts: list[str], positive: np.ndarray) -> list[str]:
    """Features that stand in more positive texts than chance explains (by likelihood ratio)."""
    hits = Counter(f for t, hit in zip(texts, positive.tolist(), strict=True) if hit
                   for f in {f for w in set(WORD.findall(t.lower())) for f in features(w)})
    hits = {f: k for f, k in hits.items() if k >= LEAST_TEXTS}
    seen: Counter[str] = Counter()
    known: dict[str, list[str]] = {}
    for text in texts:
        words = set(WORD.findall(text.lower()))
        known |= {w: [f for f in features(w) if f in hits] for w in words if w not in known}
        seen.update({f for w in words for f in known[w]})
    rate, out = positive.mean(), []
    for f, k in hits.items():
        n = seen[f]
        if k > rate * n:
            ratio = k * np.log(k / (n * rate)) + ((n - k) * np.log((n - k) / (n * (1 - rate))) if n > k else 0)
            if 2 * ratio > SURPRISE:
                out.append(f)
    return sorted(out)


def train(texts: list[str], labels: list[int]) -> Model:
    """Weights by feature, and the bias, which holds for sentences that have any of the features.

    Sentences without them are clean, so length alone makes no text toxic.
    Without labels of both kinds there are no features and nothing is toxic.
    """
    positive = np.array(labels, bool)
    if positive.all() or not positive.any() or not (chosen := telling(texts, positive)):
        return {}, 0.0
    index = {f: i for i, f in enumerate(chosen)}
    of_word = {w: i for t in texts for w in set(WORD.findall(t.lower())) if (i := [index[f] for f in features(w) if f in index])}
    columns, sizes, docs = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text.lower()):
            if found := [i for w in set(WORD.findall(sentence)) if w in of_word for i in of_word[w]]:
                columns += found
                sizes.append(len(found))
                docs.append(d)
    column, doc = np.array(columns), np.array(docs)
    sentence = np.repeat(np.arange(len(doc)), sizes)
    # The last weight is the bias. Adam, over all rows at once.
    weights, first, second = (np.zeros(len(index) + 1) for _ in range(3))
    for step in range(1, EPOCHS + 1):
        score = np.bincount(sentence, weights[column], len(doc)) + weights[-1]
        clean = np.exp(-np.bincount(doc, np.logaddexp(0, score), len(texts)))
        pull = np.where(positive, -clean / np.maximum(1 - clean, 1e-12), 1.0)[doc] / (1 + np.exp(-score)) / len(texts)
        slope = np.append(np.bincount(column, pull[sentence], len(index)), pull.sum()) + SHRINK * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        weights -= RATE * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return {f: float(weights[i]) for f, i in index.items()}, float(weights[-1])


class WordScores(dict):
    """Summed weights of a word's features, None if it has none; worked out when first asked for."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        known = [self.weights[f] for f in features(word) if f in self.weights]
        self[word] = score = sum(known) if known else None
        return score


def sentence_scores(text: str, words: WordScores, bias: float) -> list[tuple[int, int, float]]:
    """Start, end and log-odds of each sentence that has any of the model's features."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals get longer; keep the places of the text
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    known = {w: s for w in set(WORD.findall(lower)) if (s := words[w]) is not None}
    out = []
    for m in SENTENCE.finditer(lower) if known else ():
        if found := [known[w] for w in set(WORD.findall(m[0])) if w in known]:
            out.append((m.start(), m.end(), bias + sum(found)))
    return out


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_rows: int = TRAIN_ROWS, max_chars: int = TRAIN_CHARS) -> Model:
    """Fit a model on at most max_rows labelled documents of at most max_chars characters, chosen by a hash of their id."""
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    # The ids and labels of a bounded sample: small enough to go to every executor.
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
            .where(F.length("text") <= max_chars).select(id_col, "text", "label").collect())
    rows.sort(key=lambda r: (r[0], r.text))
    return train([r.text for r in rows], [r.label for r in rows])


def score_documents(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Rows of docs as struct `row`, with `found`: score (0 to 1) and the sentences that are more likely toxic than not.

    A text without any of the model's features scores 0, as null and empty texts do.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, bias = held.value
        words = WordScores(weights)

        def compute(texts, before):
            out = []
            for text in texts:
                found = sentence_scores(text.decode(errors="replace"), words, bias)
                clean = np.exp(-np.logaddexp(0, [s for _, _, s in found]).sum()) if found else 1.0
                out.append((float(1 - clean), [(a, b) for a, b, s in found if s >= 0]))
            return out
        return compute

    return annotate(nested(docs), text_col, "score double, sentences array<struct<start:int,end:int>>", make)


def held_out(id_col: Column) -> Column:
    """A fifth of the documents, by checksum of the id, on which no model is fitted."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: score, prediction and offending sentences, by a model fitted outside the held-out fifth."""
    model = fit(docs, labels.where(~held_out(labels[id_col])), id_col)
    found = score_documents(docs.select(id_col, "text"), model)
    return found.select(F.col(f"row.{id_col}").alias(id_col), held_out(F.col(f"row.{id_col}")).alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def drop_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that are more likely clean than toxic, with their own columns.

    The model is fitted on `labelled`, the documents that the labels speak of.
    """
    model = fit(labelled, labels.where(~held_out(labels[id_col])), id_col, text_col)
    return score_documents(docs, model, text_col).where(F.col("found.score") < 0.5).select("row.*")

"""Secrets in texts: fixed patterns, and Markov models for what they miss.

Two models of the next character given the one before are trained on labelled
samples: random strings and ordinary identifiers. A string without spaces is
reported if the first explains it better by far.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import annotate, nested

# kind: pattern, group whose length counts, least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
KINDS = (*PATTERNS, "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Natural logarithm of how many times likelier random must be than ordinary.
MARGIN = 12.0
# Weight of the overall character frequencies in each model, as a number of characters.
PRIOR = len(ALPHABET)
SAMPLE_DOCS = 2000
FOUND = "spans array<struct<kind:string,start:int,end:int>>"


def compiled() -> dict[str, tuple[re.Pattern, int, int]]:
    """Patterns for whole runs. A run of hexadecimal digits that is too short never starts a longer one, so its length is in the pattern."""
    return {k: (re.compile(f"[0-9a-f]{{{n},}}" if k == "hex" else p, re.ASCII), g, n) for k, (p, g, n) in PATTERNS.items()}


def pattern_spans(text: str, patterns: dict) -> list[tuple[str, int, int]]:
    return [(kind, m.start(), m.end()) for kind, (pattern, group, least) in patterns.items()
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def train(samples: list[tuple[str, int]]) -> np.ndarray:
    """Log-likelihood ratio of each character after each (or at the start), random (1) against ordinary (0)."""
    counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET)))
    at = {c: i for i, c in enumerate(ALPHABET)}
    for text, label in samples:
        codes = [at[c] for c in text if c in at]
        np.add.at(counts[label], ([len(ALPHABET), *codes[:-1]][:len(codes)], codes), 1)
    # What follows a rare character is judged by how frequent each character is anywhere.
    overall = counts.sum(axis=1, keepdims=True) + 1
    counts += PRIOR * overall / overall.sum(axis=2, keepdims=True)
    rates = np.log(counts / counts.sum(axis=2, keepdims=True))
    return rates[1] - rates[0]


def likelihood_ratio(text: str, model: dict[str, float]) -> float:
    return sum(map(model.__getitem__, map("".join, zip("^" + text, text, strict=False))))


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(value, label): words of at most max_docs documents, and random strings made from their digests.

    Ids are chosen first, so only the texts of the sample are read for words.
    """
    chosen = docs.where(F.col(id_col).isNotNull()).select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(max_docs)
    some = docs.join(F.broadcast(chosen), id_col, "left_semi")
    words = some.select(F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-z0-9+/_=-]{6,}"), 0)).alias("w")).distinct()
    digest = F.sha2("w", 256)
    made = F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_"), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 20)))
    # Digests stand in the documents too; a word with many digits is no example of an ordinary one.
    ordinary = words.where(F.length(F.regexp_replace("w", "[^0-9]", "")) < 4)
    return ordinary.select(F.col("w").alias("value"), F.lit(0).alias("label")).union(
        ordinary.select(F.element_at(made, (F.pmod(F.xxhash64("w"), F.lit(4)) + 1).cast("int")), F.lit(1)))


def find_secrets(docs: DataFrame, samples: DataFrame, text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """Rows of docs as struct `row`, with `found.spans`: kind, start and end in characters, in order.

    samples: a bounded table of (value, label), label 1 for random strings.
    The models only add to what the patterns find. A null text is empty.
    """
    ratios = train([(r.value, r.label) for r in samples.select("value", "label").collect()])
    held = docs.sparkSession.sparkContext.broadcast(
        {a + b: float(ratios[i, j]) for i, a in enumerate(ALPHABET + "^") for j, b in enumerate(ALPHABET)})

    def make():
        patterns, model, order = compiled(), held.value, {k: i for i, k in enumerate(KINDS)}

        def compute(texts, before):
            out = []
            for text in (t.decode() for t in texts):
                spans = pattern_spans(text, patterns)
                taken = sorted((a, b) for _, a, b in spans)
                i = 0
                for m in CANDIDATE.finditer(text):
                    while i < len(taken) and taken[i][1] <= m.start():
                        i += 1
                    if (i == len(taken) or taken[i][0] >= m.end()) and likelihood_ratio(m[0], model) > margin:
                        spans.append(("random", m.start(), m.end()))
                out.append((sorted(spans, key=lambda s: (s[1], order[s[0]])),))
            return out
        return compute

    return annotate(nested(docs), text_col, FOUND, make)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: matches of each pattern, their digest, and all spans."""
    docs = docs.select(id_col, "text")
    spans = F.col("found.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_secrets(docs, labelled_samples(docs, id_col)).select(
        F.col(f"row.{id_col}").alias(id_col), *map(count, PATTERNS),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"), listed(spans).alias("spans"))

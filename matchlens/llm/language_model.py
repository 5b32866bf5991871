"""Log-probabilities of texts under a log-bilinear neural model, beside those of a count model.

The model predicts each word from the one before. Frequent words are units of
their own; the others fall into classes by how they end, and within its class a
word is as likely as its count says. A unit has one vector. The vector of the
word before, times a matrix, times that of a unit, plus its bias, is the unit's
score; softmax makes probabilities of them. So the probabilities of all words,
and one unknown word for each class, add up to one after any word.

Training is noise-contrastive: the model learns to tell pairs of the corpus
from pairs whose second unit is noise, drawn by frequency. Pairs are counted
over the whole corpus by Spark, at most one number for each pair of units. From
these counts the loss is worked out for all data and all possible noise at
once, with matrix products and no drawing.

Counts of the most frequent words go to every worker, as many as `head_words`
allows. The rare rest of each document meets its counts in a join; no such word
is frequent enough to make a large group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units: the end of a text, frequent words, classes of endings.
MODEL_WORDS, ENDINGS = 767, 256
UNITS = 1 + MODEL_WORDS + ENDINGS
# Words whose counts each worker holds at most, at 18 bytes each.
HEAD_WORDS = 1 << 18
WIDTH, STEPS, RATE, NOISE, SHRINK = 32, 300, 0.03, 20.0, 1e-7
# Text that a worker splits into words at once.
BYTES_AT_ONCE = 2 << 20
END = 0


def word_numbers(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of some texts, the number of each word in a row, and the words of each text."""
    split = [(t or b"").lower().split() for t in texts]
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(t) for t in split], np.int64)
    numbers = np.fromiter((known[w] for t in split for w in t), np.int64, lengths.sum())
    return list(known), numbers, lengths


def keys_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and class of ending of each word."""
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    ends = np.fromiter((xxhash.xxh3_64_intdigest(w[-3:]) % ENDINGS for w in words), np.int16, len(words))
    return keys, ends


def parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Rows whose values in a binary column add up to BYTES_AT_ONCE or little more; a longer value stands alone or ends its part."""
    for batch in batches:
        before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop > start:
                yield batch.slice(start, stop - start)


def word_counts(docs: DataFrame) -> DataFrame:
    """docs: (id, held_out, text). (word, ending, n, n_all): how often each word stands in the training texts, and in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            words, numbers, lengths = word_numbers(part.column("text").to_pylist())
            train = np.repeat(~np.array(part.column("held_out").to_pylist(), bool), lengths)
            keys, ends = keys_of(words)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ends), pa.array(np.bincount(numbers[train], minlength=len(words)).astype(np.int64)),
                                              pa.array(np.bincount(numbers, minlength=len(words)).astype(np.int64))], ["word", "ending", "n", "n_all"])

    return docs.mapInArrow(run, "word bigint, ending smallint, n bigint, n_all bigint").groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


@dataclass
class Counts:
    """What workers need to know of the corpus: its size, and the frequent words in order of their hashes."""

    tokens: int  # in the training texts, with their ends
    distinct: int
    ends: int
    words: np.ndarray
    n: np.ndarray
    unit: np.ndarray
    class_total: np.ndarray  # by unit: sum of count + 0.5 over a class and its unknown word; 1 for other units
    least: int  # words that occur as often as this in all texts are frequent

    @property
    def base_total(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)


def corpus_counts(docs: DataFrame, counts: DataFrame, head_words: int) -> Counts:
    """counts: as of `word_counts`. The frequent words are all above a count that no more than head_words reach."""
    ends = docs.where(~F.col("held_out")).count()
    by_size = counts.groupBy(F.floor(F.log2("n_all")).cast("int").alias("size")).agg(F.count("*").alias("words")).collect()
    size = max((r.size for r in by_size), default=0) + 1
    while (more := sum(r.words for r in by_size if r.size >= size - 1)) <= head_words and size > 0:
        size -= 1
    head = counts.where(F.col("n_all") >= 1 << size).select("word", "ending", "n").toPandas().sort_values("word")
    classes = counts.where("n > 0").groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("total"), F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    unit = 1 + MODEL_WORDS + head["ending"].to_numpy(np.int64)
    own = np.lexsort((head["word"], -head["n"]))[:MODEL_WORDS]
    own = own[head["n"].to_numpy()[own] > 0]
    total = np.ones(UNITS)
    total[1 + MODEL_WORDS:] = 0.5
    for r in classes:
        total[1 + MODEL_WORDS + r.ending] += r.total
    np.subtract.at(total, unit[own], head["n"].to_numpy()[own] + 0.5)
    unit[own] = 1 + np.arange(len(own))
    return Counts(sum(r.n for r in classes) + ends, sum(r.words for r in classes) + (ends > 0), ends, head["word"].to_numpy(np.int64),
                  head["n"].to_numpy(np.int64), unit.astype(np.uint16), total, 1 << size)


def encoded(docs: DataFrame, known: Counts) -> DataFrame:
    """For each document: its units, sums over its frequent words, and its rare words with their numbers.

    `head` sums log10(count + 0.5) over frequent words and the end, `named`
    over those that are units of their own.
    """
    held = docs.sparkSession.sparkContext.broadcast(known)
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        end = np.log10(known.ends + 0.5)
        for part in parts(batches, "text"):
            words, numbers, lengths = word_numbers(part.column("text").to_pylist())
            keys, ends = keys_of(words)
            at = np.minimum(np.searchsorted(known.words, keys), max(0, len(known.words) - 1))
            frequent = known.words[at] == keys if len(known.words) else np.zeros(len(keys), bool)
            unit = (1 + MODEL_WORDS + ends).astype(np.uint16)
            unit[frequent] = known.unit[at[frequent]]
            n = np.zeros(len(keys))
            n[frequent] = known.n[at[frequent]]
            weight = np.where(frequent, np.log10(n + 0.5), 0.0)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            units, log = unit[numbers], weight[numbers]
            stops = np.cumsum(lengths)
            head = np.bincount(doc, log, len(lengths)) + end
            named = np.bincount(doc, log * (units <= MODEL_WORDS), len(lengths)) + end
            seen = np.bincount(doc, (n > 0)[numbers], len(lengths)).astype(np.int64) + (known.ends > 0)
            rare = ~frequent[numbers]
            pairs, times = np.unique(np.stack([doc[rare], numbers[rare]]), axis=1, return_counts=True) if rare.any() else (np.empty((2, 0), np.int64), np.empty(0, np.int64))
            offsets = np.searchsorted(pairs[0], np.arange(len(lengths) + 1)).astype(np.int32)
            items = pa.StructArray.from_arrays([pa.array(keys[pairs[1]]), pa.array(times.astype(np.int64))], ["word", "times"])
            rows = [units[b - k:b].tobytes() for b, k in zip(stops.tolist(), lengths.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("held_out"), pa.array(lengths + 1), pa.array(rows, pa.binary()), pa.array(head), pa.array(named), pa.array(seen),
                 pa.ListArray.from_arrays(pa.array(offsets), items)], ["id", "held_out", "n_tokens", "units", "head", "named", "seen", "rare"])

    return docs.mapInArrow(run, f"id {id_type}, held_out boolean, n_tokens bigint, units binary, head double, named double, seen bigint, "
                                "rare array<struct<word:bigint,times:bigint>>")


def pairs_of(units: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Each unit of a text, its end included, and the unit before it; an end stands before the first."""
    own = np.frombuffer(units, np.uint16).astype(np.int64)
    return np.append(END, own), np.append(own, END)


def pair_counts(texts: DataFrame) -> np.ndarray:
    """How often each unit follows each other one in the training texts, over the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for part in parts(batches, "units"):
            before, after = map(np.concatenate, zip(*map(pairs_of, part.column(0).to_pylist()), strict=True))
            total += np.bincount(before * UNITS + after, minlength=len(total))
        code = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int32)), pa.array(total[code])], ["pair", "n"])

    found = texts.where(~F.col("held_out")).select("units").mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(UNITS * UNITS)
    out[found["pair"].to_numpy(int)] = found["n"]
    return out.reshape(UNITS, UNITS)


def train(pairs: np.ndarray, width: int = WIDTH, steps: int = STEPS, noise: float = NOISE) -> np.ndarray:
    """log10 of the probability of each unit after each other one, by a log-bilinear model fitted to the counts of pairs."""
    total = max(pairs.sum(), 1.0)
    share = (pairs.sum(0) + 0.1) / (pairs.sum(0) + 0.1).sum()
    real, drawn = pairs / total, noise * np.outer(pairs.sum(1) / total, share)
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, (len(pairs), width)), np.eye(width), np.log(share)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def scores() -> np.ndarray:
        vectors, matrix, bias = weights
        return vectors @ matrix @ vectors.T + bias

    offset = np.log(noise * share)
    for step in range(1, steps + 1):
        vectors, matrix, _ = weights
        is_real = 1 / (1 + np.exp(offset - scores()))
        pull = drawn * is_real - real * (1 - is_real)
        slopes = [pull @ vectors @ matrix.T + pull.T @ vectors @ matrix, vectors.T @ pull @ vectors, pull.sum(0)]
        for i, slope in enumerate(slopes):
            slope = slope + SHRINK * weights[i] * (i < 2)
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            weights[i] = weights[i] - RATE * (1 - step / (steps + 1)) * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-10)
    table = scores()
    table -= table.max(1, keepdims=True)
    return (table - np.log(np.exp(table).sum(1, keepdims=True))) / np.log(10)


def unit_scores(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """Rows of `encoded` with `modelled`, the log10 probability of their units, instead of the units."""
    held = texts.sparkSession.sparkContext.broadcast(table)
    kept = [c for c in texts.columns if c not in ("units", "rare")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held.value
        for part in parts(batches, "units"):
            sums = [float(table[pairs_of(u)].sum()) for u in part.column("units").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(sums, pa.float64())], [*kept, "modelled"])

    fields = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in kept)
    return texts.select(*kept, "units").mapInArrow(run, f"{fields}, modelled double")


def held_out(id_col: Column) -> Column:
    """A fifth of the documents, by checksum of the id, from which nothing is learnt."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_words: int = HEAD_WORDS) -> DataFrame:
    """Per document: tokens, known tokens, and log10 probabilities by word counts (base_score) and by the model (score).

    Tokens are words between ASCII white space, A-Z in lower case, and one end.
    Both models learn from the texts that are not held out. Null and empty
    texts have an end alone. Repeated rows count, and are scored, each for
    itself; rows without id are learnt from.
    """
    docs = docs.select(F.col(id_col).alias("id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    counts = word_counts(docs).checkpoint()
    known = corpus_counts(docs, counts, head_words)
    texts = encoded(docs, known).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    table = train(pair_counts(texts)) - np.log10(known.class_total)

    rare = texts.select("at", F.inline("rare")).join(counts.where(F.col("n_all") < known.least).select("word", "n"), "word")
    sums = rare.groupBy("at").agg(F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("tail"),
                                  F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("seen_rare"))
    tail = F.coalesce("tail", F.lit(0.0))
    return unit_scores(texts, table).join(sums, "at", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("seen") + F.coalesce("seen_rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("head") + tail - F.col("n_tokens") * float(np.log10(known.base_total))).alias("base_score"),
        (F.col("modelled") + F.col("head") - F.col("named") + tail).alias("score"))

"""Periodic runs in documents: stretches that repeat the same few words over and over.

Runs are found with a dictionary of basic factors. Every stretch of 1, 2, 4, 8
... words gets a number, equal for equal stretches; that of a length is the
pair of numbers of its halves. Where the next occurrences of neighbouring
stretches lie at one and the same distance, they form arithmetic progressions,
and the distance is the period of a run. A stretch at least as long as the
period has no nearer occurrence inside a run, so the first and last stretch of
such a row of neighbours give the run's exact ends.

Successors are looked for within twice the length of a stretch. Those farther
away than the length itself are left to the next length, where the same run
shows with exact ends; each run is thus reported once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import annotate, nested

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words of short documents that are searched together; a longer document is searched alone.
WORDS_AT_ONCE = 1 << 18

RUN = "struct<start:bigint,length:bigint,period:bigint>"
FOUND = f"n_words bigint, runs array<{RUN}>, collapsed string"


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys (ties by place), their numbers from 1 in that order, and whether a key equals the one before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.append(False, ranked[1:] == ranked[:-1])
    return order, np.cumsum(~same), same


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of each run in an array of word numbers, by start, then period.

    Only stretches that occur again are followed to the next length.
    """
    found, size = [np.empty((0, 3), np.int64)], 1
    places, keys, names = np.arange(len(words)), words.astype(np.int64), np.zeros(len(words), np.int64)
    while len(places):
        order, number, same = numbered(keys)
        place = places[order]
        # Next occurrence of each stretch, within twice its length.
        near = np.flatnonzero(same[1:] & (np.diff(place) <= 2 * size))
        start, gap = place[near], place[near + 1] - place[near]
        exact = (gap <= size) & (2 * gap > size)
        by_place = np.argsort(start[exact])
        start, gap = start[exact][by_place], gap[exact][by_place]
        if len(start):
            first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(gap) != 0)))
            last = np.append(first[1:], len(start)) - 1
            period = gap[first]
            length = start[last] - start[first] + size + period
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([start[first], length, period], 1)[long])
        again = same | np.append(same[1:], False)
        names[:] = 0
        names[place[again]] = number[again]
        places = np.sort(place[again])
        places = places[places + size < len(words)]
        places = places[names[places + size] > 0]
        keys = names[places] << 32 | names[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each of several documents, given as lists of words."""
    lengths = np.array([len(t) for t in texts])
    vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((vocabulary[w] for t in texts for w in t), np.int64, lengths.sum())
    # The same word counts as another one in each document, so no stretch occurs in two of them.
    runs = find_runs(np.repeat(np.arange(len(texts)), lengths) * len(vocabulary) + words)
    starts = np.cumsum(lengths) - lengths
    owner = np.searchsorted(starts + lengths, runs[:, 0], side="right")
    runs[:, 0] -= starts[owner]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat what a run began with, joined by one space."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, repeats in zip(words, np.cumsum(edges).tolist(), strict=False) if not repeats]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of docs as struct `row`, with `found`: number of words, runs by start and period, and the collapsed text.

    Words are separated by ASCII white space. A run has a smallest period, at
    least four times that length and six words. Null and empty texts have no
    words and no runs. Repeated rows are searched each for itself.
    """
    def make():
        def compute(texts, before):
            out, some, size = [], [], 0

            def search():
                for words, runs in zip(some, runs_of(some) if size else [np.empty((0, 3), int)] * len(some), strict=True):
                    out.append((len(words), list(map(tuple, runs.tolist())), collapsed(words, runs).decode()))

            for text in texts:
                words = text.split()
                if some and size + len(words) > WORDS_AT_ONCE:
                    search()
                    some, size = [], 0
                some.append(words)
                size += len(words)
            search()
            return out
        return compute

    return annotate(nested(docs), text_col, FOUND, make)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one of the shorter
    period. Documents without runs have nulls for the longest.
    """
    runs = F.col("found.runs")
    longest = F.element_at(F.array_sort(F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"]))), 1)
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    known = find_periodic_runs(docs.select(id_col, text_col), text_col).select(
        F.col(f"row.`{id_col}`").alias(id_col), F.size(runs).cast("bigint").alias("n_runs"),
        F.when(F.size(runs) > 0, longest).alias("longest"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    start, length, period = F.col("longest.start"), -F.col("longest.col1"), F.col("longest.period")
    return known.select(id_col, "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

"""Find benchmark passages in documents by Wu-Manber search over words.

Test strings are windows of consecutive benchmark words. A table says, for
each block of words, how far the search may shift without passing the end of
a test string; unknown blocks shift almost a whole window, so most of a clean
text is never looked at. A block that ends a test string leads to the bucket
of its test strings, which are compared word by word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import annotate, nested

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 13
BLOCK = 3
# Benchmark text that is searched for in one pass over the documents; about
# thirty times as much memory is used in each worker.
BYTES_PER_PASS = 4 << 20

FOUND = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


def words_of(text: bytes) -> tuple[bytes, ...]:
    """Words of a UTF-8 text: digits, letters and everything outside ASCII, with A-Z lower-cased."""
    return tuple(WORD.findall(text.lower()))


def search_tables(items: list[tuple[bytes, ...]], window: int = WINDOW) -> dict[int, tuple[int, dict, dict]]:
    """By length of test string: block length, shift of each block, bucket of each last block."""
    tables: dict[int, tuple[int, dict, dict]] = {}
    for n, words in enumerate(items):
        if not words:
            continue
        size = min(window, len(words))
        block, shifts, buckets = tables.setdefault(size, (min(BLOCK, size), {}, {}))
        known = set()
        for end in range(block, len(words) + 1):
            key, distance = words[end - block:end], max(0, size - end)
            shifts[key] = min(distance, shifts.get(key, distance))
            if not distance and (passage := words[end - size:end]) not in known:
                known.add(passage)
                buckets.setdefault(key, []).append((n, end))
    return tables


def occurrences(words: tuple[bytes, ...], items: list[tuple[bytes, ...]],
                tables: dict[int, tuple[int, dict, dict]]) -> Iterator[tuple[int, int, list[int]]]:
    """Start, end and items of each place in words where test strings occur."""
    for size, (block, shifts, buckets) in tables.items():
        unknown, end, compared = size - block + 1, size, {}
        while end <= len(words):
            key = words[end - block:end]
            shift = shifts.get(key, unknown)
            if shift:
                end += shift
                continue
            passage = words[end - size:end]
            if passage not in compared:
                compared[passage] = [n for n, stop in buckets[key] if items[n][stop - size:stop] == passage]
            if compared[passage]:
                yield end - size, end, compared[passage]
            end += 1


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Rows of docs as struct `row`, with `found`: n_words, spans of hit words, ids of the items found.

    An item with fewer words than the window is one test string; one without
    words is in no document. Null texts have no words. Items with the same id
    count once; an item without id marks words but is not listed. Repeated
    documents are judged each for itself.

    The benchmark reaches the workers in blocks of bounded size. Each further
    block is one more pass over the documents, which are checkpointed between.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / bytes_per_pass))
    rows = nested(docs)
    for k in range(passes):
        if k:
            rows = rows.checkpoint()
        ids: dict[tuple[bytes, ...], set[str]] = {}
        for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toLocalIterator():
            ids.setdefault(words_of(r.text.encode()), set()).update([r.id] if r.id is not None else [])
        known = spark.sparkContext.broadcast([(b" ".join(w), sorted(i)) for w, i in ids.items()])

        def make(known=known):
            texts = [tuple(w.split(b" ")) if w else () for w, _ in known.value]
            names = [i for _, i in known.value]
            tables = search_tables(texts, window)

            def compute(batch, before):
                out = []
                for n, text in enumerate(batch):
                    words, spans, hit = words_of(text), [], set()
                    for start, end, which in occurrences(words, texts, tables):
                        spans.append((start, end))
                        hit.update(which)
                    items_hit = {x for i in hit for x in names[i]}
                    if before:
                        spans += [(s["start"], s["end"]) for s in before[n]["spans"]]
                        items_hit.update(before[n]["items"])
                    out.append((len(words), merged(spans), sorted(items_hit)))
                return out
            return compute

        rows = annotate(rows, text_col, FOUND, make)
    return rows


def n_hit() -> Column:
    """Words of a document inside any passage found."""
    return F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(share: int = 20) -> Column:
    """At least one in `share` words of the document stems from the benchmark."""
    return (n_hit() > 0) & (n_hit() * share >= F.col("found.n_words"))


def passage_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: words, hit words, items found and their digest, and whether it is contaminated."""
    return find_passages(docs.select(id_col, "text"), items).select(
        F.col(f"row.{id_col}").alias(id_col), "found.n_words", n_hit().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return find_passages(docs, items).where(~is_contaminated()).select("row.*")

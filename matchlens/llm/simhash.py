"""SimHash near-duplicates by anchor points of a covering code.

Two blocks of 23 fingerprint bits are read as words of the binary Golay code,
whose codewords cover every word within 3 bits. The anchors are the pairs of
codewords. Each fingerprint has one home, the anchor within the covering
radius of both blocks, and visits every anchor within that radius plus the
threshold. The home of the smaller of two fingerprints that differ in no more
bits than the threshold is thus visited by the other, and they are compared
there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.components import connected_components

from .texts import annotate, nested

SHINGLE = 3
MAX_BITS = 2
GOLAY = 0xC75  # generator polynomial of the [23, 12] code
LENGTH, CHECK_BITS, RADIUS = 23, 11, 3
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64 bits: each set if it is set in over half the hashes of the word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[i:i + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words ^= ((words >> bit) & 1) * (GOLAY << (bit - CHECK_BITS))
    return words


def error_patterns(max_bits: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 0 to max_bits bits beyond the radius: the patterns in order of remainder, start and count of each remainder."""
    out = []
    for beyond in range(max_bits + 1):
        weights = range(RADIUS + 1) if not beyond else [RADIUS + beyond]
        patterns = np.array([sum(1 << b for b in c) for w in weights for c in combinations(range(LENGTH), w)], np.int64)
        rest = remainders(patterns)
        counts = np.bincount(rest, minlength=1 << CHECK_BITS)
        out.append((patterns[np.argsort(rest, kind="stable")], np.cumsum(counts) - counts, counts))
    return out


def codewords_near(words: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codewords that differ from each word by a pattern of the table, and the index of that word."""
    patterns, starts, counts = table
    rest = remainders(words)
    n = counts[rest]
    owner = np.repeat(np.arange(len(words)), n)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    return words[owner] ^ patterns[starts[rest][owner] + within], owner


def anchors(prints: np.ndarray, tables: list) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that each fingerprint visits (its home alone if tables has one entry), and the index of that fingerprint."""
    first, second = prints & (1 << LENGTH) - 1, prints >> LENGTH & (1 << LENGTH) - 1
    found = []
    for i, table in enumerate(tables):
        a, owner = codewords_near(first, table)
        for other in tables[:len(tables) - i]:
            b, pair = codewords_near(second[owner], other)
            found.append((a[pair] << LENGTH | b, owner[pair]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def at_anchors(prints: DataFrame, beyond: int) -> DataFrame:
    """prints: (fingerprint, doc). One row for each anchor within the covering radius plus `beyond` bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = error_patterns(beyond)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                anchor, owner = anchors(part.column(0).to_numpy(), tables)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), *part.take(pa.array(owner)).columns],
                                                 ["anchor", *batch.schema.names])

    return prints.mapInArrow(run, f"anchor bigint, fingerprint bigint, doc {prints.schema['doc'].dataType.simpleString()}")


def fingerprinted(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Rows of docs as struct `row`, with `found.fingerprint` as a signed 64-bit number."""
    def make():
        def compute(texts, before):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            return [(x,) for x in prints.view(np.int64).tolist()]
        return compute

    return annotate(nested(docs), text_col, "fingerprint bigint", make)


def components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """prints: (fingerprint, doc). Smallest doc that each distinct fingerprint reaches over links of max_bits or fewer.

    Equal fingerprints are one node from the start, so copies cost nothing
    here. Fingerprints whose docs are all null link to nothing.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc").alias("doc")).checkpoint()
    known = distinct.where("doc is not null")
    home, guest = at_anchors(known, 0).alias("h"), at_anchors(known, max_bits).alias("g")
    links = home.join(guest, (F.col("h.anchor") == F.col("g.anchor"))
                      & (F.col("h.fingerprint") < F.col("g.fingerprint"))
                      & (F.bit_count(F.col("h.fingerprint").bitwiseXOR(F.col("g.fingerprint"))) <= max_bits))
    labels = connected_components(links.select(F.col("h.doc").alias("src"), F.col("g.doc").alias("dst")))
    return distinct.join(labels, distinct.doc == labels.node, "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component")).checkpoint()


def near_duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: fingerprint in hexadecimal and the smallest id of its group of near-duplicates.

    Null and empty texts have fingerprint zero and are linked like any other.
    A row without id gets the component of its fingerprint. Repeated rows stay.
    """
    prints = fingerprinted(docs.select(id_col, text_col), text_col).select(
        F.col(f"row.{id_col}").alias("doc"), "found.fingerprint").checkpoint()
    return prints.join(components(prints), "fingerprint").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id, with its own columns.

    Of rows that share this id one stays. Rows without id all stay, as none
    can stand for the group.
    """
    found = fingerprinted(docs, text_col).select("row", "found.fingerprint", F.col(f"row.`{id_col}`").alias("doc"))
    groups = components(found.select("fingerprint", "doc")).select("fingerprint", F.col("component").alias("doc"))
    first = found.join(groups, ["fingerprint", "doc"], "left_semi").dropDuplicates(["doc"])
    return first.select("row.*").unionByName(docs.where(docs[id_col].isNull()))

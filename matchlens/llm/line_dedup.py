"""Drop lines that many documents share, without joining lines.

Counts of 128-bit line hashes are taken over all documents. The hashes at or
above the threshold go to shards, each with a minimal perfect hash that
indexes two compact arrays: a 64-bit fingerprint and the count. Documents look
their lines up in these arrays. Lines below the threshold are in no shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import perfect_hash
from .texts import annotate, nested

SPACE = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1 << 19
# A worker holds this many shards at once (about 13 bytes a key).
SHARDS_PER_PASS = 8


def key_of(line: bytes) -> bytes:
    """What makes two lines the same: no space at the ends, A-Z in lower case."""
    return line.strip(SPACE).lower()


def code_points(text: bytes) -> int:
    return len(text) - sum(0x80 <= b < 0xC0 for b in text)


def hashes(keys: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit hashes for each key."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").astype(np.uint64).reshape(-1, 2)


def line_counts(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """Documents (rows) that hold each line key, by the key's two hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                counts.update({key_of(x) for x in (text or b"").split(b"\n")})
            keys = [k for k in counts if (code_points(k) if min_chars > 1 else len(k)) >= min_chars]
            h = hashes(keys).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[:, 0]), pa.array(h[:, 1]), pa.array([counts[k] for k in keys], pa.int64())], ["a", "b", "n"])

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "a bigint, b bigint, n bigint")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def build_shards(counts: DataFrame, shards: int) -> DataFrame:
    """One row per shard: levels of the perfect hash, fingerprints and counts by index."""
    def run(group: pa.Table) -> pa.Table:
        keys = np.stack([group.column(c).to_numpy() for c in ("a", "b")], 1).view(np.uint64)
        levels = perfect_hash.build(keys)
        order = perfect_hash.lookup(levels, keys)
        prints, n = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint32)
        prints[order], n[order] = keys[:, 1], np.minimum(group.column("n").to_numpy(), 2**32 - 1)
        return pa.table({"shard": pa.array([group.column("shard")[0].as_py()], pa.int32()),
                         "levels": pa.array([[x.tobytes() for x in levels]], pa.list_(pa.binary())),
                         "prints": [prints.tobytes()], "counts": [n.tobytes()]})

    shard = F.pmod(F.col("a"), F.lit(shards)).cast("int").alias("shard")
    return counts.select(shard, "a", "b", "n").groupBy("shard").applyInArrow(
        run, "shard int, levels array<binary>, prints binary, counts binary")


def find_shared_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Rows of docs as struct `row`, with `found.drop`: for each line, whether min_docs or more rows share it.

    A null or empty text is one empty line. Keys shorter than min_chars code
    points are never dropped. Repeated rows count as documents of their own.
    The shards reach the workers in groups of bounded size; each further group
    is one more pass over the documents, which are checkpointed between.
    """
    spark = docs.sparkSession
    shared = line_counts(docs, text_col, min_chars).where(F.col("n") >= min_docs).checkpoint()
    shards = max(1, math.ceil(shared.count() / KEYS_PER_SHARD))
    built = build_shards(shared, shards).checkpoint()
    rows = nested(docs)
    for first in range(0, shards, SHARDS_PER_PASS):
        if first:
            rows = rows.checkpoint()
        some = built.where(F.col("shard").between(first, first + SHARDS_PER_PASS - 1)).collect()
        held = spark.sparkContext.broadcast(
            {r.shard: (list(map(bytes, r.levels)), bytes(r.prints), bytes(r.counts)) for r in some})

        def make(held=held):
            arrays = {k: ([np.frombuffer(x, np.uint8) for x in levels], np.frombuffer(prints, np.uint64), np.frombuffer(n, np.uint32))
                      for k, (levels, prints, n) in held.value.items()}

            def compute(batch, before):
                lines = [[key_of(x) for x in t.split(b"\n")] for t in batch]
                keys = hashes([k for doc in lines for k in doc])
                shard = keys.view(np.int64)[:, 0] % shards
                drop = np.array([x for doc in before for x in doc["drop"]] if before else [False] * len(keys))
                for k, (levels, prints, n) in arrays.items():
                    mine = np.flatnonzero(shard == k)
                    index = perfect_hash.lookup(levels, keys[mine])
                    ok = index >= 0
                    mine, index = mine[ok], index[ok]
                    drop[mine] |= (prints[index] == keys[mine, 1]) & (n[index] >= min_docs)
                out, at = [], 0
                for doc in lines:
                    own = drop[at:at + len(doc)]
                    out.append((len(doc), int(own.sum()), own.tolist()))
                    at += len(doc)
                return out
            return compute

        rows = annotate(rows, text_col, "n_lines bigint, n_dropped bigint, drop array<boolean>", make)
    return rows


def kept_text(text_col: str = "text") -> Column:
    """The text of the lines that stay, joined by line feeds; a null text that loses nothing stays null."""
    text = F.col(f"row.`{text_col}`")
    rest = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.get("found.drop", i))
    return F.when(F.col("found.n_dropped") == 0, text).otherwise(F.array_join(rest, "\n"))


def shared_line_report(docs: DataFrame, id_col: str = "doc_id", min_docs: int = 10) -> DataFrame:
    """Per document: lines, dropped lines and the digest of the text that stays."""
    return find_shared_lines(docs.select(id_col, "text"), min_docs=min_docs).select(
        F.col(f"row.{id_col}").alias(id_col), "found.n_lines", "found.n_dropped",
        F.sha2(F.coalesce(kept_text(), F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def drop_shared_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10) -> DataFrame:
    """The documents with their own columns, without the lines that min_docs or more of them share."""
    found = find_shared_lines(docs, text_col, min_docs)
    return found.select(*[(kept_text(c) if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])

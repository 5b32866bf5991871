"""Remove passages that also stand in an earlier document, by super-k-mers.

A passage is a window of consecutive words. The smallest hash of a few words
in a row inside a window is its minimiser. Neighbouring windows mostly share
it, and travel together as one packed string to the bucket of the minimiser;
equal windows have equal minimisers, so they meet. There the windows are
sorted, and every window but those of the smallest document id is marked.

A minimiser that is very frequent would fill its bucket. Counts of minimisers
by hash slot come first; windows from overfull slots travel one by one to
buckets of their own hash. Equal strings from one batch of documents are
settled before the shuffle, so that many copies send few strings. The rest
travels in parcels: the strings of many buckets in one compressed piece. They
are opened one part of the buckets at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby, islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .texts import ROWS_AT_ONCE, nested

WINDOW = 13
KMER = 3
DOCS_AT_ONCE = 2048
WORDS_AT_ONCE = 1 << 16
# Minimisers are counted by hash slot.
SLOTS = 1 << 17
# Text whose strings share a part of the buckets; they take about three times as much.
BYTES_PER_PART, LEAST_PARTS = 4 << 20, 64
# Strings of a part that may gather before equal ones are settled.
BYTES_GATHERED = 32 << 20
# Strings that a bucket may get beyond those of an average slot; about 200 bytes of memory each.
SLOT_LIMIT = 50_000


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def in_row(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each `size` consecutive values."""
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i:i + n])
    return out


def smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each `size` consecutive values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def pieces(words: list[bytes], window: int) -> Iterator[tuple[int, list[bytes]]]:
    """Parts of bounded length that hold every window once, with their first word's place."""
    for start in range(0, len(words) - window + 1, WORDS_AT_ONCE):
        yield start, words[start:start + WORDS_AT_ONCE + window - 1]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    return smallest(in_row(hashes, KMER), window - KMER + 1)


def runs(keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def overfull_slots(texts: DataFrame, limit: int, window: int) -> np.ndarray:
    """Slots of minimisers that share over `limit` strings more than the average slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0).to_pylist():
                for _, words in pieces((text or b"").split(), window):
                    keys = minimisers(word_hashes(words), window)
                    found.append(keys[runs(keys)[:-1]] % np.uint64(SLOTS))
            slot, n = np.unique(np.concatenate(found).astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], ["slot", "n"])

    # At most one row for each slot.
    counts = texts.mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    n = counts["n"].to_numpy()
    return counts["slot"].to_numpy()[n > limit + n.sum() / SLOTS].astype(np.uint64)


def arrow_fields(fields: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(fields))


def string_fields(doc_type: T.DataType) -> pa.Schema:
    return arrow_fields(f"bucket int, packed binary, doc {doc_type.simpleString()}, version bigint, start int, n int")


def packed_strings(docs: DataFrame, overfull: np.ndarray, window: int, parts: int) -> DataFrame:
    """docs: (text, doc, version). Parcels by part, of super-k-mers and of ranges settled already (packed is null)."""
    arrow = string_fields(docs.schema["doc"].dataType)

    def strings(words: list[bytes]) -> Iterator[tuple[int, bytes, int, int]]:
        for first, part in pieces(words, window):
            hashes = word_hashes(part)
            keys = minimisers(hashes, window)
            if len(overfull):
                alone = np.isin(keys % np.uint64(SLOTS), overfull)
                keys = np.where(alone, in_row(hashes, window), keys)
            bounds = runs(keys)
            text = b" ".join(part)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            starts = np.concatenate([[0], ends[:-1]])
            for key, a, b, i, j in zip((keys[bounds[:-1]] >> np.uint64(33)).tolist(), starts[bounds[:-1]].tolist(),
                                       (ends[bounds[1:] + window - 2] - 1).tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield key, text[a:b], first + i, j - i

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE).sort_by("doc")
                seen: dict[bytes, object] = {}
                out: list[tuple] = []
                for text, doc, version in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    settled = None
                    for key, packed, start, n in strings((text or b"").split()):
                        if seen.setdefault(packed, doc) == doc:
                            out.append((key, packed, doc, version, start, n))
                        elif settled and settled[4] + settled[5] == start:
                            settled[5] += n
                        else:
                            settled = [version >> 1, None, doc, version, start, n]
                            out.append(settled)
                if out:
                    yield from parcels(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow))

    def parcels(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        part = rows.column(0).to_numpy().astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        rows, bounds = rows.take(pa.array(order)), runs(part[order])
        press = zstandard.ZstdCompressor()
        sent = [press.compress(rows.slice(a, b - a).serialize()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(part[order][bounds[:-1]]), pa.array(sent, pa.binary())], ["part", "parcel"])

    return docs.mapInArrow(run, "part bigint, parcel binary").repartition(parts, "part").sortWithinPartitions("part")


def repeated(strings: list[tuple], window: int) -> Iterator[tuple]:
    """strings of one bucket: (packed, doc, version, start). Ranges of windows that a smaller doc has too."""
    windows = []
    for k, (packed, doc, _, _) in enumerate(strings):
        starts = [0, *(i + 1 for i, c in enumerate(packed) if c == 32)]
        ends = [*(i - 1 for i in starts[1:]), len(packed)]
        windows += [(packed[a:b], doc, k, i) for i, (a, b) in enumerate(zip(starts, ends[window - 1:], strict=False))]
    windows.sort()
    text, least, found = None, None, []
    for window_text, doc, k, i in windows:
        if window_text != text:
            text, least = window_text, doc
        elif doc != least:
            found.append((k, i))
    found.sort()
    run = None
    for k, i in found:
        if run and run[0] == k and run[2] == i:
            run[2] += 1
        else:
            if run:
                yield (*strings[run[0]][1:3], strings[run[0]][3] + run[1], run[2] - run[1])
            run = [k, i, i + 1]
    if run:
        yield (*strings[run[0]][1:3], strings[run[0]][3] + run[1], run[2] - run[1])


def settled(strings: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """The strings by bucket without those that a smaller doc has too, and the latter."""
    rows = pa.concat_batches(strings).sort_by([(c, "ascending") for c in ("bucket", "packed", "doc")])
    text, doc = rows.column("packed"), rows.column("doc")
    same = pc.fill_null(pc.equal(text[1:], text[:-1]), False).to_numpy(zero_copy_only=False)
    least = np.arange(len(rows))
    least[1:][same] = 0
    again = pc.or_(pc.is_null(text), pc.not_equal(doc, doc.take(pa.array(np.maximum.accumulate(least)))))
    return rows.filter(pc.invert(again)), rows.filter(again)


def repeated_windows(parcels: DataFrame, doc_type: T.DataType, window: int) -> DataFrame:
    """Ranges (doc, version, start, n) of windows that also start in a document with a smaller id."""
    fields = f"doc {doc_type.simpleString()}, version bigint, start int, n int"
    arrow, packed = arrow_fields(fields), string_fields(doc_type)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for part, parcel in zip(*batch.columns, strict=True):
                yield part.as_py(), pa.ipc.read_record_batch(pa.py_buffer(press.decompress(parcel.as_buffer())), packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parcels in groupby(opened(batches), itemgetter(0)):
            strings, size, most = [], 0, BYTES_GATHERED
            for _, parcel in parcels:
                strings.append(parcel)
                size += parcel.nbytes
                if size > most:
                    rest, found = settled(strings)
                    yield found.select(arrow.names)
                    strings, size, most = [rest], rest.nbytes, 2 * rest.nbytes + BYTES_GATHERED
            rest, found = settled(strings)
            yield found.select(arrow.names)
            yield from compared(rest)

    def compared(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Ranges of windows that different strings of a bucket share."""
        sizes = np.diff(runs(rows.column("bucket").to_numpy()))
        rows, sizes = rows.filter(pa.array(np.repeat(sizes > 1, sizes))), sizes[sizes > 1]
        strings = zip(*(rows.column(c).to_pylist() for c in ("packed", "doc", "version", "start")), strict=True)
        out = [found for n in sizes.tolist() for found in repeated(list(islice(strings, n)), window)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), arrow, strict=True)], schema=arrow)

    return parcels.mapInArrow(run, fields)


def squeezed(docs: DataFrame, text_col: str) -> DataFrame:
    """Rows of docs as struct `row` without the text, which is compressed beside it, and the text's checksum `version`."""
    rows = nested(docs).select("row", F.col(f"row.`{text_col}`").alias("text"))
    rows = rows.select(F.col("row").withField(f"`{text_col}`", F.lit(None).cast("string")).alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("version", T.LongType()), T.StructField("text", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), pa.array(map(crc32, texts), pa.int64()), pa.array(map(press.compress, texts))], schema=arrow)

    return rows.mapInArrow(run, schema)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    slot_limit: int = SLOT_LIMIT) -> DataFrame:
    """Rows of docs as struct `row`, its text null, with n_words, n_removed and `kept`, the kept words joined by one space.

    A word goes if it is covered by a window whose words also start in a
    document with a smaller id. Null texts have no words. Rows with the same
    id take nothing from each other. A row without id loses nothing and takes
    nothing from others.
    """
    keys = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("doc"),
                       F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("version")).where("doc is not null")
    size = keys.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    overfull = overfull_slots(keys.select("text"), slot_limit, window)
    parcels = packed_strings(keys, overfull, window, max(LEAST_PARTS, size // BYTES_PER_PART))
    marks = (repeated_windows(parcels, keys.schema["doc"].dataType, window)
             .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "n")).alias("marks")))
    rows = squeezed(docs, text_col)
    rows = rows.join(marks, (F.col(f"row.`{id_col}`") == marks.doc) & (rows.version == marks.version), "left").select("row", "text", "marks")
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("n_words bigint, n_removed bigint, kept string")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, out = whole.slice(at, ROWS_AT_ONCE), []
                for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                    words = press.decompress(text).split()
                    keep = np.ones(len(words), bool)
                    for m in found or []:
                        keep[m["start"]:m["start"] + m["n"] + window - 1] = False
                    kept = list(compress(words, keep.tolist())) if found else words
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *(pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), list(arrow)[1:], strict=True))], schema=arrow)

    return rows.mapInArrow(run, schema)


def repeated_passage_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: words, removed words and the digest of the kept words."""
    return remove_repeated(docs.select(id_col, "text"), id_col).select(
        F.col(f"row.{id_col}").alias(id_col), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

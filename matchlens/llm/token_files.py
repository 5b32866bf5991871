"""Documents as token ids in segment files with Elias-Fano coded boundaries.

A segment holds the ids of consecutive documents as one array, and the ends
of the documents as a growing sequence: the low bits of each end packed side
by side, the high bits in unary as a bit array. The end of document i follows
from the place of the i-th set bit, which sampled ranks lead to. That takes
about two bits more for a document than the low bits alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .word_tokens import WordTokenizer

TOKENS_PER_SEGMENT = 1 << 18
DOCS_PER_SEGMENT = 1 << 14
BYTES_PER_SAMPLE = 64
# Text that one task encodes: large, as it then meets most words again.
BYTES_PER_TASK = 48 << 20
# Rows that move to Python at once. Each batch is held on both sides, and twice while its buffers grow.
ROWS_PER_BATCH = 500


def pack_ends(ends: np.ndarray) -> tuple[int, bytes, bytes]:
    """Number of low bits, low bits and high bits of a non-decreasing sequence."""
    low_bits = max(0, int(ends[-1] // len(ends)).bit_length() - 1) if len(ends) else 0
    low = (ends[:, None] >> np.arange(low_bits)) & 1
    high = np.zeros((int(ends[-1]) >> low_bits) + len(ends) if len(ends) else 0, np.uint8)
    high[(ends >> low_bits) + np.arange(len(ends))] = 1
    return low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes()


class Ends:
    """Random access to packed ends by select over the high bits."""

    def __init__(self, low_bits: int, low: bytes, high: bytes):
        self.low_bits, self.low, self.high = low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self.high)
        # Set bits before each sampled byte: 32 bits for every 512 of the array.
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), BYTES_PER_SAMPLE), dtype=np.int64))
                                      if len(ones) else []]).astype(np.uint32)

    def select(self, i: np.ndarray) -> np.ndarray:
        """Place of the i-th set bit (from 0) for each i."""
        sample = np.searchsorted(self.before, i, side="right") - 1
        out = np.empty(len(i), np.int64)
        for s in np.unique(sample):
            mine = sample == s
            start = int(s) * BYTES_PER_SAMPLE
            places = np.flatnonzero(np.unpackbits(self.high[start:start + BYTES_PER_SAMPLE]))
            out[mine] = start * 8 + places[i[mine] - int(self.before[s])]
        return out

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """End of each document i: the number of ids up to and with it."""
        i = np.asarray(i, np.int64)
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).astype(np.int64)
        return (self.select(i) - i << self.low_bits) | (low << np.arange(self.low_bits)).sum(axis=1)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents, in ascending order of id, and write their segments to path.

    tokenizer is the JSON of a word-based tokenizer; end_id closes each
    document. A null text is empty. Rows without id come first; rows with the
    same id are in order of text.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = (f"part int, segment int, start bigint, n_tokens bigint, doc_ids array<{id_type}>, "
              "id_bytes int, ids binary, low_bits int, low binary, high binary")
    arrow = to_arrow_schema(T.StructType.fromDDL(fields))
    held = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(held.value)
        size, end = encoder.id_bytes, encoder.packed([end_id])
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        names, ids, n = [], [], 0

        def closed() -> pa.RecordBatch:
            low_bits, low, high = pack_ends(np.cumsum([len(x) // size for x in ids]))
            row = (part, segment, start, n, names, size, b"".join(ids), low_bits, low, high)
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(doc)
                ids.append(encoder.encode(text or "") + end)
                n += len(ids[-1]) // size
                if n >= TOKENS_PER_SEGMENT or len(ids) >= DOCS_PER_SEGMENT:
                    yield closed()
                    segment, start = segment + 1, start + n
                    names, ids, n = [], [], 0
        if names:
            yield closed()

    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    encoded = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
               .repartitionByRange(-(-size // BYTES_PER_TASK) or 1, "doc").sortWithinPartitions("doc", "text").mapInArrow(run, fields))
    conf, rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(rows)
    conf.set(rows, str(ROWS_PER_BATCH))
    try:
        encoded.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(rows, usual)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents from segment files: id, ids of all documents before it, number of ids, CRC-32 of the ids as 32-bit integers."""
    segments = spark.read.parquet(path)
    totals = sorted((r.part, r.n) for r in segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before = {part: int(n) for (part, _), n in zip(totals, np.cumsum([0, *(n for _, n in totals)]), strict=False)}
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    fields = f"{id_col} {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    arrow = to_arrow_schema(T.StructType.fromDDL(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one segment at a time; a batch can hold those of many files
                row = batch.slice(i, 1).to_pylist()[0]
                ends = Ends(row["low_bits"], row["low"], row["high"])[np.arange(len(row["doc_ids"]))]
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                first = before[row["part"]] + row["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], arrow.field(0).type), pa.array(first + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    schema=arrow)

    return segments.select("part", "start", "doc_ids", "id_bytes", "ids", "low_bits", "low", "high").mapInArrow(run, fields)

"""Byte-level BPE through a sentencepiece model written from the vocabulary.

A rank file lists byte strings in the order of their merges. Each byte becomes
one printable character, so every string is a piece of a sentencepiece BPE
model; its score is the negative rank, so the earliest merge wins. The text is
split by the vocabulary's pattern first and each part encoded for itself.
"""

from __future__ import annotations

import base64
import struct
from array import array

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .texts import annotate, nested

# The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED = 300_000

# One character for each byte: itself where it is printable Latin-1, else one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = [b for b in range(256) if b not in PRINTABLE]
CHARACTER = {b: chr(b if b in PRINTABLE else 256 + OTHERS.index(b)) for b in range(256)}
BYTE = {ord(c): b for b, c in CHARACTER.items()}


def read_ranks(lines: bytes) -> list[bytes]:
    """The byte strings of a rank file (base64, space, rank), by rank."""
    ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines.splitlines()))
    if [r for r, _ in ranks] != list(range(len(ranks))):
        raise ValueError("ranks must count from 0 without gaps")
    return [token for _, token in ranks]


def varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def field(number: int, value: int | float | bytes) -> bytes:
    """A protocol-buffer field: an integer, a 32-bit float, or bytes."""
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def model_of(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks; the id after them stands for unknown."""
    normal, unknown, bpe = 1, 2, 2
    text = "".join(CHARACTER[b] for b in range(256))
    pieces = [field(1, t.decode("latin-1").translate(text).encode()) + field(2, float(-rank)) + field(3, normal) for rank, t in enumerate(tokens)]
    pieces.append(field(1, b"<unk>") + field(2, 0.0) + field(3, unknown))
    trainer = field(3, bpe) + field(4, len(pieces)) + field(40, len(tokens))
    normalizer = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, p) for p in pieces) + field(2, trainer) + field(3, normalizer)


class ByteBpe:
    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(PATTERN)
        self.text = "".join(CHARACTER[b] for b in range(256))
        known = self.pieces.get_piece_size() - 1
        self.bytes_of = [self.pieces.id_to_piece(i).translate(BYTE).encode("latin-1") for i in range(known)]
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        found = self.pattern.findall(text)
        if len(self.parts) > CACHED:
            self.parts.clear()
        if new := [p for p in set(found) if p not in self.parts]:
            mapped = [p.encode().decode("latin-1").translate(self.text) for p in new]
            self.parts.update(zip(new, (array("I", ids).tobytes() for ids in self.pieces.encode(mapped, num_threads=1)), strict=True))
        return b"".join(map(self.parts.__getitem__, found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids)))


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Rows of docs as struct `row`, with `found`: ids as 32-bit little-endian bytes and the bytes decoded from them.

    ranks_path is a rank file that the driver can read. A null text is empty.
    """
    with open(ranks_path, "rb") as f:
        held = docs.sparkSession.sparkContext.broadcast(model_of(read_ranks(f.read())))

    def make():
        codec = ByteBpe(held.value)

        def compute(texts, before):
            encoded = [codec.encode(t.decode()) for t in texts]
            return [(ids, codec.decode(ids)) for ids in encoded]
        return compute

    return annotate(nested(docs), text_col, "ids binary, decoded binary", make)


def encoding_report(docs: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document: number of tokens, digest of the ids and of the decoded bytes."""
    return encode_documents(docs.select(id_col, "text"), ranks_path).select(
        F.col(f"row.{id_col}").alias(id_col), (F.octet_length("found.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.decoded", 256).alias("decoded_sha256"))

"""Encoding with a word-based, byte-level tokenizer, each distinct word once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer

from .byte_bpe import CHARACTER

CACHED = 500_000  # words, and as many runs; most words of a large task are then split once
# Letters that normalisation keeps as they are but for lower case, digits and
# plain marks: their runs are encoded apart. An apostrophe can join letters.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!-&(-/:-@\[-`{-~"
PLAIN = re.compile(f"[{LETTERS}0-9{MARKS}]+")
RUNS = re.compile(f"[{LETTERS}]+|[0-9]|[{MARKS}]+")


class Kept(dict):
    """Ids by text, made when first asked for. Starts anew when full."""

    def __init__(self, ids_of: Callable[[str], bytes]):
        super().__init__()
        self.ids_of = ids_of

    def __missing__(self, text: str) -> bytes:
        ids = self.ids_of(text)
        if len(self) >= CACHED:
            self.clear()
        self[text] = ids
        return ids


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space, as the tokenizer itself gives them."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Two bytes hold an id if the vocabulary is small enough.
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.code = "H" if self.id_bytes == 2 else "I"
        # Runs need neither normalising nor splitting, so they go to the merges at once, as byte characters.
        self.merges = self.tokenizer.model
        self.characters = "".join(CHARACTER[b] for b in range(256))
        self.words, self.runs = Kept(self.word_ids), Kept(self.run_ids)

    def run_ids(self, run: str) -> bytes:
        """Ids of a run of letters, a digit or a run of marks."""
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(self.characters)
        return self.packed([t.id for t in self.merges.tokenize(run)])

    def packed(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            return b"".join(map(self.runs.__getitem__, RUNS.findall(word.lower())))
        return self.packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian integers. No token spans white space, so words are encoded each for itself."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

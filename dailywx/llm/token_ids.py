"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Both encoders give the ids that the library gives, as little-endian unsigned 32-bit integers, in a fraction of its time.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import unicodedata
from collections.abc import Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a Python worker remembers; at about 200 bytes each.
REMEMBERED = 600_000
#: Runs of white space from this length on are too much for the fast way.
LONG_SPACE = 500_000
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Letters, and ASCII punctuation that is never part of a contraction or a word.
RUNS = re.compile(r"[^\W\d_]+|[!-&(-/:-@\[-^`{-~]+")
#: How byte-level tokenizers cut a text before they merge bytes.
BYTE_LEVEL_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class LibraryEncoder:
    """The tokenizer itself, for texts that hold the string of a special token or need the library otherwise."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            self.spec = json.load(file)
        self.special = re.compile("|".join(re.escape(x["content"]) for x in self.spec["added_tokens"]) or "(?!)")

    @functools.cached_property
    def library(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_file(self.path)

    def library_ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class ByteEncoder(LibraryEncoder):
    """For byte-level vocabularies that keep white space."""

    def __init__(self, path: str):
        super().__init__(path)
        spec = self.__dict__.pop("spec")
        special = {x["content"] for x in spec["added_tokens"]}
        as_byte = _printable_bytes()
        ranks = {bytes(map(as_byte.get, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_CUTS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        return [
            self.library_ids(x) if self.special.search(x) or self._has_long_space(x)
            else np.array(self.encoding.encode_ordinary(x), "<u4").tobytes()
            for x in texts
        ]

    @staticmethod
    def _has_long_space(text: str) -> bool:
        """Looks at one character in LONG_SPACE, and around those that are white space."""
        return any(
            text[at].isspace() and re.compile(r"\s*").match(text, at).end() - at + len(text[:at]) - len(text[:at].rstrip()) >= LONG_SPACE
            for at in range(LONG_SPACE - 1, len(text), LONG_SPACE)
        )


class WordEncoder(dict, LibraryEncoder):
    """For vocabularies that ignore case and white space: a word has the same ids in any text, so it is encoded once.

    Runs of letters go straight to the merge table.  Digits, apostrophes and other signs, and texts with other white
    space than spaces and line feeds, take the tokenizer's whole way.
    """

    def __init__(self, path: str):
        dict.__init__(self)
        LibraryEncoder.__init__(self, path)
        del self.spec
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)  # for single words, which are no special tokens in other case
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.shown = {b: c for c, b in _printable_bytes().items()}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and unicodedata.is_normalized("NFC", word):
            letters = word if word.isascii() else "".join(map(self.shown.get, word.encode()))
            found = self.model.tokenize(letters)
            ids = struct.pack(f"<{len(found)}I", *[x.id for x in found])
        elif len(runs := RUNS.findall(word)) > 1 and sum(map(len, runs)) == len(word):
            ids = b"".join([self[x] for x in runs])
        else:
            ids = self._encode(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        # A capital sigma has two lower-case forms; the tokenizer must choose.
        return [
            self.library_ids(x) if "\u03a3" in x or OTHER_SPACE.search(x) or self.special.search(x)
            else b"".join([self[p] for p in x.lower().split()])
            for x in texts
        ]


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each worker process and file."""
    return ByteEncoder(path)


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and file."""
    return WordEncoder(path)

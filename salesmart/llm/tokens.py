"""Encode whole texts with a public word-end BPE tokenizer, several times faster than text by text.

Such a tokenizer never joins tokens over white space, so a text's ids are those of its words
in a row, and each distinct word is encoded once. Nearly all of the tokenizer's time goes into
normalising and aligning; words of plain Latin-1 characters are split here by the tokenizer's
own pattern and go to its BPE model directly. All other words take the whole tokenizer.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from salesmart.llm.words import gathered, words_of

#: Words, and parts of words, that a worker process remembers, about 200 bytes each.
CACHED = 150_000
#: Splits a lower-case Latin-1 word as the tokenizer's own pattern does.
LATIN_PIECES = re.compile("[a-zªµºß-öø-ÿ]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
#: Characters beyond Latin-1, white space other than ASCII's and special tokens.
NOT_PLAIN = re.compile("[^\x00-\x1b -\x84\x86-\x9f¡-\xff]|<\\|")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Known(dict):
    """The values that a function gave for the first ``CACHED`` keys; frequent ones come early."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) < CACHED:
            self[key] = value
        return value


@lru_cache(maxsize=1)
def loaded(load: Callable, path: str):
    """``load(path)``, kept until a worker process turns to another vocabulary."""
    return load(path)


def word_ids(path: str) -> Known:
    """Maps a UTF-8 word to its ids as little-endian unsigned 32-bit numbers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    model, letters = tokenizer.model, byte_letters()

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def piece(text: str) -> bytes:
        plain = text.isascii() and text.isprintable()
        written = text if plain else text.encode().decode("latin-1").translate(letters)
        return packed([t.id for t in model.tokenize(written)])

    pieces = Known(piece)

    def encode(word: bytes) -> bytes:
        text = word.decode()
        if NOT_PLAIN.search(text):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(pieces.__getitem__, LATIN_PIECES.findall(text.lower())))

    return Known(encode)


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids begin and end."""
    words = words_of(texts)
    known = list(map(loaded(word_ids, path).__getitem__, words.distinct.to_pylist()))
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    lengths = sizes[words.codes]
    ids = np.frombuffer(b"".join(known), "<u4")[gathered((np.cumsum(sizes) - sizes)[words.codes], lengths)]
    return ids, np.concatenate([[0], np.cumsum(lengths)])[words.bounds]

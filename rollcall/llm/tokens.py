"""Byte-level BPE: texts to token ids and back to the bytes they came from.

Each task encodes whole texts with the tiktoken library and a local rank file.
Long texts are cut first, at places where the split pattern ends a match
whatever stands around them, so the ids are those of the uncut text while the
library only ever holds a piece of it.  Decoding joins the tokens' raw bytes;
it never passes through strings, so ids that end within a character survive.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.llm.words import give_back

# The split pattern that belongs to the rank files of the GPT-2 family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are cut into pieces of about this many characters.
PIECE = 1 << 17
# A blank after anything but white space begins a new match, and so does a word after a full-width mark.
_BREAK = re.compile(r"(?<=\S)(?= )|(?<=[\u3001\u3002\uff01\uff0c\uff1a\uff1b\uff1f])(?=[^\W_])")
# White space too long for the split pattern's look-ahead, which is a single match but for its last character.
_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{65536,}")


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(i) for token, i in pairs})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in parts of at least ``size`` characters that can be encoded one by one."""
    begin = 0
    while len(text) - begin > size and (cut := _BREAK.search(text, begin + size)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def token_ids(text: str, ranks: bytes, pattern: str = SPLIT) -> Iterator[list[int]]:
    """The text's ids in consecutive parts."""
    own, begin = encoding(ranks, pattern), 0
    for run in _WHITE.finditer(text):
        # The last character belongs to what follows, if anything does.
        end = run.end() - (run.end() < len(text))
        yield from map(own.encode_ordinary, pieces(text[begin:run.start()]))
        yield encoding(ranks, r"\s+").encode_ordinary(text[run.start():end])
        begin = end
    yield from map(own.encode_ordinary, pieces(text[begin:]))


def encode(text: Column, ranks: bytes, pattern: str = SPLIT) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers, the form of a token file.

    Special tokens have no meaning in a text: their strings are encoded like any
    other.  A null or empty text gives no ids (an empty binary value).
    """
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        give_back()
        return pa.array((b"".join(np.array(part, "<u4").tobytes() for part in token_ids(t.as_py() or "", ranks, pattern))
                         for t in texts), pa.binary())

    return ids(text)


def decode(ids: Column, ranks: bytes, pattern: str = SPLIT) -> Column:
    """The bytes that ids made by ``encode`` stand for (null: empty)."""
    @F.arrow_udf("binary")
    def content(packed: pa.Array) -> pa.Array:
        own = encoding(ranks, pattern)
        give_back()
        return pa.array((own.decode_bytes(np.frombuffer(p.as_py() or b"", "<u4").tolist())
                         for p in packed), pa.binary())

    return content(ids)


def token_count(ids: Column) -> Column:
    """Number of ids in a value made by ``encode``."""
    return (F.octet_length(ids) / 4).cast("long")

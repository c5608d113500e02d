"""Byte-level BPE encoding and decoding with tiktoken and a local vocabulary file.

Token ids travel between Spark and Python as one binary value per text: the ids as
little-endian unsigned 32-bit integers. ``ids_array`` turns that into an array column.

Null texts count as empty and have no ids. Repeated rows, ties and other columns do not
matter, because every text is encoded by itself.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the public byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded part by part.
PART_CHARS = 200_000
#: White space, as the split pattern knows it, in runs too long for its look-ahead.
LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{PART_CHARS},}}")


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file's bytes, to be sent to the executors with the functions below."""
    with open(path, "rb") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in JSON vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the code
    points from 256 on, in ascending order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from a rank file or from the JSON file of the same vocabulary."""
    if vocabulary.lstrip()[:1] != b"{":
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
    tokenizer = json.loads(vocabulary)
    letters, special = byte_letters(), {t["content"] for t in tokenizer["added_tokens"]}
    return {
        bytes(letters[c] for c in token): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if token not in special
    }


@lru_cache(maxsize=4)
def encoding(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=token_ranks(vocabulary), special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where a match of the split pattern always ends.

    That is before a space that follows an ASCII letter: no match holds a letter and a
    later space. Encoding the parts gives the same ids as encoding the whole text.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and not (text[cut - 1].isascii() and text[cut - 1].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode_text(text: str | None, vocabulary: bytes) -> bytes:
    if not text:
        return b""
    encode, start, ids = encoding(vocabulary).encode_ordinary, 0, []
    for space in LONG_SPACE.finditer(text) if len(text) >= PART_CHARS else ():
        # The run is one match, but for its last character if more text follows.
        end = space.end() - (space.end() < len(text))
        ids += [encode(part) for part in safe_parts(text[start : space.start()])]
        ids.append(encoding(vocabulary, r"(?s:.+)").encode_ordinary(text[space.start() : end]))
        start = end
    ids += [encode(part) for part in safe_parts(text[start:])]
    return b"".join(np.array(part, dtype="<u4").tobytes() for part in ids)


def decode_ids(packed: bytes | None, vocabulary: bytes) -> bytes:
    return encoding(vocabulary).decode_bytes(np.frombuffer(packed or b"", dtype="<u4").tolist())


def encode(text: Column, vocabulary: bytes) -> Column:
    """Binary column: the packed token ids of a whole text, without special tokens."""

    def encode_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(t, vocabulary) for t in texts], dtype=object)

    return F.pandas_udf(encode_batch, "binary")(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """Binary column: the raw bytes that packed token ids stand for."""

    def decode_batch(packed: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(p, vocabulary) for p in packed], dtype=object)

    return F.pandas_udf(decode_batch, "binary")(ids)


def round_trip(text: Column, vocabulary: bytes) -> Column:
    """Struct of the packed token ids (``ids``) of a text and the bytes that they stand for (``decoded``)."""

    def both(texts: pd.Series) -> pd.DataFrame:
        ids = [encode_text(t, vocabulary) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [decode_ids(packed, vocabulary) for packed in ids]}, dtype=object)

    return F.pandas_udf(both, "ids binary, decoded binary")(text)


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def ids_array(ids: Column) -> Column:
    """``array<int>`` column of packed token ids, for consumers that want numbers."""

    def unpack(packed: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(p or b"", dtype="<u4").astype("int32") for p in packed], dtype=object)

    return F.pandas_udf(unpack, "array<int>")(ids)

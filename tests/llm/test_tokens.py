"""Token ids against the tokenizers library, round trips, and the laws of packing."""

from __future__ import annotations

import hashlib
import os
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import byte_bpe, packing
from starloom.llm.runs import token_round_trip, vocabulary_file
from tests.llm.conftest import TEXTS


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def test_ids_equal_the_tokenizers_library(tokenizer, name):
    vocabulary = byte_bpe.read_vocabulary(vocabulary_file(name))
    for text in [*TEXTS.values(), "it's  two   spaces \n\n 3½ ² 漢字 🙂 <|endoftext|> é"]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert byte_bpe.encode_text(text, vocabulary) == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("after", ["", "x", " x", "é  "])
def test_long_white_space_is_encoded_like_any_other(after):
    vocabulary = byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken"))
    text = "a b" + " \n\t" * 70_000 + after
    ids = byte_bpe.encoding(vocabulary).encode_ordinary(text)
    assert byte_bpe.encode_text(text, vocabulary) == struct.pack(f"<{len(ids)}I", *ids)
    longest = "\n" * 2_000_000 + after
    packed = byte_bpe.encode_text(longest, vocabulary)
    assert byte_bpe.encoding(vocabulary).decode(struct.unpack(f"<{len(packed) // 4}I", packed)) == longest


def test_parts_encode_like_the_whole():
    encode = byte_bpe.encoding(byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken"))).encode_ordinary
    text = "a b  c1 2 3\n d!! e   f it's " * 30
    parts = list(byte_bpe.safe_parts(text, 7))
    assert "".join(parts) == text and len(parts) > 20
    assert [i for p in parts for i in encode(p)] == encode(text)


def test_decoding_gives_the_text_back(docs):
    vocabulary = byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken"))
    ids = docs.select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    for row in ids.select("text", byte_bpe.decode(F.col("ids"), vocabulary).alias("back")).collect():
        assert bytes(row["back"]).decode() == (row["text"] or "")


@pytest.mark.parametrize("mixture", [None, {"s0": 1.0, "s1": 3.0}])
def test_every_token_is_packed_once(docs, repeated, tokenizer, mixture):
    vocabulary = byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.json"))
    pieces = packing.pack(docs.unionByName(repeated), vocabulary, mixture, length=64).collect()
    sequences = defaultdict(list)
    for p in pieces:
        ids = [*tokenizer.encode(TEXTS[p["doc_id"]] or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert p["doc_tokens"] == len(ids)
        assert bytes(p["ids"]) == struct.pack(f"<{p['length']}I", *ids[p["start"] : p["start"] + p["length"]])
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    copies = [*TEXTS, 1, 1, 3, 3, 6, 6]
    total = sum(len(tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids) + 1 for i in copies)
    assert sum(p["length"] for p in pieces) == total
    sizes = []
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and parts[0][0] == 0
        sizes.append(sum(n for _, n in parts))
    assert sum(s < 64 for s in sizes) <= 1 and max(sizes) == 64


def test_windows_hold_the_target_mixture():
    plan = packing.send_plan({"a": 100, "b": 300, None: 50}, {"a": 1, "b": 1})
    assert plan[:2] == [("a", 0.0, 100.0, 0.0, 200.0), ("b", 0.0, 100.0, 0.0, 200.0)]
    assert plan[2:] == [("b", 100.0, 300.0, 200.0, 400.0), (None, 0.0, 50.0, 400.0, 450.0)]


def test_an_empty_table_gives_no_pieces(no_docs):
    assert packing.pack(no_docs, byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.json"))).count() == 0


def test_round_trip_digests(spark, docs, no_docs, tmp_path):
    """Ids of the whole table against tiktoken, encoded once for each text."""
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = token_round_trip(spark, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("both(text") == 1
    plain = byte_bpe.encoding(byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken")))
    for r in found.collect():
        text = TEXTS[r["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected = len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        assert tuple(r)[1:] == expected
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_round_trip(spark, f"{tmp_path}/none").count() == 0

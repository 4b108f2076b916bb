"""Byte-level BPE: whole texts to token ids and back, over Arrow batches.

The vocabulary is a rank file: one line for each token, its bytes in base64 and its rank. Every
byte stands for one printable character while merging (`byte_characters`); decoding reverses that
table and joins the bytes of all tokens first, so a character whose bytes are split over several
tokens comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sprintlens.llm.pieces import worker_encoder

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Texts encoded together.
TEXTS_AT_ONCE = 256


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives `token`: what merging by smaller ranks leaves of it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, len(ranks) * 2) for a, b in zip(parts, parts[1:])]
        i = pairs.index(min(pairs))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that gives each token its rank as id; no text counts as a special token."""
    characters = byte_characters()
    shown = lambda token: "".join(characters[b] for b in token)
    merges = [
        tuple(map(shown, _halves(token, ranks)))
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    vocabulary = {shown(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id, by reversing the byte table; ids without a token have none."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = tokenizer.get_vocab()
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, number in vocabulary.items():
        table[number] = bytes(byte_of[c] for c in token)
    return table


def encode_texts(
    texts: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text", offsets: bool = False
) -> DataFrame:
    """`key` and `ids` (array<int>) of every row of `texts`; a null text counts as empty.

    With `offsets`, also `starts` and `ends` (array<int>): the characters of the text that each
    token covers; tokens that share a split character all cover it. Repeated rows stay repeated,
    other columns are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    source = texts.select(texts[key].alias("key"), texts[text].alias("text"))
    types = f"{key} {dict(texts.dtypes)[key]}, ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = Tokenizer.from_str(shared.value) if offsets else None
        encoder = worker_encoder(shared.value, True)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                strings = [x or "" for x in part.column(1).to_pylist()]
                if offsets:
                    found = own.encode_batch(strings, add_special_tokens=False)
                    lists = [pa.array([x.ids for x in found], pa.list_(pa.int32()))]
                    lists += [
                        pa.array([[y[k] for y in x.offsets] for x in found], pa.list_(pa.int32()))
                        for k in (0, 1)
                    ]
                else:
                    lists = [_as_lists(encoder.encode(strings))]
                names = [key, "ids", "starts", "ends"]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], names[: 1 + len(lists)])

    return source.mapInArrow(encode, types + ", starts array<int>, ends array<int>" * offsets)


def _as_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends), values)


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer, key: str = "doc_id") -> DataFrame:
    """`key`, `ids` and `decoded` (binary) of every row: the bytes of its tokens, joined."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                # The bytes of all tokens, one after another, and where each text begins.
                tokens = table.take(part.column(1).flatten())
                ends = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1]
                sizes = np.concatenate([[0], np.cumsum(part.column(1).value_lengths().to_numpy())])
                texts = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(ends[sizes]), tokens.buffers()[2]]
                )
                columns = [part.column(0), part.column(1), texts.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [key, "ids", "decoded"])

    types = f"{key} {dict(encoded.dtypes)[key]}, ids array<int>, decoded binary"
    return encoded.select(key, "ids").mapInArrow(decode, types)


def digest_encoding(decoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of tokens and SHA-256 of the ids (little-endian 32 bits) and of the decoded bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, texts = batch.column(1), batch.column(2)
            ends = lists.offsets.to_numpy()
            ids = np.asarray(lists.values.to_numpy(zero_copy_only=False), "<u4")
            hashes = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
            columns = [
                batch.column(0),
                pa.array(np.diff(ends), pa.int64()),
                pa.array(hashes, pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in texts.to_pylist()], pa.string()),
            ]
            names = [key, "n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays(columns, names)

    types = f"{key} {dict(decoded.dtypes)[key]}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return decoded.mapInArrow(digest, types)


def document_encodings(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again and give the digests of both.

    `ranks_file` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = tokenizer_from_ranks(read_ranks(path))
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return digest_encoding(decode_ids(encode_texts(documents, tokenizer), tokenizer))

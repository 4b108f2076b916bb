"""Packing documents into training sequences of bounded length: hierarchical best fit.

Every partition encodes its documents and packs them best-fit, longest first. Sequences that are
nearly full stay; the others go on as items to the next round, where fewer tasks pack them into
each other, until one small task has packed the last of them or hardly any fit together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sprintlens.llm.pieces import worker_encoder
from sprintlens.session import new_run_folder

SEQUENCE_TOKENS = 2048
# Part of a sequence from which on it counts as full.
NEARLY_FULL = 0.998
# Underfull sequences packed by one task of a later round.
ITEMS_PER_TASK = 100_000
# Rounds end when more than this part of the underfull sequences is left. Two sequences that are more
# than half full never fit together, and a task leaves at most one that is not, so little is lost.
STALLED = 0.99
TEXTS_AT_ONCE = 256
# Words in a generation of the encoder's memory; two take some 250 MB.
KNOWN_WORDS = 500_000

PIECES = "doc_id {}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and place in it of every item, and what each bin holds. No length exceeds `capacity`.

    Items come longest first, equal ones in their given order, each into the fullest bin that
    still takes it.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room for exactly r more tokens
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            k, room = len(used), capacity
            used.append(0)
        bins[i], places[i] = k, used[k]
        used[k] += length
        with_room[room - length].append(k)
        rooms |= 1 << (room - length)
    return bins, places, np.array(used, np.int64)


def _sequence_numbers(level: int) -> int:
    """First number for the sequences of this task, its own at every level."""
    return (level << 56) + (TaskContext.get().partitionId() << 32)


def pack_locally(documents: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int) -> DataFrame:
    """Encode all texts and pack the pieces of each partition; a row for each piece."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer.to_str())
    types = PIECES.format(dict(documents.dtypes)["doc_id"])
    names = [x.split()[0] for x in types.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(shared.value, False, KNOWN_WORDS)
        end = np.array([end_id], "<u4").tobytes()
        keys: list[pa.Array] = []
        rows: list[tuple[int, int, int, int, int]] = []
        n = 0
        for batch in batches:
            keys.append(batch.column(0))
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(1).slice(first, TEXTS_AT_ONCE).to_pylist()
                for ids in encoder.encode([x or "" for x in texts]):
                    ids += end
                    for k in range(0, len(ids), 4 * capacity):
                        part = ids[k : k + 4 * capacity]
                        rows.append((n, k // 4 // capacity, k // 4, len(part) // 4, zlib.crc32(part)))
                    n += 1
        if rows:
            document, piece, start, length, crc = np.array(rows, np.int64).T
            bins, places, _ = best_fit(length, capacity)
            columns = [
                pa.chunked_array(keys).combine_chunks().take(pa.array(document)),
                pa.array(piece.astype(np.int32)),
                *map(pa.array, (start, length, crc, bins + _sequence_numbers(0), places)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select(documents["doc_id"].alias("doc_id"), "text").mapInArrow(pack, types)


def pack_sequences(sequences: DataFrame, capacity: int, level: int, tasks: int) -> DataFrame:
    """Pack whole sequences (sequence_id, used) into each other; where each of them begins."""

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat([pd.DataFrame({"sequence_id": [], "used": []}, dtype=np.int64), *frames])
        items = items.sort_values("sequence_id")
        bins, places, used = best_fit(items["used"].to_numpy(np.int64), capacity)
        yield pd.DataFrame({
            "sequence_id": items["sequence_id"],
            "into": bins + _sequence_numbers(level),
            "shift": places,
            "total": used[bins] if len(bins) else bins,
        })

    dealt = sequences.repartition(tasks, "sequence_id")
    return dealt.mapInPandas(pack, "sequence_id long, into long, shift long, total long")


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
    nearly_full: float = NEARLY_FULL,
) -> DataFrame:
    """Pack all texts of `documents` (doc_id, text) into sequences of at most `capacity` tokens.

    A document is its ids and `end_id`; only longer ones are cut, into pieces of `capacity` tokens
    and a last one. Returns for each piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset in the sequence, without gaps.

    A null text counts as empty, a null doc_id is a document like others, and so is a repeated
    row. Other columns are left out; an empty table gives no rows. Each round is written to the
    shared folder, so a lost executor repeats only its own part.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "packing")
    pack_locally(documents, tokenizer, end_id, capacity).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    moved = pieces.groupBy("sequence_id").agg(F.sum("length").alias("total"))
    moved = moved.select("sequence_id", F.col("sequence_id").alias("into"), F.lit(0).cast("long").alias("shift"), "total")
    level, before = 0, None
    while True:
        # `moved`: where every first sequence lies now. Only underfull ones are packed again.
        moved.write.parquet(f"{folder}/moved-{level}")
        moved = spark.read.parquet(f"{folder}/moved-{level}")
        open_ones = moved.where(F.col("total") < int(nearly_full * capacity))
        open_ones = open_ones.select(F.col("into").alias("sequence_id"), F.col("total").alias("used")).distinct()
        count = open_ones.count()
        if count <= 1 or (before is not None and (before <= ITEMS_PER_TASK or count > STALLED * before)):
            break
        level, before = level + 1, count
        again = pack_sequences(open_ones, capacity, level, -(-count // ITEMS_PER_TASK))
        again = again.select(
            F.col("sequence_id").alias("into"),
            F.col("into").alias("_into"),
            F.col("shift").alias("_shift"),
            F.col("total").alias("_total"),
        )
        moved = moved.join(again, "into", "left").select(
            "sequence_id",
            F.coalesce("_into", "into").alias("into"),
            (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift"),
            F.coalesce("_total", "total").alias("total"),
        )
    return pieces.join(moved.select("sequence_id", "into", "shift"), "sequence_id").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.col("into").alias("sequence_id"),
        (F.col("offset") + F.col("shift")).alias("offset"),
    )


def word_tokenizer(path: str | None = None) -> Tokenizer:
    """The tokenizer at `path`, by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    return Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), word_tokenizer())

"""Removal of passages that an earlier document already has, found by difference-cover anchors.

Hashing every window of 13 words would move more data than the texts themselves. Of every 7
positions only 0, 1 and 3 are anchors, with a hash of the 7 words that begin there. These three
residues differ by every number modulo 7, so two equal windows share at least one anchor at the
same place inside them, wherever they stand. Only windows around a shared anchor are then extended
to their full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.words import chunks, window_hashes, word_hashes

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of an array of longs and where each list begins; null is empty."""
    column = column.cast(pa.large_list(pa.int64())).fill_null([])
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])


def _per_text(counts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Number, first and end word of every text."""
    ends = np.cumsum(counts).tolist()
    return zip(range(len(ends)), [0, *ends], ends)


def _batch(names: list[str], ids: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each hash, with the id of its document."""
    owner = np.repeat(np.array(ids, np.int64), [len(x) for x in hashes])
    values = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(owner)], names)


def anchors(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """anchor and doc_id: the distinct anchor hashes of every document."""
    length = window - PERIOD + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for rows, data, offsets in chunks(batch.column(1)):
                words, *_, counts = word_hashes(data, offsets)
                hashes = window_hashes(words, length)
                found, ids = [], []
                for i, first, end in _per_text(counts):
                    if end - first >= window:
                        at = np.arange(first, end - length + 1)
                        own = hashes[at[np.isin((at - first) % PERIOD, COVER)]]
                        found.append(np.unique(own))
                        ids.append(keys[rows.start + i])
                yield _batch(["anchor", "doc_id"], ids, found)

    return documents.select("doc_id", "text").mapInArrow(find, "anchor long, doc_id long")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """`rows` (key, doc_id) whose key occurs in more than one document, with the smallest as `first`."""
    own = Window.partitionBy(key)
    marked = rows.withColumns({"first": F.min("doc_id").over(own), "_last": F.max("doc_id").over(own)})
    return marked.where("first < _last").drop("_last")


def windows_at(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """passage and doc_id: hashes of the windows that hold an anchor listed in `found`.

    documents: doc_id, text, found; what follows is not read.
    """
    length = window - PERIOD + 1

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            known, starts = _lists(batch.column(2))
            for rows, data, offsets in chunks(batch.column(1)):
                words, *_, counts = word_hashes(data, offsets)
                short, full = window_hashes(words, length), window_hashes(words, window)
                found, ids = [], []
                for i, first, end in _per_text(counts):
                    row = rows.start + i
                    own = known[starts[row] : starts[row + 1]].view(np.uint64)
                    if end - first < window or not len(own):
                        continue
                    hit = np.isin(short[first : end - length + 1], own)
                    hit &= np.isin(np.arange(len(hit)) % PERIOD, COVER)
                    before = np.concatenate([[0], np.cumsum(hit)])
                    near = before[PERIOD:] > before[:-PERIOD]
                    found.append(np.unique(full[first : end - window + 1][near]))
                    ids.append(keys[row])
                yield _batch(["passage", "doc_id"], ids, found)

    return documents.mapInArrow(extend, "passage long, doc_id long")


def without_passages(documents: DataFrame, window: int = WINDOW, layout: bool = False) -> DataFrame:
    """doc_id, text, n_words, n_removed: `text` without the words of windows listed in `repeated`.

    documents: doc_id, text, repeated and columns to keep. The other words are joined by one blank;
    with `layout`, the white space around them stays.
    """

    types = "doc_id long, text string, n_words long, n_removed long"
    types += "".join(f", `{name}` {kind}" for name, kind in documents.dtypes[3:])
    names = ["doc_id", "text", "n_words", "n_removed", *documents.columns[3:]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, starts = _lists(batch.column(2))
            for rows, data, offsets in chunks(batch.column(1)):
                words, begin, end_at, counts = word_hashes(data, offsets)
                keep = np.ones(len(words), bool)
                full = window_hashes(words, window)
                last_kept, removed = [], np.zeros(len(counts), np.int64)
                for i, first, end in _per_text(counts):
                    row = rows.start + i
                    own = known[starts[row] : starts[row + 1]].view(np.uint64)
                    if len(own) and end - first >= window:
                        hit = np.isin(full[first : end - window + 1], own)
                        change = np.zeros(end - first + 1, np.int64)
                        change[: len(hit)] += hit
                        change[window : window + len(hit)] -= hit
                        keep[first:end] = np.cumsum(change[:-1]) == 0
                        removed[i] = end - first - keep[first:end].sum()
                    if removed[i] < end - first:
                        last_kept.append(end - 1 - int(keep[first:end][::-1].argmax()))
                inside = np.zeros(len(data) + 1, np.int32)
                if layout:
                    # A removed word takes the white space up to the next word or the end along.
                    text_end = np.repeat(offsets[1:], counts)
                    after = np.minimum(np.append(begin[1:], len(data)), text_end)
                    np.add.at(inside, begin[~keep], 1)
                    np.add.at(inside, after[~keep], -1)
                    chosen = np.cumsum(inside[:-1]) == 0
                else:
                    # Kept words, and one byte after each as a blank but for the last of a text.
                    np.add.at(inside, begin[keep], 1)
                    np.add.at(inside, end_at[keep], -1)
                    chosen = np.cumsum(inside[:-1]) > 0
                    keep[last_kept] = False
                    blanks = end_at[keep]
                    chosen[blanks] = True
                    data = data.copy()
                    data[blanks] = 0x20
                sizes = np.concatenate([[0], np.cumsum(chosen)])[offsets]
                texts = pa.LargeStringArray.from_buffers(
                    len(counts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[chosen])
                )
                columns = [batch.column(0)[rows], texts.cast(pa.string()), pa.array(counts), pa.array(removed)]
                columns += [x[rows] for x in batch.columns[3:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.mapInArrow(cut, types)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW, layout: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every word covered by `window` words that also stand in a document with a smaller id.

    Returns doc_id, text (the words kept, joined by one blank, or with `layout` by the white space
    they had), n_words and n_removed for every row of `documents` (doc_id, text). Windows are judged
    on the texts as given.

    A null text counts as empty. A row with a null doc_id keeps its text and removes none elsewhere.
    Rows that repeat an id do not count as earlier for each other. Of the other columns, those in
    `keep` follow the result.
    """
    # Both joins below take the same columns, and so the texts from one and the same shuffle.
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].alias("text"), *keep)
    named = texts.where("doc_id is not null")
    found = _shared(anchors(named, window), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("found"))
    passages = _shared(windows_at(named.join(found, "doc_id").select("doc_id", "text", "found", *keep), window), "passage").where("doc_id > first")
    repeated = passages.groupBy("doc_id").agg(F.collect_list("passage").alias("repeated"))
    none = F.lit(None).cast("array<long>").alias("repeated")
    return without_passages(named.join(repeated, "doc_id", "left").select("doc_id", "text", "repeated", *keep), window, layout).union(
        without_passages(texts.where("doc_id is null").select("doc_id", "text", none, *keep), window, layout)
    )


def document_remainders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest of the text."""
    left = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

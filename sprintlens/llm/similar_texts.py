"""Join of documents whose sets of word shingles overlap, by partition-enumeration signatures.

Sets fall into bands of similar size. Two sets of a band that are similar enough differ in at most
k shingles. The shingle domain is cut into more partitions than k differences can spoil, each
partition into a few parts, and every selection of all parts but one gives a signature, so two such
sets share at least one. Sets that share a signature are compared by short sketches that never
overstate their distance, and what passes is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlens.llm.groups import connected_components, meeting_places, runs
from sprintlens.llm.words import chunks, mix, window_hashes, word_hashes
from sprintlens.session import new_run_folder, temporary_folders

SHINGLE = 4
# By default, sets link when 100 * intersection >= SIMILARITY * union.
SIMILARITY = 85
SKETCH_BITS = 2048
# Below this similarity, parts hold so few shingles that many are empty, and a selection of empty parts
# is a signature that unrelated sets share. Narrower bands and more spare partitions prevent that.
LOOSE = 85
# Texts that one task compares, at most; longer ones count as one for so many characters.
TEXTS, LONG_TEXT = 4096, 4096


def most_differences(sizes: np.ndarray | int, similarity: int = SIMILARITY) -> np.ndarray | int:
    """Largest number of elements in only one of two similar sets, by the sum of their sizes."""
    return (100 - similarity) * sizes // (100 + similarity)


def size_bands(most: int, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """First and last size of every band up to size `most`. Similar sets are in the same or the next."""
    bands, first = [], 1
    step = 100 * similarity if similarity < LOOSE else similarity**2
    while first <= most:
        last = max(first, first * 10_000 // step)
        bands.append((first, last))
        first = last + 1
    return bands


def signatures(shingles: np.ndarray, bands: list[tuple[int, int]], similarity: int = SIMILARITY) -> np.ndarray:
    """Signatures of one set of distinct, sorted shingle hashes; `bands` must cover its size."""
    size = len(shingles)
    own = next(i for i, (_, last) in enumerate(bands) if size <= last)
    joined = [own]
    if own + 1 < len(bands) and 100 * size >= similarity * bands[own + 1][0]:
        joined.append(own + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    out = []
    for band in joined:
        k = most_differences(2 * bands[band][1], similarity)
        salt = np.uint64(band + 1 << 40)
        if k == 0:
            out.append(mix(sums[-1:] + salt))
            continue
        # One difference may fall into a partition and still leave a selection of its parts whole.
        # `spare` more partitions than needed allow to leave out those with an empty selection.
        needed = k // 2 + 1
        spare = needed // (4 if similarity < LOOSE else 10)
        partitions, parts = needed + spare, 3 if k < 12 else 2
        cells = partitions * parts
        edges = (np.arange(1, cells, dtype=np.uint64) << np.uint64(32)) // np.uint64(cells) << np.uint64(32)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
        cell = np.diff(sums[at]).reshape(partitions, parts)
        count = np.diff(at).reshape(partitions, parts)
        chosen = cell.sum(1, keepdims=True) - cell
        empty = count.sum(1, keepdims=True) == count
        number = np.arange(cells, dtype=np.uint64).reshape(partitions, parts)
        values = mix(chosen + mix(number + salt))
        out.append(values.ravel() if empty.any(1).sum() > spare else values[~empty])
    return np.concatenate(out)


def sketch(shingles: np.ndarray) -> bytes:
    """For every bit, whether an odd number of shingles fall on it.

    Each element that only one of two sets has flips one bit, so sketches differ in no more bits
    than sets in elements.
    """
    bits = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(bool)).tobytes()


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; shorter texts are one shingle."""
    for _, data, offsets in chunks(texts):
        words, *_, counts = word_hashes(data, offsets, lower=True)
        hashes = window_hashes(words, length)
        end = 0
        for n in counts.tolist():
            first, end = end, end + n
            if n >= length:
                yield np.unique(hashes[first : end - length + 1])
            else:
                yield window_hashes(words[first:end], n) + np.uint64(n) if n else words[:0]


def describe_sets(documents: DataFrame, length: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, set_id, sketch and signatures of every document.

    set_id is a hash of the whole set, null if empty. Signatures are null where the same task has
    given them for an equal set before.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: list[tuple[int, int]] = []
        seen: set[int] = set()
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sizes, ids, sketches, lists = [], [], [], []
                for own in shingle_sets(batch.column(1), length):
                    size = len(own)
                    sizes.append(size)
                    if not size:
                        ids.append(None), sketches.append(None), lists.append(None)
                        continue
                    if not bands or bands[-1][1] < 4 * size:
                        bands = size_bands(4 * size, similarity)
                    total = mix(own * np.uint64(0xA24BAED4963EE407)).sum(keepdims=True) + np.uint64(size)
                    number = int(mix(total).view(np.int64)[0])
                    ids.append(number)
                    sketches.append(sketch(own))
                    lists.append(None if number in seen else signatures(own, bands, similarity).view(np.int64))
                    seen.add(number)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                        pa.array(sketches, pa.binary()), pa.array(lists, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "sketch", "signatures"],
                )

    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, sketch binary, signatures array<long>"
    )


def _joined(group: pd.DataFrame, similarity: int, linked: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """For every row of a group, the first row that links reach.

    Rows link if their sizes and sketches allow it and, if given, `linked` confirms it. One row at a
    time is compared with those that it is not joined with yet, the closest first, so a group of many
    copies takes few comparisons and little memory.
    """
    sizes, side = group["n_shingles"].to_numpy(), group["side"].to_numpy()
    sketches = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)
    roots = np.arange(len(group))
    for i in np.flatnonzero(side < 2).tolist():
        apart = roots != roots[i]
        if side[i] == 0:
            apart[:i] = False
        else:
            apart &= side == 2
        apart &= 100 * np.minimum(sizes, sizes[i]) >= similarity * np.maximum(sizes, sizes[i])
        others = np.flatnonzero(apart)
        if not len(others):
            continue
        far = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.int64)
        near = far <= most_differences(sizes[others] + sizes[i], similarity)
        others = others[near][np.argsort(far[near], kind="stable")]
        if linked is None:
            same = np.append(roots[others], roots[i])
            roots[np.isin(roots, same)] = same.min()
            continue
        while len(others):
            first, others = int(others[0]), others[1:]
            if linked(i, first):
                one, other = sorted((roots[i], roots[first]))
                roots[roots == other] = one
                others = others[roots[others] != one]
    return roots


def _links(rows: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a = np.concatenate([x for x, _ in rows] or [np.zeros(0, np.int64)])
    b = np.concatenate([x for _, x in rows] or [np.zeros(0, np.int64)])
    return pd.DataFrame({"a": a, "b": b})


def _possible_links(task: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """Links that join all sets of a group whose sketches are close, directly or over others."""
    task = task.sort_values(["leader", "set_id"], ignore_index=True)
    found = []
    for group in runs(task["leader"].to_numpy()):
        ids, roots = task["set_id"].to_numpy()[group], _joined(task.iloc[group], similarity)
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        found.append((ids[moved], ids[roots[moved]]))
    return _links(found)


def _true_links(task: pa.Table, length: int, similarity: int) -> pa.Table:
    """Links that join all similar sets of a group, compared shingle by shingle."""
    # The texts stay in Arrow, where they take a fraction of the memory.
    sets = [own for texts in task["text"].chunks for own in shingle_sets(texts, length)]
    rows = task.select(["component", "set_id", "n_shingles", "sketch", "side"]).to_pandas().sort_values(["component", "set_id"])
    found = []
    for group in runs(rows["component"].to_numpy()):
        own = [sets[i] for i in rows.index[group]]

        def linked(i: int, j: int) -> bool:
            both = len(np.intersect1d(own[i], own[j], assume_unique=True))
            return 100 * both >= similarity * (len(own[i]) + len(own[j]) - both)

        ids, roots = rows["set_id"].to_numpy()[group], _joined(rows.iloc[group], similarity, linked)
        moved = np.flatnonzero(roots != np.arange(len(ids)))
        found.append((ids[moved], ids[roots[moved]]))
    return pa.Table.from_pandas(_links(found), preserve_index=False)


def link_similar_documents(documents: DataFrame, length: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `documents` (doc_id, text).

    Words are cut at ASCII white space, A-Z in lower case; the set of a document is its distinct
    runs of `length` words, or all words as one if there are fewer. Documents link when their sets
    overlap by `similarity` percent; component_id is the smallest doc_id that links reach, the own one included.

    A text that is null or without words has no shingles and links with nothing. Repeated rows and
    copies fall into one component; a null doc_id is never the smallest unless it stands alone.
    Other columns are left out; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "similar-texts")
    # Signatures take several times the space of all else and only serve to find candidates.
    with temporary_folders(spark):
        signed = new_run_folder(spark, "signatures")
        describe_sets(documents, length, similarity).write.parquet(signed)
        signed = spark.read.parquet(signed)
        signed.drop("signatures").write.parquet(f"{folder}/sets")
        described = spark.read.parquet(f"{folder}/sets")
        sets = described.where("set_id is not null").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")
        )
        own = Window.partitionBy("signature")
        signed = signed.select("set_id", F.explode("signatures").alias("signature"))
        signed = signed.withColumns({"leader": F.min("set_id").over(own), "_last": F.max("set_id").over(own)})
        signed.where("leader < _last").select("leader", "set_id").distinct().join(
            sets.select("set_id", "n_shingles", "sketch"), "set_id"
        ).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    links = "a long, b long"
    near = meeting_places(candidates, "leader", "set_id").groupBy("task").applyInPandas(
        lambda task: _possible_links(task, similarity), links
    )
    groups = connected_components(near)
    # One text for each distinct set that may have a link.
    chosen = groups.join(sets, F.col("node") == F.col("set_id")).where("doc_id is not null")
    chosen = chosen.select("component", "set_id", "n_shingles", "sketch", "doc_id")
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")
    chosen.join(texts, "doc_id").dropDuplicates(["set_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    linked = connected_components(
        meeting_places(texts, "component", "set_id", F.greatest(F.length("text") / LONG_TEXT, F.lit(1)), TEXTS).groupBy("task").applyInArrow(
            lambda task: _true_links(task, length, similarity), links
        )
    )
    rooted = sets.select("set_id", "doc_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = rooted.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.select("set_id", "root").join(smallest, "root").select("set_id", "component_id")
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link_similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))

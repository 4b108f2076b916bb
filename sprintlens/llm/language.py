"""Language of texts by cross-parsing entropy.

For every language, a suffix automaton holds some labelled text. A new text is cut greedily into
the longest phrases that occur in that text; the language that needs the fewest phrases for each
letter wins. Letters are read as their UTF-8 bytes, so that those of every script are told apart while
an automaton has only the few symbols that its language uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.llm.words import chunks

UNKNOWN = "und"
# The labelled sample of each language: documents, and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 100, 240
# Texts are parsed in stretches of this many bytes side by side; a phrase ends with its stretch.
STRETCH = 1024
_RESTART = np.int32(1 << 30)


def suffix_automaton(text: np.ndarray, classes: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of `text`: state x class, -1 if none."""
    links, lengths, moves = [-1], [0], [{}]
    last = 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = links[p]
        if p >= 0:
            q = moves[p][c]
            if lengths[p] + 1 == lengths[q]:
                links[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                lengths.append(lengths[p] + 1)
                links.append(links[q])
                links[q] = links[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = links[p]
        last = new
    table = np.full((len(moves), classes), -1, np.int32)
    for state, own in enumerate(moves):
        for c, to in own.items():
            table[state, c] = to
    return table


def _lower_letters() -> np.ndarray:
    """For every code point, that of the small letter; 0 where it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for c in map(chr, range(0x110000)):
        if c.isalpha():
            out[ord(c)] = ord(small) if len(small := c.lower()) == 1 else ord(c)
    return out


@dataclass
class LanguageModel:
    """`symbols` has the symbol of every byte (column) in each language (row); 0 is a byte it lacks.

    `moves` joins all automata. States are places in it: state + symbol is the place of the next state,
    plus _RESTART where the phrase ended and the byte begins the next one.
    """

    languages: list[str]
    lower: np.ndarray
    symbols: np.ndarray
    roots: np.ndarray
    moves: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, list[str]]) -> LanguageModel:
        none = np.zeros(0, np.int32)
        model = cls(sorted(samples), _lower_letters(), np.zeros((len(samples), 256), np.int32), none, none)
        roots, tables, base = [], [], 0
        for language, symbols in zip(model.languages, model.symbols):
            data, _ = model.letters(samples[language])
            used = np.unique(data)
            symbols[used] = np.arange(1, len(used) + 1)
            n = len(used) + 1
            table = suffix_automaton(symbols[data], n)
            start = np.where(table[0] < 0, 0, table[0])
            moves = np.where(table < 0, start, table) * n + base
            tables.append(np.where(table < 0, moves + int(_RESTART), moves).ravel())
            roots.append(base)
            base += table.size
        if base >= _RESTART:
            raise ValueError("too many languages for one model")
        model.roots = np.array(roots, np.int32)
        model.moves = np.concatenate(tables).astype(np.int32) if tables else none
        return model

    def letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the small letters of all texts, other characters as single blanks, and each text's length."""
        ends = np.cumsum([0, *map(len, texts)])
        points = self.lower[np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")]
        keep = points > 0
        keep[1:] |= points[:-1] > 0
        size = (1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)) * keep
        before = np.concatenate([[0], np.cumsum(size)])
        kept = np.where(points > 0, points, ord(" "))[keep].astype("<u4")
        data = np.frombuffer(kept.tobytes().decode("utf-32-le").encode(), np.uint8)
        return data, np.diff(before[ends])

    def phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases that every language (row) needs for every text (column)."""
        parts = -(-lengths // STRETCH)
        text = np.repeat(np.arange(len(lengths)), parts)
        at = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        first = (np.cumsum(lengths) - lengths)[text] + at * STRETCH
        size = np.minimum(lengths[text] - at * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")
        text, first, size = text[order], first[order], size[order]
        count = np.ones((len(self.roots), len(text)), np.int32)
        state = np.repeat(self.roots[:, None], len(text), 1)
        active = np.searchsorted(-size, -np.arange(STRETCH), "left")
        for i in range(int(size[0]) if len(size) else 0):
            n = active[i]
            move = self.moves[state[:, :n] + self.symbols[:, codes[first[:n] + i]]]
            count[:, :n] += move >> 30
            state[:, :n] = move & (_RESTART - 1)
        out = np.zeros((len(self.roots), len(lengths)), np.int64)
        for row, own in zip(out, count):
            row += np.bincount(text, own, len(lengths)).astype(np.int64)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of every text; the score is 1 - fewest / second fewest phrases."""
        codes, lengths = self.letters(texts)
        ends = np.cumsum(lengths)
        some = np.concatenate([[0], np.cumsum(codes != ord(" "))])
        known = some[ends] > some[ends - lengths]
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        count = self.phrases(codes, lengths)
        best = count.argmin(0)
        fewest = np.sort(count, 0)[:2].astype(np.float64)
        score = 1 - fewest[0] / np.maximum(fewest[-1], 1) if len(fewest) > 1 else np.ones(len(texts))
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
        return names, np.where(known, score, 0.0)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of every value of `lang`, from a sample of `labelled` (doc_id, text, lang).

    About SAMPLE_TEXTS documents of each language, chosen by a hash of doc_id, give
    SAMPLE_CHARACTERS characters each, from a place chosen alike; all of them if there are fewer.
    Rows without text or lang teach nothing.
    """
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.learn({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, SAMPLE_TEXTS / n)])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    places = F.greatest(F.length("text") - SAMPLE_CHARACTERS + 1, F.lit(1))
    place = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), places).cast("int") + 1
    part = F.substring(F.col("text"), place, F.lit(SAMPLE_CHARACTERS)).alias("text")
    samples: dict[str, list[str]] = {}
    for row in chosen.select("lang", "doc_id", part).collect():
        samples.setdefault(row["lang"], []).append((row["doc_id"] or 0, row["text"]))
    return LanguageModel.learn({k: [t + " " for _, t in sorted(x)] for k, x in samples.items()})


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of `texts` (with `text`), `lang_pred` and `score` from 0 to 1.

    Texts that are null or hold no letter get `und` and 0, and so do all if no language was learned.
    Equally good languages go to the first by name. Columns of these two names are replaced; repeated
    rows stay repeated, an empty table gives no rows.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    fields = [x for x in texts.columns if x.lower() not in ("lang_pred", "score")]
    texts = texts.select(*[texts[x] for x in fields])
    place = fields.index("text")
    types = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, *_ in chunks(batch.column(place)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                names, scores = shared.value.predict([x or "" for x in part.column(place).to_pylist()])
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, [*fields, "lang_pred", "score"])

    return texts.mapInArrow(identify, f"{types}, lang_pred string, score double")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a quarter of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = learn_languages(documents.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

"""Repair of conversations whose turns are missing, damaged or out of order, at the least cost.

Every turn becomes one symbol: who speaks, and what is wrong with the text. A conversation is then a
string, and the cheapest edits of it are a shortest path through four states (nobody, system, user or
assistant spoke last). A matrix of costs and edits tells for a stretch of turns how to get from any
state to any other; the matrix of two neighbouring stretches is their min-plus product. Re-Pair
replaces the pairs of symbols that occur most often among all conversations of a batch by rules, each
of which needs its matrix only once.

No task holds a whole conversation: turns are ordered over all tasks, and only the strings, one
character for a turn, meet again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlens.session import new_run_folder

# A symbol is a speaker and a fault; in strings it is a letter from A on.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
SYMBOLS = 16
# What edits cost. An inserted turn has no text; one that is left truncated costs 1 more.
KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1
# Who may speak next to whom.
ORDERED = frozenset({(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)})

_WHITE = r"\x20\x09-\x0D"
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A8C6E42


class Rope(NamedTuple):
    """A string of edits, joined of two others; `mark` is a hash of the string."""

    size: int
    mark: int
    left: Rope | str
    right: Rope | None = None

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        mark = (self.mark * pow(_BASE, other.size, _PRIME) + other.mark) % _PRIME
        return Rope(self.size + other.size, mark, self, other)

    def __str__(self) -> str:
        letters, todo = [], [self]
        while todo:
            rope = todo.pop()
            if rope.right is None:
                letters.append(rope.left)
            else:
                todo += [rope.right, rope.left]
        return "".join(letters)


def comes_first(one: Rope, other: Rope) -> bool:
    """Whether `one` is the smaller string. Equal parts are passed over by their hashes."""
    a, b = [one], [other]
    while a and b:
        x, y = a.pop(), b.pop()
        if (x.size, x.mark) == (y.size, y.mark):
            continue
        if x.size == y.size == 1:
            return x.left < y.left
        if x.size >= y.size:
            a += [x.right, x.left]
        else:
            a.append(x)
        if y.size >= x.size:
            b += [y.right, y.left]
        else:
            b.append(y)
    return bool(b)


Matrix = tuple[tuple["tuple[int, Rope] | None", ...], ...]
_NOTHING = Rope(0, 0, "")
_LETTER = {x: Rope(1, ord(x), x) for x in "DIKR"}
# States by the last speaker; the first is that nobody spoke yet.
_STATES = (None, SYSTEM, USER, ASSISTANT)
_LAST = (0, 3)


def _follows(state: int, speaker: int) -> bool:
    return speaker in (SYSTEM, USER) if state == 0 else (_STATES[state], speaker) in ORDERED


def min_plus(one: Matrix, other: Matrix) -> Matrix:
    """The cheapest way over two neighbouring stretches, of equal ones that with the smallest string."""
    rows = []
    for own in one:
        row = []
        for j in range(4):
            best = None
            for step, rest in zip(own, (x[j] for x in other)):
                if step and rest and (best is None or step[0] + rest[0] <= best[0]):
                    found = step[0] + rest[0], step[1] + rest[1]
                    if best is None or found[0] < best[0] or comes_first(found[1], best[1]):
                        best = found
            row.append(best)
        rows.append(tuple(row))
    return tuple(rows)


def _insertions() -> Matrix:
    """Ways to reach every state by inserted turns alone."""
    rows = [[(0, _NOTHING) if i == j else None for j in range(4)] for i in range(4)]
    for _ in range(2):
        for row in rows:
            for state, way in enumerate(list(row)):
                for speaker in (USER, ASSISTANT):
                    to = _STATES.index(speaker)
                    if way and row[to] is None and _follows(state, speaker):
                        row[to] = way[0] + INSERT, way[1] + _LETTER["I"]
    return tuple(map(tuple, rows))


INSERTIONS = _insertions()


def symbol_matrix(symbol: int) -> Matrix:
    """Ways over one turn and any turns inserted before it."""
    speaker, fault = divmod(symbol, 4)
    rows = []
    for state in range(4):
        row = [None] * 4
        row[state] = DELETE, _LETTER["D"]
        if fault not in (BLANK, DUPLICATE):
            extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
            for to in (USER, ASSISTANT):
                if _follows(state, to):
                    row[_STATES.index(to)] = REROLE + extra, _LETTER["R"]
            if speaker != OTHER and _follows(state, speaker):
                row[_STATES.index(speaker)] = KEEP + extra, _LETTER["K"]
        rows.append(tuple(row))
    return min_plus(INSERTIONS, tuple(rows))


def re_pair(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """`symbols` with frequent pairs replaced by rules, and the pair of every rule.

    Rules are numbered from SYMBOLS on. Negative numbers part strings and stay. Of the pairs that
    occur twice or more, the most frequent ones that share no symbol are replaced together.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        most = SYMBOLS + len(rules)
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * most + symbols[1:], -1)
        values, counts = np.unique(pairs, return_counts=True)
        often = (counts > 1) & (values >= 0)
        chosen, taken = [], set()
        for pair in values[often][np.argsort(-counts[often], kind="stable")].tolist():
            if taken.isdisjoint(both := divmod(pair, most)):
                taken.update(both)
                chosen.append(pair)
        if not chosen:
            break
        number = np.full(len(pairs), -1)
        order = np.argsort(chosen)
        place = np.minimum(np.searchsorted(np.array(chosen)[order], pairs), len(chosen) - 1)
        hit = np.array(chosen)[order][place] == pairs
        number[hit] = most + order[place[hit]]
        # In a run of one symbol, only every other pair can be replaced.
        at = np.arange(len(pairs))
        before = np.maximum.accumulate(np.where(hit, -1, at))
        hit &= (at - before) % 2 == 1
        new = symbols.copy()
        new[:-1][hit] = number[hit]
        symbols = new[np.concatenate([[True], ~hit])]
        rules += [divmod(x, most) for x in chosen]
    return symbols, rules


def cheapest_repairs(strings: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of every string of symbols: K(eep), R(erole), D(elete), I(nsert).

    What is left has the speakers (system)? (user assistant)+, or nobody speaks. Of equally cheap
    edits, those that come first in the alphabet are taken.
    """
    known = {x: i for i, x in enumerate(dict.fromkeys(strings))}
    text = np.frombuffer("@".join([*known, ""]).encode(), np.uint8).astype(np.int64) - ord("A")
    short, rules = re_pair(text)
    matrices = [symbol_matrix(x) for x in range(SYMBOLS)]
    for a, b in rules:
        matrices.append(min_plus(matrices[a], matrices[b]))
    found, start = [], 0
    for end in np.flatnonzero(short < 0).tolist():
        ways = [matrices[x] for x in short[start:end].tolist()]
        while len(ways) > 1:
            ways = [min_plus(*ways[i : i + 2]) if i + 1 < len(ways) else ways[i] for i in range(0, len(ways), 2)]
        whole = min_plus(ways[0], INSERTIONS)[0] if ways else INSERTIONS[0]
        best = whole[_LAST[0]]
        for state in _LAST[1:]:
            other = whole[state]
            if other and (best is None or other[0] < best[0] or (other[0] == best[0] and comes_first(other[1], best[1]))):
                best = other
        found.append((best[0], str(best[1])))
        start = end + 1
    return [found[known[x]] for x in strings]


def _in_order(turn: Column) -> Column:
    """Sorts by `turn` with null first."""
    return F.struct(turn.isNotNull().alias("given"), turn.alias("turn"))


# Two hashes stand for the text.
_TEXT = ["role", "mark", "second"]
_ORDER = ["at", *_TEXT]


def _rows(turns: DataFrame) -> DataFrame:
    """conv_id, role and text without nulls, and the columns that order them."""
    role, text = (F.coalesce(turns[x], F.lit("")) for x in ("role", "text"))
    return turns.select(
        turns["conv_id"].alias("conv_id"), _in_order(turns["turn"]).alias("at"), role.alias("role"), text.alias("text"),
        F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(1), text).alias("second"),
    )


def turn_symbols(turns: DataFrame) -> DataFrame:
    """conv_id, at, role, mark, second and symbols: one row for equal rows, with a symbol for each."""
    blank, whole = ~F.col("text").rlike(f"[^{_WHITE}]"), F.col("text").rlike(rf"[.!?][{_WHITE}]*\z")
    fault = F.when(blank, BLANK).when(whole, FINE).otherwise(TRUNCATED)
    same = _rows(turns).groupBy("conv_id", *_ORDER, fault.alias("fault")).agg(F.count("*").cast("int").alias("n"))
    # Where a text stands first that is said again later.
    first = same.groupBy(F.col("conv_id").alias("conv"), *[F.col(x).alias(f"{x}_") for x in _TEXT]).agg(
        F.min("at").alias("first"), F.count("*").alias("places")).where("places > 1")
    met = F.col("conv_id").eqNullSafe(F.col("conv"))
    for x in _TEXT:
        met &= F.col(x) == F.col(f"{x}_")
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    again = F.when(F.col("fault") == BLANK, BLANK).otherwise(DUPLICATE)
    own = F.when(F.col("first").isNull() | (F.col("at") == F.col("first")), F.col("fault")).otherwise(again)
    letters = [F.char(ord("A") + 4 * speaker + x) for x in (own, again)]
    symbols = F.concat(letters[0], F.repeat(letters[1], F.col("n") - 1))
    return same.join(first, met, "left").select("conv_id", *_ORDER, symbols.alias("symbols"))


def _joined_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, joined to one row for every conversation of a batch."""
    for batch in batches:
        ids, strings = batch.column(0).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
        runs = [list(x) for _, x in groupby(range(len(ids)), ids.__getitem__)]
        first = batch.take(pa.array([x[0] for x in runs], pa.int64()))
        texts = pa.array(["".join(strings[x[0] : x[-1] + 1]) for x in runs], pa.string())
        yield pa.RecordBatch.from_arrays([*first.columns[:-1], texts], batch.schema.names)


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of faults, cost and edits of conversations (conv_id, symbols)."""
    for batch in batches:
        strings = batch.column(1).to_pylist()
        counts = []
        for x in strings:
            symbols = np.frombuffer(x.encode(), np.uint8) - ord("A")
            speakers = symbols >> 2
            pairs = np.bincount(4 * speakers[:-1] + speakers[1:], minlength=16)
            illegal = len(x) - 1 - sum(pairs[4 * a + b] for a, b in ORDERED)
            counts.append([*np.bincount(symbols & 3, minlength=4)[1:], illegal])
        repairs = cheapest_repairs(strings)
        columns = [pa.array(x, pa.int64()) for x in np.array(counts, np.int64).reshape(-1, 4).T]
        columns += [pa.array([x[0] for x in repairs], pa.int64()), pa.array([x[1] for x in repairs], pa.string())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *columns], ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation of `turns` (conv_id, turn, role, text) and its cheapest repair.

    Returns conv_id; gaps (turn numbers missing between the smallest and the largest); blank,
    duplicate and truncated (turns by their first fault: no text, role and text said before, no
    `.`, `!` or `?` at the end); illegal (neighbours that may not follow each other); cost and audit
    (see `cheapest_repairs`).

    Turns stand by `turn`, null first, ties by role and a hash of the text. A null role or text
    counts as empty; repeated rows are turns of their own; rows with a null conv_id form one
    conversation. Other columns are left out; an empty table gives no rows.
    """
    spark, kind = turns.sparkSession, dict(turns.dtypes)["conv_id"]
    folder = new_run_folder(spark, "turn-repair")
    turn_symbols(turns).write.parquet(f"{folder}/symbols")
    symbols = spark.read.parquet(f"{folder}/symbols")
    ordered = symbols.repartitionByRange("conv_id", *_ORDER).sortWithinPartitions("conv_id", *_ORDER)
    parts = ordered.mapInArrow(_joined_symbols, symbols.schema)
    strings = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*_ORDER, "symbols"))).alias("parts")).select(
        "conv_id", F.array_join(F.col("parts")["symbols"], "").alias("symbols"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    judged = strings.mapInArrow(_judge, f"conv_id {kind}, " + ", ".join(f"{x} long" for x in counts) + ", audit string")
    turn = F.col("at")["turn"]
    gaps = symbols.groupBy("conv_id").agg((F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)).cast("long").alias("gaps"))
    # Joined by grouping, as conv_id may be null.
    both = judged.unionByName(gaps, allowMissingColumns=True).groupBy("conv_id").agg(
        *[F.coalesce(F.max(x), F.lit(0)).alias(x) for x in ("gaps", *counts)], F.max("audit").alias("audit"))
    both.write.parquet(f"{folder}/judged")
    return spark.read.parquet(f"{folder}/judged")


def _apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns left of conversations whose edits stand before their turns, in the same order."""
    edits, due, place = iter(""), "user", 0
    out: list[tuple] = []

    def add(conv, edit, role, text):
        nonlocal due, place
        out.append((conv, place, edit, role, text))
        due, place = ("assistant" if role[:1] == "u" else "user"), place + 1

    def inserted(conv) -> str:
        """Add the turns inserted here; returns the next other edit."""
        for edit in edits:
            if edit != "I":
                return edit
            add(conv, edit, due, "")
        return ""

    conv = None
    for batch in batches:
        for key, is_turn, role, text in zip(*[x.to_pylist() for x in batch.columns]):
            if not is_turn:
                inserted(conv)
                conv, edits, due, place = key, iter(text), "user", 0
            elif (edit := inserted(conv)) != "D":
                add(conv, edit, due if edit == "R" else role, text)
        yield _turn_batch(out, batch.schema.field(0).type)
        out.clear()
    inserted(conv)
    if out:
        yield _turn_batch(out, batch.schema.field(0).type)


def _turn_batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = [key, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["conv_id", "place", "edit", "role", "text"])


def repair_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns that the edits in `judged` leave: conv_id, place (from 0), edit, role and text.

    `judged` is what `judge_conversations` gives for the same `turns`. The turns of a conversation
    stand together and in order, in one partition, through which they stream.
    """
    kind = dict(turns.dtypes)["conv_id"]
    edits = judged.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    rows = _rows(turns).withColumn("is_turn", F.lit(True)).unionByName(edits, allowMissingColumns=True)
    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER)
    return placed.select("conv_id", "is_turn", "role", "text").mapInArrow(
        _apply_edits, f"conv_id {kind}, place long, edit string, role string, text string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 (hex) of the lines `role:text` of the turns that `repair_turns` gives."""
    kind = dict(repaired.dtypes)["conv_id"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*[x.to_pylist() for x in batch.columns]):
                if place == 0:
                    done += [(conv, state.hexdigest())] if state else []
                    conv, state = key, hashlib.sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _digests(done, batch.schema.field(0).type)
        if state:
            yield _digests([(conv, state.hexdigest())], batch.schema.field(0).type)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _digests(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    ids, values = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, key), pa.array(values, pa.string())], ["conv_id", "repaired_sha256"])


def summarize_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What `judge_conversations` says about `turns`, and a digest of the repaired turns.

    One row for every conv_id of `conversations`, also where no turn is left: all counts are then 0,
    the audit is empty, and the digest is that of an empty string.
    """
    judged = judge_conversations(turns)
    digests = digest_turns(repair_turns(turns, judged))
    all_of = conversations.select("conv_id").unionByName(judged, allowMissingColumns=True).unionByName(digests, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return all_of.groupBy("conv_id").agg(
        *[F.coalesce(F.max(x), F.lit(0)).alias(x) for x in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )

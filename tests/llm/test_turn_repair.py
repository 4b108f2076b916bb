"""Repair of conversations against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from sprintlens.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def faults(rows):
    """First fault of every row: b(lank), d(uplicate), t(runcated) or ''."""
    seen, out = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        out.append("b" if not body else "d" if (role, text) in seen else "" if body[-1] in ".!?" else "t")
        seen.add((role, text))
    return out


def cheapest(rows, wrong):
    """Cost, edits and turns left, by trying all edits with up to two inserted turns in a row."""
    best = None
    ways = [(0, "", ())]
    for (role, text), fault in zip(rows, wrong):
        extra = fault == "t"
        grown = []
        for cost, edits, left in ways:
            for more in itertools.chain([()], itertools.product(("user", "assistant"), repeat=1), itertools.product(("user", "assistant"), repeat=2)):
                c, e, t = cost + 2 * len(more), edits + "I" * len(more), left + tuple((x, "") for x in more)
                grown.append((c + 3, e + "D", t))
                if fault not in ("b", "d"):
                    grown.append((c + extra, e + "K", t + ((role, text),)))
                    grown += [(c + 2 + extra, e + "R", t + ((x, text),)) for x in ("user", "assistant")]
        ways = [x for x in grown if re.fullmatch("(s?(ua)*u?)?", "".join(r[:1] for r, _ in x[2]))]
    for cost, edits, left in ways:
        for more in ((), ("user",), ("assistant",), ("user", "assistant")):
            now = cost + 2 * len(more), edits + "I" * len(more), left + tuple((x, "") for x in more)
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in now[2])) and (best is None or now[:2] < best[:2]):
                best = now
    return best


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(4)
    table, want = [], {}
    for conv in range(150):
        rows = []
        for turn in range(rng.randint(1, 4)):
            role, text = rng.choice(["user", "assistant", "assistant", "system", "tool", None]), rng.choice(["One.", "Two!\n", "cut", "", None, " \t", "x?"])
            rows += [(turn * rng.choice([1, 1, 2]), role, text)] * rng.choice([1, 1, 1, 2])
        # Different rows of one turn stand by a hash of the text; the test has only equal ones.
        rows = rows if len({x[0] for x in rows}) == len(set(rows)) else list({x[0]: x for x in rows}.values())
        table += [(conv, *x, "clashing name") for x in rows]
        rows.sort(key=lambda x: x[0])
        said = [(r or "nobody", t or "") for _, r, t in rows]
        wrong = faults(said)
        cost, edits, left = cheapest(said, wrong)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        turns = [x[0] for x in rows]
        want[conv] = (
            max(turns) - min(turns) + 1 - len(set(turns)), *map(wrong.count, "bdt"), sum(x not in ("su", "ua", "au") for x in pairs),
            cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest(),
        )
    turns = spark.createDataFrame(table, TURNS).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in turn_repair.summarize_repairs(turns, turns).collect()}
    assert got == want


def test_one_long_conversation_and_odd_ids(spark):
    # Made up: long runs that repeat, rows without a turn or an id, and a conversation without turns.
    said = [(1, i, ("user", "assistant")[i % 2], f"Line {i}." if i % 7 else f"Line {i}") for i in range(30_001)]
    rows = [*said, (None, 1, "user", "Hi."), (None, None, "assistant", "No turn."), (3, 5, "user", "Again.")] + [(3, 5, "user", "Again.")] * 400
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    every = turns.select("conv_id").union(spark.createDataFrame([(4,)], "conv_id long"))
    got = {r["conv_id"]: r for r in turn_repair.summarize_repairs(turns, every).collect()}
    cut = len([i for i in range(30_001) if i % 7 == 0])
    # The last user turn gets an answer; all that is cut stays.
    assert (got[1]["cost"], got[1]["audit"]) == (cut + 2, "K" * 30_001 + "I")
    assert (got[3]["duplicate"], got[3]["cost"], got[3]["audit"]) == (400, 1202, "K" + "D" * 400 + "I")
    assert (got[None]["gaps"], got[None]["illegal"], got[None]["audit"]) == (0, 0, "IKKI")
    assert tuple(got[4])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert turn_repair.summarize_repairs(turns.limit(0), every.limit(0)).count() == 0


def test_smaller_strings_come_first():
    rng = random.Random(1)
    build = lambda x: turn_repair._LETTER[x] if len(x) == 1 else build(x[: (k := rng.randrange(1, len(x)))]) + build(x[k:])
    for _ in range(300):
        one, other = ("".join(rng.choices("DK", k=rng.randint(1, 6))) for _ in range(2))
        assert turn_repair.comes_first(build(one), build(other)) == (one < other)
        assert str(build(one)) == one

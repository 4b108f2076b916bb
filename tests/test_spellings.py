"""Spellings of people and projects. All names are made up."""

from __future__ import annotations

import unicodedata

from conftest import normalized, write_tables
from sprintlens import schemas as S
from sprintlens.operators.spellings import plain_name
from sprintlens.plans.maintenance import unify_spellings


def test_plain_names():
    same = ["José  Peña", " jose pena", unicodedata.normalize("NFD", "JOSÉ PEÑA\n"), "josé　\tpeña"]
    assert {plain_name(x) for x in same} == {"jose pena"}
    assert plain_name("") == plain_name("  ") == ""
    assert plain_name("a​b") == "a​b"  # has no width, but is no white space
    assert plain_name("İpek") == "ipek"


def test_one_spelling_is_left(spark, tmp_path):
    task = lambda i, owner, hidden=False: (f"t{i}", "S1", "H1", f"n{i}", owner, 1, "", None, None, False, hidden)
    owners = ["Ana", "ana ", "ana ", "Aná", "Eva", "éva", None]
    base = write_tables(spark, tmp_path / "base", {
        S.SUBTASKS: ([task(i, x) for i, x in enumerate(owners)] + [task(0, "Ana"), task(9, "ana ", True)], S.TABLE_DDL[S.SUBTASKS]),
        S.STORIES: ([(f"i{i}", "S1", f"H{i}", x, "n", None) for i, x in enumerate(["Web", "web", "WEB", "web"])], S.TABLE_DDL[S.STORIES]),
        S.OWNER_HOURS: ([("ANA", 3), ("Ana", 5), ("EVA", 4), ("Leo", 0)], S.TABLE_DDL[S.OWNER_HOURS]),
    })
    got = {(r.kind, r.spelling): (r.kept, r.uses) for r in unify_spellings(spark, base, str(tmp_path / "out")).collect()}
    assert got == {
        ("owner", "Ana"): ("ana ", 1), ("owner", "ana "): ("ana ", 3), ("owner", "Aná"): ("ana ", 1), ("owner", "ANA"): ("ana ", 0),
        ("owner", "Eva"): ("Eva", 1), ("owner", "éva"): ("Eva", 1), ("owner", "EVA"): ("Eva", 0), ("owner", "Leo"): ("Leo", 0),
        ("project", "Web"): ("web", 1), ("project", "web"): ("web", 2), ("project", "WEB"): ("web", 1),
    }
    read = lambda folder, name: normalized(spark.read.parquet(f"{folder}/{name}").collect())
    out = str(tmp_path / "out")
    assert read(out, S.OWNER_HOURS) == [("Eva", 4), ("Leo", 0), ("ana ", 5)]
    assert spark.read.parquet(f"{out}/{S.SUBTASKS}").count() == len(owners) + 2

    # Written tables stay as they are when unified again.
    again = tmp_path / "again"
    again.mkdir()
    for name in (S.SUBTASKS, S.STORIES, S.OWNER_HOURS):
        (again / f"{name}.parquet").symlink_to(f"{out}/{name}")
    assert all(r.spelling == r.kept for r in unify_spellings(spark, str(again), str(tmp_path / "out2")).collect())
    for name in (S.SUBTASKS, S.STORIES, S.OWNER_HOURS):
        assert read(str(tmp_path / "out2"), name) == read(out, name)

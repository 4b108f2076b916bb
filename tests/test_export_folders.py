"""Export files as people name and widen them, and key rules with separators in values."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import duck_rows, normalized, spark_rows
from sprintlens import schemas as S
from sprintlens.operators.admin import _unique
from sprintlens.plans import loads


def test_values_that_join_to_the_same_text_are_different_keys(spark):
    rows = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), ("d", "e"), ("d", "e")], "x string, y string")
    assert [(r["key"], r["n"]) for r in _unique("t", rows, ["x", "y"]).collect()] == [("d|e", 2)]


def parsed(text: str) -> list[list[str]]:
    """Records of a file's text, read character by character."""
    text = text.removeprefix("\ufeff").replace("\r\n", "\n")
    header = text.lstrip("\n").split("\n")[0]
    separator = next((s for s in ",;\t" if s in header), ",")
    records, record, cell, quoted, i = [], [], "", False, 0
    text += "\n"
    while i < len(text):
        c = text[i]
        if quoted and c == '"' and text[i + 1] == '"':
            cell, i = cell + c, i + 1
        elif c == '"' and (quoted or not cell):
            quoted = not quoted
        elif quoted or c not in (separator, "\n"):
            cell += c
        else:
            record, cell = [*record, cell], ""
            if c == "\n":
                if record != [""]:
                    records.append(record)
                record = []
        i += 1
    return records


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uploaded_files_load_like_the_rows_they_hold(spark, data_root, tmp_path, folder):
    """The merge of all uploaded texts equals the SQL merge of their rows as export tables."""
    source = f"{data_root}/{folder}"
    files = pq.read_table(f"{source}/export_files.parquet").to_pylist()
    kind = "subtareas"
    header_of = {c: h for f in S.export_fields(kind) for c, h in f.aliases}
    rows = []
    for file in files:
        header, *records = parsed(file["content"] or "") or [[]]
        for number, cells in enumerate(records if file["kind"] == kind else [], 1):
            found = dict(zip(header, cells + [""] * len(header)))
            rows.append({"load_id": file["file_id"], "row_no": number} | {c: found.get(h) for c, h in header_of.items()})
    for name in ("sprint_plan", "subtask_rows", "story_export"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "subtask_export.parquet")
    pq.write_table(pa.Table.from_pylist([
        {"load_id": f["file_id"], "kind": f["kind"], "sprint_id": f["sprint_id"], "as_of": f["uploaded_at"].date()}
        for f in files]), tmp_path / "upload_batches.parquet")
    columns, got = spark_rows(loads.load_export_files(spark, source))
    want_columns, want = duck_rows(str(tmp_path), loads.UPSERT_SUBTASKS_SQL)
    assert rows and columns == want_columns
    # A quoted cell keeps its line breaks as they are; the parser above reads all of them as \n.
    plain = [[v.replace("\r\n", "\n") if isinstance(v, str) else v for v in r[1:]] for r in got]
    assert normalized(plain) == normalized([[v.replace("\r\n", "\n") if isinstance(v, str) else v for v in r[1:]]
                                            for r in want])

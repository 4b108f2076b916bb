"""Archives written and read back, with odd pages and with byte ranges that cut everywhere."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sprintlens.llm import web_archive

RECORDS = "record_id long, target_uri string, payload binary, extra string"


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_records():
    rng = random.Random(2)
    # Gzip archives inside pages look like members; those that don't shrink are stored as they are.
    inner = gzip.compress(rng.randbytes(4000), mtime=0)
    payloads = [b"", b"<p>one</p>", None, b"<p>one</p>", inner, inner * 3, web_archive.MAGIC * 500, "é\r\n\r\nWARC/1.1".encode(), rng.randbytes(9000)]
    payloads += [rng.randbytes(rng.randint(0, 700)) + web_archive.MAGIC + rng.randbytes(300) for _ in range(150)]
    return [(i, None if i == 3 else f"http://x.org/a b\n{i}", x, "clashing name") for i, x in enumerate(payloads)]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_read_back(spark, small_ranges, tmp_path, least):
    rows = made_up_records()
    table = spark.createDataFrame(rows, RECORDS).repartition(2)
    folder = str(tmp_path / "warc")
    web_archive.write_archives(web_archive.mark_revisits(table, least), folder, "2025-11-03T00:00:00Z")
    read = web_archive.read_archives(spark, folder)
    assert read.rdd.getNumPartitions() > 20
    got = {r["record_id"]: r for r in read.collect()}
    assert len(got) == len(rows)
    largest = {}
    for key, _, payload, _ in rows:
        if len(payload or b"") >= least:
            largest[payload or b""] = key
    for key, uri, payload, _ in rows:
        payload, row = payload or b"", got[f"urn:page:{key}"]
        other = largest.get(payload, key)
        assert row["record_type"] == ("response" if other == key else "revisit")
        assert row["refers_to"] == (None if other == key else f"urn:page:{other}")
        assert row["payload"] == (payload if other == key else None)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["target_uri"] == (uri and uri.replace(" ", "%20").replace("\n", "%0A"))


def test_archives_of_others_and_damaged_members(spark, small_ranges, tmp_path):
    # Made-up archives: one named .gz, one with a member that ends early.
    texts = [web_archive.record_bytes(f"urn:x:{i}", None, b"page %d" % i * 50, "AA", None, "2025-11-03T00:00:00Z") for i in range(60)]
    members = [gzip.compress(x) for x in texts]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    members[7] = members[7][:-30]
    (tmp_path / "b.warc").write_bytes(b"".join(members))
    got = web_archive.read_archives(spark, str(tmp_path)).groupBy("record_id").agg(F.count("*").alias("n"), F.first("payload_bytes").alias("size")).collect()
    assert {r["record_id"]: r["n"] for r in got} == {f"urn:x:{i}": 2 - (i == 7) for i in range(60)}


def test_no_pages_and_pages_without_an_id(spark, tmp_path):
    rows = spark.createDataFrame([(None, None, b"a"), (1, None, b"a"), (1, None, b"a"), (None, None, b"b")], "record_id long, target_uri string, payload binary")
    for name, table in (("none", rows.limit(0)), ("some", rows)):
        web_archive.write_archives(web_archive.mark_revisits(table), str(tmp_path / name), "2025-11-03T00:00:00Z")
    assert web_archive.read_archives(spark, str(tmp_path / "none")).count() == 0
    got = sorted((r["record_id"], r["record_type"]) for r in web_archive.read_archives(spark, str(tmp_path / "some")).collect())
    assert got == [("urn:page:", "response"), ("urn:page:", "revisit"), ("urn:page:1", "response"), ("urn:page:1", "response")]
    assert len(glob.glob(str(tmp_path / "some" / "*.txt"))) >= 1

"""Live hour totals: any order, batch size, restart or retry gives the result of one batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalized
from sprintlens.operators import flags, metrics
from sprintlens.sources.tables import Tables
from sprintlens.streaming import live_hours


def expected(spark, base, changes):
    t = Tables(spark, base)
    kpis = metrics.sprint_kpis(t.sprints(), flags.set_hidden(flags.set_done(t.subtasks(), changes), changes))
    return normalized(kpis.select("sprint_id", "total_hours", "done_hours", "pending_hours", "pct_done").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_feed(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = live_hours.live_sprint_hours(spark, base)
    assert normalized(got.collect()) == expected(spark, base, Tables(spark, base).flag_changes())


def test_restarts_and_retries(spark, data_root, tmp_path):
    base, feed, root = f"{data_root}/sf0.001", str(tmp_path / "feed"), str(tmp_path / "live")
    changes = Tables(spark, base).flag_changes()
    parts = [changes.where(F.pmod(F.hash("change_id"), F.lit(3)) == i) for i in range(3)]
    seen = None
    # The second delivery repeats the first one; newer changes may come before older ones.
    for part in (parts[0], parts[1].union(parts[0]), parts[2]):
        part.repartition(2).write.mode("append").parquet(feed)
        seen = part if seen is None else seen.union(part)
        live_hours.start_live_sprint_hours(spark, base, root, feed, max_files_per_trigger=1).awaitTermination()
        assert normalized(live_hours.current_hours(spark, root).collect()) == expected(spark, base, seen)
    # A batch whose end was not noted before a stop runs again.
    commits = tmp_path / "live" / "_stream_checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    live_hours.start_live_sprint_hours(spark, base, root, feed).awaitTermination()
    assert normalized(live_hours.current_hours(spark, root).collect()) == expected(spark, base, changes)

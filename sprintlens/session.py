"""Spark session defaults and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date arithmetic, adaptive execution for runtime
# re-planning (partition coalescing, skewed-partition splitting, broadcast conversion), and a
# generated-method limit the JVM can still compile (HotSpot leaves methods above 8000 bytes of
# bytecode interpreted, which makes the wide export-parsing stages several times slower).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "sprintlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; `extra` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting must name storage every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own, which is then also registered
    as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = getattr(sc, "_sprintlens_root", None)
    if root is None:
        root = tempfile.mkdtemp(prefix="sprintlens-")
        sc._sprintlens_root = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable, pointing it at the shared folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


# Folders that the innermost `temporary_folders` removes in the end.
_temporary: list[list[str]] = []


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of `job`."""
    folder = f"{shared_root(spark)}/runs/{job}/{uuid.uuid4().hex}"
    if _temporary:
        _temporary[-1].append(folder)
    return folder


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Remove the run folders made within this block at its end.

    Whatever is derived from them must have been written elsewhere by then.
    """
    _temporary.append([])
    try:
        yield
    finally:
        for folder in _temporary.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

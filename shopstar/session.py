"""Session and workspace helpers.

Jobs never create their own cluster configuration: they use the session they are given.
The helpers here only fill in what a bare session lacks (a checkpoint folder) and build a
session for command-line runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Folders that the innermost block of temporary tables has to delete.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shopstar") -> SparkSession:
    """A session with the settings the pipeline expects: ANSI on, AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Local listing of a few thousand date partitions is faster in the driver than as
        # a Spark job; clusters reading object stores keep the default.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "4096")
        .getOrCreate()
    )


def _plain(uri: str) -> str:
    """A local ``file:`` URI as a plain path; other URIs unchanged (without a trailing slash)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return uri.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local-mode session has none (a local run or a test), a fresh folder is created
    and registered as the session's checkpoint folder, so later calls agree.  A cluster
    session must name a shared folder: a machine-local one would not survive the loss
    of the machine, so its absence is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _plain(configured)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return _plain(current)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="shopstar-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    try:
        spark.conf.set("spark.checkpoint.dir", local)
    except Exception:  # sessions that refuse runtime changes of core settings keep the context's folder
        pass
    return _plain(spark.sparkContext.getCheckpointDir() or local)


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def at_once(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """Run independent steps at the same time and return their results in order.

    While one step plans its job or waits for its last tasks, the tasks of others use the machines.
    All steps have ended when an error leaves this function.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh folder under the checkpoint root, read again.

    What follows does not compute ``df`` again, also when executors are lost.
    """
    path = new_workspace(df.sparkSession, name)
    if (folders := _temporary.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`store` writes within the block at its end, also after an error.

    This is for intermediate tables that hold personal data; nothing used later may read them.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for name in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""Session settings and the shared work folder.

All calendar logic (hour buckets, days, months, quarters) is defined in UTC, so
every job pins the session time zone.  Intermediate tables, stream checkpoints
and file exports are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a private folder is only created when the session
runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Shuffled bytes that one task reads.  They are packed: sorting them takes some 25 times the memory.
TASK_INPUT = "8m"


def small_tasks(spark: SparkSession) -> SparkSession:
    """Give tables that grow more tasks, not larger ones, so that the memory of a task stays as it is."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_INPUT)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution (runtime re-planning, skew splitting)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of a query when the query ends.

    Otherwise they stay until the driver happens to collect garbage, which fills
    the disks of a long build.  For builds that write every result and read it
    back; a DataFrame must not be run twice there.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set up for local sessions that lack one."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cambio-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/cambio/{job}/{uuid.uuid4().hex}"

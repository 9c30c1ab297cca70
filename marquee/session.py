"""Session settings the library depends on, and where it keeps stored tables.

Feed timestamps carry no zone, so the session time zone is pinned to UTC.
Stored tables, landing files and streaming checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``; a local session without that
setting (a laptop or a test) gets a fresh local folder, a cluster must name one.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Landing folders hold very many small files; Spark would list them by one task for each file,
    # although starting a task takes longer than listing a hundred files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Nor does opening one cost as much as reading 4 MB, by which Spark would make a task for every 32 files.
    "spark.sql.files.openCostInBytes": "65536",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs (UTC session zone, adaptive execution)."""
    for k, v in SESSION_DEFAULTS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(app: str = "marquee", master: str | None = None, **conf: str) -> SparkSession:
    """A session for command-line runs and tests; on a cluster pass no master."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {**SESSION_DEFAULTS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}
    for k, v in settings.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], Result]]) -> list[Result]:
    """Run steps that do not need each other at the same time; returns their results in order.

    Jobs over small tables leave most cores idle, and so does the planning between them.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [run.result() for run in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set only where unset in a local session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="marquee-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared storage root."""
    path = f"{storage_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path

"""Session helpers: shared work folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh folder of its own; a cluster without the setting
    is an error, since a machine-local folder would not survive losing an
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="starflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared work root."""
    return f"{work_root(spark)}/starflow/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def is_missing(err: AnalysisException) -> bool:
    """Whether reading failed because nothing is stored at the path yet.  Any
    other fault must be raised: rows taken for missing would be stored twice."""
    return err.getCondition() == "PATH_NOT_FOUND"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage by a reliable checkpoint in the shared folder.

    The rows are persisted while the checkpoint is written, so they are
    computed once; afterwards they are read from the checkpoint files, which
    survive the loss of any executor (unlike cached blocks or a local
    checkpoint, which would be recomputed from a lineage that may no longer
    give the same rows)."""
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def run_side_by_side(spark: SparkSession, tasks: Mapping[str, Callable[[], Any]]) \
        -> tuple[dict[str, Any], dict[str, Exception]]:
    """Run Spark jobs that don't need each other at the same time.  Each ends by
    itself: returns the results and the errors by name."""
    results, errors = {}, {}
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(task)) for name, task in tasks.items()}
        for name, future in running.items():
            try:
                results[name] = future.result()
            except Exception as err:
                errors[name] = err
    return results, errors


def all_side_by_side(spark: SparkSession, tasks: Mapping[str, Callable[[], Any]]) -> dict[str, Any]:
    """As :func:`run_side_by_side`, but the first error is raised at the end."""
    results, errors = run_side_by_side(spark, tasks)
    for err in errors.values():
        raise err
    return results

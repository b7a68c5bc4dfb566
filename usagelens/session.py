"""Session settings the operators rely on, and the shared folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator assumes.

    Day buckets and epoch conversions are UTC, and transcript lines that repeat a
    JSON key keep the last value, as a lenient JSON reader does.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's `spark.checkpoint.dir` (or the directory already set on
    the SparkContext).  Only a local-mode session without one gets a fresh
    temporary folder, since no other machine needs to see it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="usagelens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/usagelens/{job}/{uuid.uuid4().hex}"


#: Folders of the tables staged inside the innermost `staging` block.
_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as a table in the shared folder and read it back.

    Used where an expensive intermediate feeds several consumers: they scan
    the written columns instead of recomputing the intermediate, and the
    table survives the loss of any executor.  Inside a `staging` block it is
    deleted with the end of the block.
    """
    path = run_dir(spark, f"stage/{name}")
    if (made := _staged.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """A block that deletes the tables staged in it when it ends.

    For jobs that write their result: nothing lazy that leaves the block may
    still read a staged table.
    """
    made: list[str] = []
    token = _staged.set(made)
    try:
        yield
    finally:
        _staged.reset(token)
        for path in made:
            delete_made(spark, path)


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

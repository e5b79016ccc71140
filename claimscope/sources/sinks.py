"""Writing result tables.

Every output is written with Spark's overwrite mode to its own folder, so a rerun replaces it.
Spark's commit protocol moves task output into place only when the job commits and marks the
folder with ``_SUCCESS``, so a job stopped part way leaves each earlier output complete and the
interrupted one without its marker. ``read_output`` refuses a folder without the marker.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "claimscope.output.dir"
# How many independent output writes are submitted to Spark at once.
PARALLEL_WRITES = 4
# How many partition values a task writes side by side; the measured years are few.
OPEN_FILES = 8
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def output_root(spark: SparkSession) -> str:
    """Where jobs write when no folder is passed: ``claimscope.output.dir``, else the checkpoint dir.

    Only a local session falls back to a fresh folder of its own; on a cluster one of the two
    settings must name a shared folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="claimscope-")
        spark.conf.set(OUTPUT_DIR_KEY, path)
        return path
    raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder all executors share")


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Lets each task keep the files of several partition values open, in place of sorting its rows by them.

    Sorting whole claims spills them to disk once a task has some millions. A task that meets more values than
    ``OPEN_FILES`` sorts the rest of its rows, so results never depend on this setting.
    """
    if spark.conf.get(OPEN_FILES_KEY, None) is not None:  # the session's own choice, or a write beside this one
        yield
        return
    spark.conf.set(OPEN_FILES_KEY, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_KEY)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``, replacing what was there."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"')
    if partition_by:
        with unsorted_writes(df.sparkSession):
            w.partitionBy(*partition_by).save(path)
    else:
        w.save(path)
    return path


def write_tables(
    frames: dict[str, DataFrame], folder: str, partition_by: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Write each frame to ``folder/<name>``, the independent writes submitted together from a
    few threads; return the path of each."""

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        return name, write_table(df, os.path.join(folder, name), partition_by=(partition_by or {}).get(name))

    with ThreadPoolExecutor(max_workers=max(1, min(len(frames), PARALLEL_WRITES))) as pool:
        return dict(pool.map(write_one, frames.items()))


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, in order; none if it doesn't exist."""
    fs, hpath = _hadoop(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write to ``path`` committed."""
    fs, marker = _hadoop(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(marker)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Those of ``subfolders`` whose write committed."""
    return [name for name in subfolders(spark, path) if is_complete(spark, os.path.join(path, name))]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, hpath = _hadoop(spark, path)
    fs.delete(hpath, True)


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written output back, refusing one whose write did not commit."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} has no committed output")
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", True).option("escape", '"')
    return r.load(path)


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function that stores a frame under a name and returns a frame over the stored rows.

    Several outputs built on one base then read it from files instead of each re-running its plan, and a lost
    executor recomputes from those files. They lie in a new folder below ``folder``, deleted at the end.
    """
    path = os.path.join(folder, f"_staging-{uuid4().hex}")

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(df, os.path.join(path, name)))

    try:
        yield store
    finally:
        remove_folder(spark, path)


def write_outputs(
    spark: SparkSession, frames: dict[str, DataFrame], folder: str, name_column: str = "output_name",
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Write each frame to ``folder/<name>``; return ``(name, row_count)`` of what was written.

    The outputs are independent, so their write jobs are submitted together from a few threads
    and Spark's scheduler runs their tasks side by side; small outputs no longer wait for each
    other. Counts come from reading each committed output back, so they describe the stored rows.
    """

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = os.path.join(folder, name)
        write_table(df, path, partition_by=(partition_by or {}).get(name))
        return name, read_output(spark, path).count()

    with ThreadPoolExecutor(max_workers=max(1, min(len(frames), PARALLEL_WRITES))) as pool:
        counts = list(pool.map(write_one, frames.items()))
    return spark.createDataFrame(counts, f"{name_column} string, row_count bigint")

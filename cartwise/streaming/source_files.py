"""Noticing that files a stream has already read were replaced or removed.

A file stream reads each path once.  If a table is written anew under the same
paths, going on from the old state would return old results without an
error.  The files present at each run are therefore listed beside the state,
and a run that misses one of them begins with fresh state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.sources.snapshots import committed_batches, latest_batch, read_snapshot, write_snapshot


def source_files(spark: SparkSession, source: str) -> DataFrame:
    """Path, time and size of the files at ``source``; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return files.select("path", "modificationTime", "length")


def state_folder(spark: SparkSession, source: str, root: str) -> str:
    """The folder under ``root`` for the state of a stream over ``source``.

    Call it before each run and :func:`remember_files` after it.  Returns the
    folder of the run before, or a new one if a file listed then has changed
    or is gone.
    """
    builds = committed_batches(spark, f"{root}/builds")
    build = builds[-1] if builds else 0
    listed = f"{root}/build_{build}/files"
    known = read_snapshot(spark, listed) if latest_batch(spark, listed) is not None else None
    present = source_files(spark, source)
    if known is not None and not known.join(present, known.columns, "left_anti").isEmpty():
        build += 1
    if build not in builds:
        # the newest build that this list names is the one in use
        write_snapshot(spark.range(1), f"{root}/builds", build)
    return f"{root}/build_{build}"


def remember_files(spark: SparkSession, source: str, folder: str) -> None:
    """List the files at ``source`` beside the state in ``folder``."""
    last = latest_batch(spark, f"{folder}/files")
    write_snapshot(source_files(spark, source), f"{folder}/files", 0 if last is None else last + 1)

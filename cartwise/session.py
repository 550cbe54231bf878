"""Spark session settings and the shared output folder.

Jobs that write tables place them under an output root.  The root is the
``spark.cartwise.outputDir`` setting when present, otherwise a ``cartwise``
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.  Only a local-mode session with neither set
gets a fresh folder of its own; a cluster session without a shared folder
is an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.cartwise.outputDir"

# Settings the analyses are designed around.  Adaptive execution re-plans
# joins from runtime sizes (broadcasting small sides it has measured, and
# splitting skewed partitions of sort-merge joins) and coalesces small
# shuffle partitions towards the advisory size, so a generous
# spark.sql.shuffle.partitions on a large cluster costs little on small
# inputs.  Scan splits and shuffle partitions of about 256 MB keep the
# per-task sorts of the dedup and window stages within executor memory;
# UTC keeps date arithmetic independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "cartwise", **conf: str) -> SparkSession:
    """A session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _setting(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running cartwise jobs"
        )
    local = tempfile.mkdtemp(prefix="cartwise-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    configured = _setting(spark, OUTPUT_DIR_KEY)
    if configured:
        return configured
    base = _setting(spark, "spark.checkpoint.dir")
    if base:
        return os.path.join(base, "cartwise")
    if not _is_local(spark):
        raise RuntimeError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="cartwise-output-")
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def job_output_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder for one job's tables under the output root, specific to its input folder."""
    location = source_dir if ":/" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(location.encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(source_dir)) or "source"
    return os.path.join(output_root(spark), job, f"{name}-{digest}")

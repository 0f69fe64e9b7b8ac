"""Writing and reading the tables jobs hand to each other.

Tables are Parquet directories, so every write stores its schema and every
read gets it back without inference. Writes refuse to replace an existing
table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | tuple[str, ...] | None = None,
    sort_within: list[str] | tuple[str, ...] | None = None,
    gather: bool = True,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    It fails when the path exists: a table is never replaced.
    Rows are gathered by ``partition_by``, and adaptive execution deals a large
    partition out to several tasks, so a busy day isn't written by one. Without
    ``gather`` rows are written where they are, for tables whose partitions
    already lie in few tasks each.
    """
    out = df
    if partition_by and gather:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table` with its stored schema."""
    return spark.read.parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, in whatever store it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return [status.getPath().toString() for status in found or []]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs: ``spark.checkpoint.dir``.

    It must name storage every executor can reach; a machine-local folder
    would not survive losing an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "clickwise", f"{job}-{uuid.uuid4().hex}")

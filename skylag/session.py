"""Session helpers: where jobs keep intermediate tables and how they cut lineage.

On a cluster the shared folder named by ``spark.checkpoint.dir`` holds every
intermediate table, so that a lost executor never loses work that was already
written.  Jobs read the setting from the session; only a local session without
the setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Uses ``spark.checkpoint.dir`` from the session.  A local session without it
    gets a fresh scratch folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (HDFS, object store) before running jobs on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skylag-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_path(spark: SparkSession, *names: str) -> str:
    """A folder that outlives this run, for what later runs go on from.

    It lies under ``spark.skylag.dir`` or, without that setting, under the
    session's warehouse folder.  Equal ``names`` give the same folder in every run.
    """
    root = spark.conf.get("spark.skylag.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/skylag"
    return f"{root.rstrip('/')}/{hashlib.sha256('|'.join(names).encode()).hexdigest()[:24]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/skylag/{name}-{uuid.uuid4().hex}"


# Makes Spark delete a query's shuffle files as soon as the query has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this block, shuffle files are deleted when their query ends instead of when the driver next collects garbage."""
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def write_and_reread(
    df: DataFrame, name: str = "table", partition_by: str | None = None, compression: str | None = None
) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet in a new folder under the checkpoint root; return the reread table and the folder.

    With ``partition_by`` (a column with few values, placed last in ``df``)
    readers that filter on that column read only the matching folders.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.option("compression", compression) if compression else df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns), path


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder written by :func:`write_and_reread` in this run.

    Only folders under this library's part of the checkpoint root are removed.
    """
    own = f"{checkpoint_root(spark)}/skylag/"
    if not path.startswith(own):
        raise ValueError(f"{path} was not written by this library")
    fs, hpath = hadoop_fs(spark, path)
    fs.delete(hpath, True)


def keep(df: DataFrame) -> DataFrame:
    """Keep a table that several later steps read, in memory and on local disk.

    A lost block is recomputed from lineage, so this suits tables whose plan is
    cheap to rerun and whose files cannot change; for others use :func:`write_and_reread`.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` and the path object itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of Parquet.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    before adaptive execution coalesces small ones; skewed join partitions are
    split at run time; scans read splits of the same size.  Pass the result to
    ``SparkSession.builder.config(map=...)``; ``spark.checkpoint.dir`` must
    still name a folder every executor can reach.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.session.timeZone": "UTC",
    }

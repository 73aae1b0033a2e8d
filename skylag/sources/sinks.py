"""Writing results: headed CSV, single-file exports and atomic publishing.

Publishing never overwrites a folder in place.  Each run writes into a fresh
version folder; once every file is written, the run drops a small marker file
naming that version.  Readers take the newest marked version, so a run stopped
midway (even while writing) leaves the previous result readable and whole, and
its partial folder is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skylag.session import hadoop_fs
from skylag.sources.feeds import csv_reader

PUBLISHED = "_published"
VERSIONS = "versions"


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, shuffle: bool = True, compression: str = "none"
) -> None:
    """Write headed CSV into ``path``, replacing earlier content.

    ``single_file`` gathers the rows into one writer task so that the folder
    holds exactly one data file; the plan before that exchange still runs in
    parallel.  Without ``shuffle`` the writer task also runs the last stage of ``df``:
    where that stage is cheap, its input is much smaller to read than the finished
    rows.  With a ``compression`` such as ``gzip`` the files take less disk, but one
    file is then read by one task.  NULL is written as an empty field and empty text
    as ``""``, so the two stay apart when read back; white space around values is kept.
    """
    out = df
    if single_file:
        out = df.repartition(1) if shuffle else df.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", compression)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV written by :func:`write_csv`; with no schema the types are inferred.

    An unquoted empty field reads as NULL and a quoted empty field as empty text.
    """
    reader = csv_reader(spark)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (no markers or checksums)."""
    fs, hpath = hadoop_fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return [n for n in names if not n.startswith(("_", "."))]


def new_version_id() -> str:
    """A version name that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    """The folder of one version under a publishing root."""
    return f"{root.rstrip('/')}/{VERSIONS}/{version}"


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text as the file ``path``."""
    fs, hpath = hadoop_fs(spark, path)
    stream = fs.create(hpath, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text written by :func:`write_note`; None if there is none."""
    fs, hpath = hadoop_fs(spark, path)
    return spark.read.text(path, wholetext=True).first()[0] if fs.exists(hpath) else None


def mark_published(spark: SparkSession, root: str, version: str) -> None:
    """Publish a fully written version by creating its marker file."""
    fs, marker = hadoop_fs(spark, f"{root.rstrip('/')}/{PUBLISHED}/{version}")
    stream = fs.create(marker, True)
    stream.close()


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Every published version under ``root``, oldest first."""
    fs, markers = hadoop_fs(spark, f"{root.rstrip('/')}/{PUBLISHED}")
    if not fs.exists(markers):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(markers))


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version under ``root``; None when nothing is published."""
    names = published_versions(spark, root)
    return names[-1] if names else None


def latest_version_path(spark: SparkSession, root: str) -> str:
    """The folder of the newest published version; an error when there is none."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return version_path(root, version)

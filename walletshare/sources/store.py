"""Stored tables: folders of Parquet files that a rerun replaces whole.

Every write goes to a folder of its own. A marker, made last, names it as the
current one, so readers see the old table until the new one is complete, and a
write that stops halfway changes nothing. Older versions stay until someone
clears them. Files are packed with zstd, which halves the fingerprints and ids.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


class NoSuchTable(LookupError):
    """No complete version of a table has been written."""


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as its object."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def new_version(path: str) -> str:
    """A folder under ``path`` that nothing was written to yet; later ones sort last."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{path.rstrip('/')}/version-{stamp}-{uuid.uuid4().hex[:8]}"


def make_current(spark: SparkSession, version: str) -> None:
    """Let readers see a complete version from now on."""
    path, name = version.rsplit("/", 1)
    files, marker = file_system(spark, f"{path}/current/{name}")
    files.create(marker, False).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, or None."""
    files, markers = file_system(spark, f"{path.rstrip('/')}/current")
    if not files.exists(markers):
        return None
    names = [status.getPath().getName() for status in files.listStatus(markers)]
    return f"{path.rstrip('/')}/{max(names)}" if names else None


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the rows and schema of the table at ``path``, which ``df`` may read from."""
    version = new_version(path)
    df.write.parquet(version, partitionBy=list(partition_by) or None, compression="zstd")
    make_current(df.sparkSession, version)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the table that the last complete write left at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise NoSuchTable(path)
    return spark.read.parquet(version)

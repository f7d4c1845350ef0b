"""Bronze, silver and gold tables as versioned Parquet folders.

A Parquet overwrite is neither atomic nor allowed to read its own target, so
each replacement is written as a new version folder under the table root.
Spark's committer marks a finished write with ``_SUCCESS``; readers take the
newest finished version, so they never see a half-written table and a failed
write leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folder names under ``root`` whose write completed, oldest first."""
    fs, hpath = _fs(spark, f"{root.rstrip('/')}/{VERSIONS}")
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            name = status.getPath().getName()
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    names = finished_versions(spark, root)
    if not names:
        return None
    return f"{root.rstrip('/')}/{VERSIONS}/{names[-1]}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest finished version of a table, or None if it has none."""
    path = current_version_path(spark, root)
    return spark.read.parquet(path) if path else None


def new_version_name(tag: str | None = None) -> str:
    """Names sort by creation time; ``tag`` (such as a batch id) is kept in the name."""
    stamp = f"{time.time_ns():020d}"
    return f"{stamp}-{tag}" if tag is not None else f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, root: str, tag: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/{VERSIONS}/{new_version_name(tag)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def overwrite_layer(spark: SparkSession, df: DataFrame, root: str,
                    source: DataFrame | None = None) -> str | None:
    """Replace a layer in full.

    An empty ``source`` (the layer's input) leaves the old table in place and
    returns its path; a non-empty input that filters down to nothing still
    replaces the table with an empty version.
    """
    if source is not None and source.isEmpty():
        return current_version_path(spark, root)
    return publish_version(df, root)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to an append-only Parquet table (bronze, logs)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``path`` unless a finished write is already there.

    Used for per-batch outputs of streams: a replayed batch finds its folder
    complete and writes nothing; existing data is never removed. Each attempt
    writes to a hidden folder of its own, which is renamed once it is
    complete, so a crash in the middle does not block the next attempt.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(attempt)
    fs, target = _fs(spark, path)
    if fs.exists(target) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise FileExistsError(f"{path} holds an unfinished write; the complete rows are in {attempt}")
    return True


def export_parquet(spark: SparkSession, layer_root: str, out_path: str) -> str:
    """Export the current version of a layer to a Parquet folder.

    Fails when the layer has never been written.
    """
    current = read_current(spark, layer_root)
    if current is None:
        raise FileNotFoundError(f"no finished version of the table at {layer_root}")
    current.write.mode("errorifexists").parquet(out_path)
    return out_path

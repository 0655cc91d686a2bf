"""Small files and folders through Hadoop's FileSystem API, which works for any
store Spark writes to: local disk, HDFS, object stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Delete a folder and its content; returns whether something was deleted.

    Callers pass only folders they created themselves.
    """
    fs, target = _open(spark, path)
    return bool(fs.delete(target, True))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, target = _open(spark, path)
    return bool(fs.exists(target) and fs.getFileStatus(target).isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; empty when there is no such folder."""
    fs, target = _open(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(target)] if fs.exists(target) else []


def input_stamp(spark: SparkSession, path: str) -> str:
    """What changes when a table's files change: their number, bytes and latest modification."""
    fs, target = _open(spark, path)
    files, size, latest = 0, 0, 0
    listed = fs.listFiles(target, True)
    while listed.hasNext():
        status = listed.next()
        files, size, latest = files + 1, size + status.getLen(), max(latest, status.getModificationTime())
    return f"{files}-{size}-{latest}"


def file_states(spark: SparkSession, df: DataFrame) -> list[tuple[int, str, int]]:
    """(modification time, path, bytes) of every file that ``df`` reads, the oldest first."""
    states = []
    for uri in df.inputFiles():
        target = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
        fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        status = fs.getFileStatus(target)
        states.append((status.getModificationTime(), uri, status.getLen()))
    return sorted(states)

"""Small file operations on the cluster file system (HDFS, object stores, local).

Spark writes data; these helpers cover the few single small files a job needs besides that,
such as a model's ``params.json`` or a marker that an increment was applied.  They go through the
Hadoop FileSystem the session is configured with, so they reach the same storage as the
executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write ``text`` as one UTF-8 file at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, bool(overwrite))
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file written by :func:`write_text`."""
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def files_state(spark: SparkSession, path: str) -> tuple:
    """Name, length and time of change of every file at or under ``path``; changes when data does."""
    fs, hpath = _fs_and_path(spark, path)
    files, out = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))

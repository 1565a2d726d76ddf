"""File-system checks through the session's Hadoop configuration, so the same
code works on local disk and on any Hadoop-compatible store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme; without one it lies on the cluster's default file system."""
    if "://" in path:
        return path
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString()


def as_listed(spark: SparkSession, path: str) -> str:
    """A folder as it begins the paths of its files in Spark's listings."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())

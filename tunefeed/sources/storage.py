"""Small storage helpers over Hadoop's FileSystem API, the same file systems
Spark reads and writes (local, HDFS, s3a, ...)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def file_uri(spark: SparkSession, path: str) -> str:
    """The file's full address, written as Spark reports it in ``_metadata.file_path``."""
    fs, hpath = _fs_and_path(spark, path)
    return re.sub("^file:/+", "file:/", fs.makeQualified(hpath).toUri().toString())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never an input path)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)

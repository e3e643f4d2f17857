"""Listing landed files through the Hadoop FileSystem API, so any filesystem Spark can read
(local, HDFS, s3a://, abfs://) works the same way. Only file metadata reaches the driver."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandedFile:
    path: str  # fully qualified, with special characters as they are
    size: int
    modified_ms: int


def listed_path(uri: Column) -> Column:
    """A path that Spark's metadata column has as a URI, in which a space or ``%`` is escaped, written as
    listings write it."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def source_path() -> Column:
    """The file a row was read from, written as listings write it."""
    return listed_path(F.col("_metadata.file_path"))


@lru_cache(maxsize=1)
def _java_classes(jvm):
    """Hadoop's path and Java's text readers, looked up once: each step of these names is a call, which adds up over
    thousands of files."""
    return jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader


def hadoop_fs(spark: SparkSession, path: str):
    hpath = _java_classes(spark.sparkContext._jvm)[0](path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_uri(spark: SparkSession, path: str) -> str:
    """A listed path as Spark's metadata column has it: the reverse of ``listed_path``."""
    if re.fullmatch(r"[A-Za-z0-9_.:=/-]*", path):
        return path
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (e.g. 'file:/data/x' for '/data/x')."""
    fs, hpath = hadoop_fs(spark, path)
    return fs.makeQualified(hpath).toString()


def list_landed_files(spark: SparkSession, pattern: str) -> list[LandedFile]:
    """Files matching a glob, zero-byte files included, sorted by path. No match gives []."""
    fs, hpath = hadoop_fs(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    found = [
        LandedFile(s.getPath().toString(), int(s.getLen()), int(s.getModificationTime()))
        for s in statuses
        if s.isFile()
    ]
    return sorted(found, key=lambda f: f.path)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders matching a glob, sorted."""
    fs, hpath = hadoop_fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(hpath) or [])


def file_size(spark: SparkSession, path: str) -> int:
    fs, hpath = hadoop_fs(spark, path)
    return int(fs.getFileStatus(hpath).getLen())


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    fs, hpath = hadoop_fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def first_line(spark: SparkSession, path: str, encoding: str) -> str | None:
    """The first line of a text file that is not blank, without its line end or byte order mark."""
    fs, hpath = hadoop_fs(spark, path)
    _, buffered, decoded = _java_classes(spark.sparkContext._jvm)
    reader = buffered(decoded(fs.open(hpath), encoding))
    try:
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
    finally:
        reader.close()
    return None if line is None else line.removeprefix("\ufeff")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = hadoop_fs(spark, src)
    _, hdst = hadoop_fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise IOError(f"could not rename {src} to {dst}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (a marker or pointer), replacing it."""
    fs, hpath = hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a path this process created itself (staging output); never used on inputs."""
    fs, hpath = hadoop_fs(spark, path)
    fs.delete(hpath, True)

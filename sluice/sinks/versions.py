"""Versions of a group of Parquet tables that readers see change together.

Each version is a folder of its own that holds every table of the group; an empty marker file then makes
it the current one. No folder is renamed, which would copy all data on object stores. Readers always find
a whole version: the tables are never absent, and never from different builds.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.files import delete_own, list_paths, path_exists, qualify, write_text_file

log = logging.getLogger(__name__)

_written: set[str] = set()  # folders of versions that this process wrote
_open: set[str] = set()  # and of those it is writing now


def in_new_version(path: str) -> bool:
    """Whether ``path`` lies in a version that this process hasn't finished yet, so that nobody reads it."""
    return any(path.startswith(f"{folder}/") for folder in _open)


@dataclass(frozen=True)
class Version:
    spark: SparkSession
    folder: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this version and read it back, for the tables that depend on it."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _markers(spark: SparkSession, root: str) -> list[str]:
    """Marker files of all finished versions, oldest first. Their names are ``<number>-<folder>``."""
    return list_paths(spark, f"{root}/_versions/*-*")


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All finished versions under ``root``, oldest first."""
    root = qualify(spark, root)
    return [Version(spark, f"{root}/{marker.rsplit('-', 1)[1]}") for marker in _markers(spark, root)]


def current_version(spark: SparkSession, root: str) -> Version:
    """The version that was finished last. Keep it while reading several tables, so that they match."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"no finished version under {root}")
    return found[-1]


@contextmanager
def new_version(spark: SparkSession, root: str, keep: int = 3) -> Iterator[Version]:
    """Write the tables of a new version inside this context; leaving it makes the version current.

    After an error the version before stays current, and what was written is removed. Of the versions
    older than the ``keep`` newest ones, those that this process wrote are removed; others are only named
    in the log and by ``expired_versions``, for the storage's own clean-up.
    """
    if keep < 1:
        raise ValueError("keep at least one version")
    root = qualify(spark, root)
    version = Version(spark, f"{root}/{uuid.uuid4().hex}")
    _open.add(version.folder)
    try:
        yield version
    except BaseException:
        if path_exists(spark, version.folder):
            delete_own(spark, version.folder)
        raise
    finally:
        _open.remove(version.folder)
    markers = _markers(spark, root)
    number = int(markers[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if markers else 1
    write_text_file(spark, f"{root}/_versions/{number:010d}-{version.folder.rsplit('/', 1)[1]}", "")
    _written.add(version.folder)
    for marker, old in list(zip(_markers(spark, root), versions(spark, root), strict=True))[:-keep]:
        if old.folder in _written:
            delete_own(spark, marker)  # first, so that no reader finds a version without its tables
            delete_own(spark, old.folder)
            _written.remove(old.folder)
        else:
            log.info("version %s is past its time; this process didn't write it, so it stays", old.folder)


def expired_versions(spark: SparkSession, root: str, keep: int = 3) -> list[str]:
    """Folders of the versions older than the ``keep`` newest ones."""
    return [version.folder for version in versions(spark, root)[:-keep]]

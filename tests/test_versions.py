"""Versions of table groups: readers see whole versions only, and their number stays bounded."""

import pytest
from pyspark.sql import functions as F

from sluice.sinks import versions as v


def _publish(spark, root, n, keep=3):
    with v.new_version(spark, root, keep) as version:
        left = version.write("left", spark.range(n))
        version.write("right", left.select((F.col("id") * 10).alias("x")))


def _contents(version):
    return version.read("left").count(), version.read("right").count()


def test_tables_change_together(spark, scratch):
    root = f"{scratch}/with space"
    with pytest.raises(FileNotFoundError):
        v.current_version(spark, root)
    _publish(spark, root, 2)
    with v.new_version(spark, root) as version:
        version.write("left", spark.range(5))
        assert _contents(v.current_version(spark, root)) == (2, 2)  # half a version doesn't count
        version.write("right", spark.range(5))
    assert _contents(v.current_version(spark, root)) == (5, 5)


def test_a_failed_version_leaves_nothing(spark, scratch):
    _publish(spark, scratch, 2)
    before = v.list_paths(spark, f"{scratch}/*")
    with pytest.raises(Exception, match="bad row"):
        with v.new_version(spark, scratch) as version:
            version.write("left", spark.range(9))
            version.write("right", spark.range(9).select(F.raise_error(F.lit("bad row")).cast("long").alias("x")))
    assert _contents(v.current_version(spark, scratch)) == (2, 2)
    assert v.list_paths(spark, f"{scratch}/*") == before


def test_old_versions_go_unless_another_process_wrote_them(spark, scratch, monkeypatch):
    _publish(spark, scratch, 1)
    foreign = v.current_version(spark, scratch).folder
    monkeypatch.setattr(v, "_written", set())  # as in a new process
    for n in range(2, 7):
        _publish(spark, scratch, n, keep=2)
    assert [_contents(x) for x in v.versions(spark, scratch)] == [(1, 1), (5, 5), (6, 6)]
    assert v.expired_versions(spark, scratch, keep=2) == [foreign]
    assert len(v.list_paths(spark, f"{scratch}/*")) == 4  # three versions and the markers


def test_versions_finished_later_count(spark, scratch):
    with v.new_version(spark, scratch) as slow:
        slow.write("left", spark.range(1))
        slow.write("right", spark.range(1))
        _publish(spark, scratch, 3)
    assert _contents(v.current_version(spark, scratch)) == (1, 1)

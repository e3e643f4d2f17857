import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluice.sinks import parquet
from sluice.sinks.parquet import replace_parquet


def test_replace_parquet_replaces_and_survives_failure(spark, scratch):
    target = f"{scratch}/table"
    assert replace_parquet(spark.createDataFrame([(1,), (2,)], "x long"), target) == 2
    assert replace_parquet(spark.createDataFrame([(3,)], "x long"), target) == 1
    assert [r.x for r in spark.read.parquet(target).collect()] == [3]
    failing = spark.createDataFrame([(4,)], "x long").select(F.raise_error(F.lit("boom")).cast("long").alias("x"))
    with pytest.raises(PySparkException):
        replace_parquet(failing, target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [3]


def test_replace_parquet_moves_the_old_table_back(spark, scratch, monkeypatch):
    target = f"{scratch}/table"
    replace_parquet(spark.createDataFrame([(1,)], "x long"), target)
    rename = parquet.rename

    def failing(session, src, dst):
        if "__staging-" in src:
            raise OSError("no second rename")
        rename(session, src, dst)

    monkeypatch.setattr(parquet, "rename", failing)
    with pytest.raises(OSError):
        replace_parquet(spark.createDataFrame([(2,)], "x long"), target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]
    monkeypatch.undo()
    rename(spark, target, f"{target}.__replaced-20200101T000000-0")  # as if stopped between the renames
    bad = spark.createDataFrame([(3,)], "x long").select(F.raise_error(F.lit("boom")).cast("long").alias("x"))
    with pytest.raises(PySparkException):
        replace_parquet(bad, target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]

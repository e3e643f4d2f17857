"""Count the tokens of every document in flat token files.

Such a file is one long row of token ids in which each document ends with a certain id; there is no
index. The files are read in blocks of equal size, each by whichever task takes it, and numpy searches
a whole block at once for the end ids. A document may begin any number of blocks before the one that
holds its end, so each block's first document is completed afterwards: a running maximum over the
blocks' last ends, one number a block, tells where it began.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import stored
from sluice.sources.files import list_landed_files


def arrow_uri(path: str) -> str:
    """A path as Arrow's file systems name it; it has one name for all of Hadoop's S3 connectors."""
    return re.sub("^s3[an]://", "s3://", path)


def document_tokens(spark: SparkSession, pattern: str, end_id: int, dtype: str = "<u2", block_tokens: int = 1 << 22) -> DataFrame:
    """One row per document of the files that match ``pattern``, a glob on local, HDFS, S3 or
    other storage that Spark lists and Arrow opens.

    Returns ``file`` (its path), ``document`` (its number in the file, from 0), ``start`` (tokens of
    the file before it), ``n_tokens`` (without the end id) and ``ended``: false if the file stops
    before the document's end. Two ends in a row enclose a document of 0 tokens; empty files hold
    none. A file whose size is no multiple of the id size is an error.
    """
    width = np.dtype(dtype).itemsize
    files = [(f.path, f.size) for f in list_landed_files(spark, pattern)]
    for path, size in files:
        if size % width:
            raise ValueError(f"{path} holds a partial token")
    listed = spark.createDataFrame(files, "file string, n_bytes long").where("n_bytes > 0")
    length = F.expr(f"n_bytes div {width}")
    blocks = listed.select("file", length.alias("file_tokens"), F.explode(F.sequence(F.lit(0), length - 1, F.lit(block_tokens))).alias("first"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(arrow_uri(row["file"]))
                count = min(block_tokens, row["file_tokens"] - row["first"])
                with store.open_input_file(path) as file:
                    file.seek(row["first"] * width)
                    tokens = np.frombuffer(file.read(count * width), dtype)
                ends = np.flatnonzero(tokens == end_id) + row["first"]
                unfinished = row["first"] + count == row["file_tokens"] and tokens[-1] != end_id
                if unfinished:
                    ends = np.append(ends, row["file_tokens"])
                yield pa.RecordBatch.from_pylist([{"file": row["file"], "first": row["first"], "ends": ends, "unfinished": bool(unfinished)}], schema)

    schema = pa.schema([("file", pa.string()), ("first", pa.int64()), ("ends", pa.list_(pa.int64())), ("unfinished", pa.bool_())])
    spread = blocks.repartition(F.col("file"), F.col("first"))
    found = stored(spread.mapInArrow(run, "file string, first long, ends array<long>, unfinished boolean"), "document-ends")
    earlier = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "first", F.array_max("ends").alias("last_end"), F.size("ends").alias("n"))
    carried = summary.select(
        "file", "first",
        (F.coalesce(F.max("last_end").over(earlier), F.lit(-1)) + 1).alias("begun"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
    )
    starts = F.concat(F.array("begun"), F.transform(F.slice("ends", F.lit(1), F.size("ends") - 1), lambda e: e + 1))
    whole = found.where(F.size("ends") > 0).join(carried, ["file", "first"])
    each = whole.select("file", "documents_before", "unfinished", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "span"))
    return each.select(
        "file",
        (F.col("documents_before") + F.col("i")).alias("document"),
        F.col("span.start").alias("start"),
        (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
        (~F.col("unfinished") | (F.col("i") < F.col("n") - 1)).alias("ended"),
    )

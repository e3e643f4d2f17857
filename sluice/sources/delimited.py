"""Header-bound scans of delimited text files.

Spark's CSV reader binds the columns of a multi-file scan by *position*, using one header for
all files, so a file whose columns come in another order or spelling is silently misread. Here
every file is bound by its own header instead:

1. the first line of every file is read, and no more of it;
2. all files are read together with a positional all-string schema, dropping each file's header
   record;
3. a small table of where each file has its columns is joined to the records, and every column takes
   its value from there. A column that a file lacks is NULL for its rows.

The plan is the same however many files and layouts there are. Quoted separators, doubled quotes and quoted line breaks are honoured. A file with quoted line breaks is read
whole by one task. Large files without any are read in parts by many; ``sluice.sources.layouts`` tells
which those are.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.headers import check_names, header_names
from sluice.session import stored
from sluice.sources.files import file_size, listed_path, path_uri
from sluice.sources.layouts import FileLayout, read_header_lines

log = logging.getLogger(__name__)

SOURCE_FILE = "SOURCE_FILE"
LINE_NO = "LINE_NO"

_LISTING = threading.Lock()


@dataclass(frozen=True)
class DelimitedDialect:
    """How a dataset's files are written."""

    separator: str
    encoding: str = "UTF-8"
    quote: str = '"'


def _quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _source(path: str, root: str | None) -> str:
    return path if root is None else path.removeprefix(root.rstrip("/") + "/")


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark looks up the files of a scan with a few tasks per core. By default it starts one for each
    path, which takes longer than the lookups."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _LISTING:
        before = spark.conf.get(setting)
        spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            yield
        finally:
            spark.conf.set(setting, before)


def _bound_scan(
    spark: SparkSession,
    names: dict[str, list[str]],
    columns: list[str],
    dialect: DelimitedDialect,
    root: str | None,
    by_line: bool,
) -> DataFrame:
    """Records of the files in ``names``, which has each file's own column names, with ``columns`` (ignoring
    case), the start of the part of the file that they were read from and a running number in each part."""
    width = max(map(len, names.values()))
    fields = [f"_f{i}" for i in range(width + 1)]  # one more, to notice longer records
    options = {
        "header": True,
        "sep": dialect.separator,
        "encoding": dialect.encoding,
        "quote": dialect.quote,
        "escape": dialect.quote,
        "multiLine": not by_line,
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    with _few_listing_tasks(spark):
        raw = spark.read.schema(", ".join(f"{f} string" for f in fields)).options(**options).csv(list(names))
    # Numbered before the join, which may deal the records anew.
    raw = raw.select(
        F.array(*fields).alias("_fields"),
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    places = []
    for own in names.values():
        at = {name.lower(): i for i, name in enumerate(own)}
        places.append([at.get(name.lower()) for name in columns])
    files = pa.table(
        {
            "_uri": pa.array([path_uri(spark, path) for path in names], pa.string()),
            SOURCE_FILE: pa.array([_source(path, root) for path in names], pa.string()),
            "_width": pa.array([len(own) for own in names.values()], pa.int32()),
            "_at": pa.array(places, pa.list_(pa.int32())),
        }
    )
    # Found by URI, so that no record's path has to be decoded.
    placed = raw.join(spark.createDataFrame(files), "_uri", "left")
    path = listed_path(F.col("_uri"))
    unknown = F.raise_error(F.concat(F.lit("no header known for "), path))
    longer = F.raise_error(F.concat(F.lit("record with more fields than its header in "), path))
    # A record with more fields than its header is rejected; shorter records are NULL-padded.
    checked = placed.select(
        F.coalesce(SOURCE_FILE, unknown.cast("string")).alias(SOURCE_FILE),
        "_start",
        "_seq",
        "_at",
        F.when(F.get("_fields", F.col("_width")).isNull(), F.col("_fields")).otherwise(longer).alias("_fields"),
    )
    values = [F.get("_fields", F.get("_at", F.lit(i))).alias(name) for i, name in enumerate(columns)]
    return checked.select(SOURCE_FILE, "_start", "_seq", *values)


def _numbered(records: DataFrame) -> DataFrame:
    """Replace ``_start``, where the record's part of its file begins, and the running number ``_seq`` by
    ``LINE_NO``, the record's number in the file.

    The records are stored first, so that numbers and counts come from the same reading. Only the counts of
    records per file and part are then sorted; each record adds the count of the parts before its own.
    """
    placed = stored(records, "records")
    parts = placed.groupBy(SOURCE_FILE, "_start").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(SOURCE_FILE).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    shifts = parts.select(F.col(SOURCE_FILE).alias("_file"), F.col("_start").alias("_from"), before.alias("_shift"))
    same = (F.col(SOURCE_FILE) == F.col("_file")) & (F.col("_start") == F.col("_from"))
    names = [_quote_name(c) for c in records.columns if c not in (SOURCE_FILE, "_start", "_seq")]
    return placed.join(shifts, same).select(SOURCE_FILE, (F.col("_seq") + F.col("_shift")).alias(LINE_NO), *names)


def scan_delimited(
    spark: SparkSession,
    paths: list[str],
    dialect: DelimitedDialect,
    *,
    root: str | None = None,
    with_line_no: bool = False,
    with_order: bool = False,
    layouts: dict[str, FileLayout] | None = None,
    columns: list[str] | None = None,
) -> DataFrame | None:
    """Read ``paths`` (qualified URIs) binding each file's columns by its own normalized header.

    Returns every data record with ``SOURCE_FILE`` (relative to ``root`` when given) and, on
    request, ``LINE_NO`` (1-based record number in the file). All columns are strings; an empty
    field is NULL. Zero-byte files contribute nothing; header-only files add their columns and
    no rows. Returns None when no file has a header. ``layouts`` (by path) spares finding them again when
    the caller already knows them; without them every file is read whole.

    ``with_order`` is a cheaper ``with_line_no`` for callers that only compare records of a file: their
    ``LINE_NO`` grows along the file, but need not count from 1. ``columns`` names the columns to return, NULL
    where no file has them. Scans that are repeated for ever new files should give them: Spark then runs
    the same compiled code each time.
    """
    if not paths:
        return None
    if layouts is None:
        headers = read_header_lines(spark, paths, dialect.encoding)
        layouts = {path: FileLayout(header) for path, header in headers.items()}
    names: dict[str, list[str]] = {}
    for path in sorted(paths):
        layout = layouts.get(path)
        if layout is None:
            if file_size(spark, path):
                raise ValueError(f"no header found for {path}")
            continue
        names[path] = header_names(layout.header, dialect.separator)
        check_names(names[path], path)
    if not names:
        return None
    if columns is None:
        found: dict[str, str] = {}
        for own in names.values():
            for name in own:
                found.setdefault(name.lower(), name)
        columns = list(found.values())
    parts = []
    for by_line in (False, True):
        own = {path: n for path, n in names.items() if bool(layouts[path].by_line) == by_line}
        if own:
            parts.append(_bound_scan(spark, own, columns, dialect, root, by_line))
    records = reduce(DataFrame.unionByName, parts)
    in_parts = any(layouts[path].by_line for path in names)
    if with_line_no or (with_order and in_parts):
        return _numbered(records)
    if with_order:  # one task reads a whole file, so its running number will do
        return records.withColumnRenamed("_seq", LINE_NO).drop("_start")
    return records.drop("_start", "_seq")

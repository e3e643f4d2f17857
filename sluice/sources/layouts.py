"""What a scan must know of delimited files before it reads them: the header line of each, and whether a
large one can be read in parts.

Both are found once. They are kept in this process and, in a folder of their choice, for later ones: only
files that are new, or changed since, are opened again.
"""

from __future__ import annotations

import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluice.sources.files import LandedFile, first_line, path_exists, rename, source_path, write_text_file

# Encodings in which the bytes of a quote and a line end mean nothing else, so a file can be cut at lines.
_CUT_AT_LINES = ("UTF-8", "US-ASCII", "ISO-8859-", "WINDOWS-125")
_CONTROL = "".join(map(chr, range(33)))
_STORED = "path string, size long, modified_ms long, encoding string, header string, by_line boolean"


@dataclass(frozen=True)
class FileLayout:
    """``by_line``: whether every line is a record of its own; None if the file is too small for it to
    matter."""

    header: str
    by_line: bool | None = None


_Key = tuple[str, int, int, str]
# Layouts by path, size, modification time and encoding: a file that keeps these keeps its layout.
_KNOWN: dict[_Key, FileLayout] = {}
_LOCK = threading.Lock()


def read_header_lines(spark: SparkSession, paths: list[str], encoding: str) -> dict[str, str]:
    """The first line with text of every file that has one, by path. Only the start of each file is
    read, so the cost grows with the number of files and not with their size."""
    with ThreadPoolExecutor(max_workers=32) as pool:
        lines = pool.map(lambda path: first_line(spark, path, encoding), paths)
        return {path: line for path, line in zip(paths, lines, strict=True) if line is not None}


def files_read_by_line(spark: SparkSession, paths: list[str], quote: str) -> set[str]:
    """Those of ``paths`` in which every line is a record of its own.

    A record goes on after a line end only inside quotes, and then its first line holds an odd number of
    quotes. Lines of nothing but white space count against a file too, since a reader of single lines
    drops them. The files are read in parts by many tasks.
    """
    if not paths:
        return set()
    value = F.col("value")
    quotes = F.octet_length(value) - F.octet_length(F.replace(value, F.lit(quote), F.lit("")))
    blank = (F.octet_length(value) > 0) & (F.btrim(value, F.lit(_CONTROL)) == "")
    unfit = spark.read.text(paths).select(source_path().alias("path"), "value").where((quotes % 2 == 1) | blank)
    return set(paths) - {r.path for r in unfit.select("path").distinct().collect()}


def _load(spark: SparkSession, store: str, encoding: str) -> dict[_Key, FileLayout]:
    found: dict[_Key, FileLayout] = {}
    if path_exists(spark, store):
        rows = spark.read.schema(_STORED).json(store).where(F.col("encoding") == encoding)
        for r in rows.collect():  # one for each landed file, as many as the scan has paths
            key = (r.path, r.size, r.modified_ms, r.encoding)
            if key not in found or r.by_line is not None:
                found[key] = FileLayout(r.header, r.by_line)
    return found


def _save(spark: SparkSession, store: str, layouts: dict[_Key, FileLayout]) -> None:
    """Add layouts to the store, in one step. Readers skip names that start with an underscore."""
    names = ("path", "size", "modified_ms", "encoding")
    lines = [json.dumps(dict(zip(names, key, strict=True)) | asdict(layout)) for key, layout in layouts.items()]
    name = uuid.uuid4().hex
    write_text_file(spark, f"{store}/_{name}", "\n".join(lines) + "\n")
    rename(spark, f"{store}/_{name}", f"{store}/{name}.json")


def file_layouts(spark: SparkSession, files: list[LandedFile], encoding: str, quote: str, store: str | None = None) -> dict[str, FileLayout]:
    """The layout of every file with text, by path. ``store`` is the folder that keeps them for later
    processes."""
    keys = {f.path: (f.path, f.size, f.modified_ms, encoding) for f in files if f.size > 0}
    with _LOCK:
        known = {key: _KNOWN[key] for key in keys.values() if key in _KNOWN}
    if store and len(known) < len(keys):
        known |= {k: v for k, v in _load(spark, store, encoding).items() if k not in known}
    fresh: dict[_Key, FileLayout] = {}
    headers = read_header_lines(spark, [p for p, key in keys.items() if key not in known], encoding)
    fresh |= {keys[path]: FileLayout(header) for path, header in headers.items()}
    if encoding.upper().startswith(_CUT_AT_LINES):
        split = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
        layouts = known | fresh
        large = [p for p, key in keys.items() if key[1] > split and key in layouts and layouts[key].by_line is None]
        by_line = files_read_by_line(spark, large, quote)
        fresh |= {keys[p]: replace(layouts[keys[p]], by_line=p in by_line) for p in large}
    if store and fresh:
        _save(spark, store, fresh)
    known |= fresh
    with _LOCK:
        _KNOWN.update({key: known[key] for key in keys.values() if key in known})
    return {path: known[key] for path, key in keys.items() if key in known}

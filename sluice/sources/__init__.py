"""Readers: landed-file listing, per-file header lines, and header-bound delimited scans."""

from sluice.sources.files import LandedFile, list_landed_files, qualify
from sluice.sources.delimited import DelimitedDialect, scan_delimited
from sluice.sources.layouts import FileLayout, file_layouts, read_header_lines
from sluice.sources.tables import read_table

__all__ = [
    "LandedFile",
    "list_landed_files",
    "qualify",
    "DelimitedDialect",
    "FileLayout",
    "file_layouts",
    "read_header_lines",
    "scan_delimited",
    "read_table",
]

"""The header-name rule.

A raw header field becomes a column name by: upper-casing; Unicode NFKD decomposition;
deleting every character that is neither a word character nor white space (combining accents,
'-', '.', '(', '%', control bytes such as 0x96 decoded as Latin-1); turning each white-space run
into '_'; collapsing runs of '_'; trimming '_' from both ends; and prefixing lower-case 'col_'
when the result starts with a digit. A blank field at 0-based position k is first named
'Unnamed: k', as the pandas CSV reader does.

Header names are few (one line per file), so this runs in Python on the driver, or as a
vectorised pandas UDF when the names live in a DataFrame.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_PARTS = re.compile(r"[^\s_]+")


def blank_field_name(position: int) -> str:
    return f"Unnamed: {position}"


def normalize_name(raw: str) -> str:
    """Apply the header-name rule to one field (not idempotent: apply it once)."""
    decomposed = unicodedata.normalize("NFKD", raw.upper())
    kept = (c for c in decomposed if c.isalnum() or c.isspace() or c == "_")
    name = "_".join(_PARTS.findall("".join(kept)))
    return "col_" + name if name[:1].isdecimal() else name


def split_header(header: str, separator: str) -> list[str]:
    """Split a header line (which holds no quotes) into its raw fields, keeping trailing blanks."""
    return header.split(separator)


def header_names(header: str, separator: str) -> list[str]:
    """Normalized column names of a header line, blank fields named 'Unnamed: k' first."""
    names = []
    for k, field in enumerate(split_header(header, separator)):
        names.append(normalize_name(blank_field_name(k) if field.strip() == "" else field))
    return names


def check_names(names: list[str], where: str) -> None:
    """Reject empty names and names that collide when case is ignored (as Spark resolves them)."""
    seen: dict[str, str] = {}
    for name in names:
        if name == "":
            raise ValueError(f"{where}: a header field normalizes to an empty name")
        folded = name.casefold()
        if folded in seen:
            raise ValueError(f"{where}: header names {seen[folded]!r} and {name!r} collide")
        seen[folded] = name


# Ship this module's functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _normalize_names_udf(raw: pd.Series) -> pd.Series:
    return raw.map(lambda v: None if v is None else normalize_name(v))


def normalize_name_col(raw: Column) -> Column:
    """Header-name rule over a column of raw field names (vectorised pandas UDF)."""
    return _normalize_names_udf(raw)

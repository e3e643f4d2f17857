"""Text cleaning expressions used by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens that the pandas CSV reader turns into NULL by default. They are matched
# exactly: case-sensitive and without trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space. Spark's one-argument trim() only removes
# the plain space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or only Unicode white space; NULL for NULL."""
    return strip_whitespace(c) == ""


def empty_to_null(c: Column | str) -> Column:
    """Replace the whole value '' with NULL (not a substring replacement)."""
    return F.nullif(_col(c), F.lit(""))


def null_tokens_to_null(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def zero_fill(c: Column | str, width: int = 8) -> Column:
    """Left-pad with '0' to ``width`` characters without ever shortening.

    A leading sign stays in front of the padding ('-12' -> '-0000012'); values already
    ``width`` characters or longer are returned unchanged; NULL stays NULL.
    """
    c = _col(c)
    signed = c.startswith("-") | c.startswith("+")
    return (
        F.when(F.length(c) >= width, c)
        .when(signed, F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, width), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def pad_key_or_null(c: Column | str, width: int = 8, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Join key of a complaint: NULL for NULL, a missing-value token or blank text; otherwise
    the *unstripped* value zero-filled to ``width`` (so ' 208' becomes '0000 208')."""
    c = _col(c)
    usable = ~c.isin(list(tokens)) & ~is_blank(c)
    return F.when(usable, zero_fill(c, width))


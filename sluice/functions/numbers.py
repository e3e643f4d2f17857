"""Number parsing. Two flavours: strict parsers that fail the job naming the column, and
lenient parsers that turn anything unparseable into NULL while keeping the row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.text import NULL_TOKENS, strip_whitespace

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL_POINT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_or_fail(c: Column, faulty: Column, name: str) -> Column:
    """Integer text to bigint. Of the rest, what is ``faulty`` raises an error that names ``name``, and
    other values are NULL. ``c`` is often a costly expression, so sound values need it as few times as possible."""
    beyond = F.concat(F.lit(f"column {name} holds an integer beyond 64 bits: "), c)
    other = F.concat(F.lit(f"column {name} holds a non-integer value: "), c)
    return F.coalesce(try_long(c), F.when(faulty, F.raise_error(F.when(c.rlike(_INTEGER), beyond).otherwise(other)).cast("long")))


def parse_integer_strict(c: Column | str, name: str) -> Column:
    """Integer text (optional sign, ASCII digits) to bigint; NULL stays NULL; anything else
    raises an error that names ``name``. Does not depend on the session's ANSI setting."""
    c = _col(c)
    return _integer_or_fail(c, c.isNotNull(), name)


def parse_count(c: Column | str, name: str) -> Column:
    """Customer-count rule of the trusted complaint table: strip Unicode white space, '' to
    NULL, then a strict integer."""
    stripped = strip_whitespace(_col(c))
    return _integer_or_fail(stripped, stripped != "", name)


def parse_count_tokens(c: Column | str, name: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Raw-text count rule: a missing-value token (exact), then strip, '' to NULL, strict integer."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), parse_count(c, name)).cast("long")


def parse_count_stripped_tokens(c: Column | str, name: str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Analytic count rule: strip first, then NULL for '' or a token, else a strict integer."""
    s = strip_whitespace(_col(c))
    return F.when(~s.isin(list(tokens)), parse_integer_strict(s, name)).cast("long")


def try_long(c: Column | str) -> Column:
    """Lenient bigint: optional sign and digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("long"))


def try_double(c: Column | str) -> Column:
    """Lenient double with a decimal point ('4,1' and 'n/d' give NULL)."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_POINT), c.try_cast("double"))

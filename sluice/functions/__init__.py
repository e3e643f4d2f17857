"""Column-level building blocks. Everything here returns a ``Column`` and runs inside the JVM,
except :mod:`sluice.functions.headers`, which works on header names (a handful of strings)."""

from sluice.functions.text import (
    NULL_TOKENS,
    empty_to_null,
    is_blank,
    null_tokens_to_null,
    pad_key_or_null,
    strip_whitespace,
    zero_fill,
)
from sluice.functions.numbers import parse_count, parse_integer_strict, try_double, try_long

__all__ = [
    "NULL_TOKENS",
    "empty_to_null",
    "is_blank",
    "null_tokens_to_null",
    "pad_key_or_null",
    "strip_whitespace",
    "zero_fill",
    "parse_count",
    "parse_integer_strict",
    "try_double",
    "try_long",
]

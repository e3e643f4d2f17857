"""Column types of landed files, found from all their records.

Each file's records are summed up once per column: how many values are filled, how many of those are
numbers, and whether a number has leading zeros, a fraction or more than 64 bits. Such summaries add up, so
the same rule gives the type of a column in one file and in all of them, whatever the order of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import try_double, try_long
from sluice.functions.text import null_tokens_to_null
from sluice.sources.delimited import LINE_NO, SOURCE_FILE

_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_PADDED = r"^[+-]?0[0-9]"
_COUNTS = ("n_filled", "n_numbers", "n_padded", "n_fractions")


def _value(name: str, tokens: tuple[str, ...]) -> Column:
    """A cell's text, NULL where it is empty or one of the missing-value ``tokens``."""
    return null_tokens_to_null(F.col(f"`{name}`"), ("", *tokens))


def _type(counts: dict[str, Column], least_numbers: float) -> Column:
    text = (counts["n_filled"] == 0) | (counts["n_numbers"] < counts["n_filled"] * least_numbers) | (counts["n_padded"] > 0)
    return F.when(text, "string").when(counts["n_fractions"] == 0, "bigint").otherwise("double")


def infer_types(records: DataFrame, tokens: tuple[str, ...] = (), least_numbers: float = 0.9) -> DataFrame:
    """One row per column of a text scan: ``column_name``, ``type`` (bigint, double or string), ``n_filled``
    (values that aren't missing), ``n_nulled`` (those that the type can't hold) and ``file_types``, the types
    that single files have.

    A column is text unless at least the share ``least_numbers`` of its filled values are numbers and none of
    them has leading zeros, which a number would lose: ``'007'`` never becomes 7. A scan without columns of
    its own gives no rows.
    """
    names = [c for c in records.columns if c not in (SOURCE_FILE, LINE_NO) and not c.startswith("UNNAMED_")]
    if not names:
        return records.sparkSession.createDataFrame([], "column_name string, type string, n_filled long, n_nulled long, file_types string")
    per_file = []
    for name in names:
        value = _value(name, tokens)
        number = value.rlike(_NUMBER)
        fraction = number & (F.contains(value, F.lit(".")) | try_long(value).isNull())
        per_file.append(F.struct(
            F.lit(name).alias("column_name"), F.count(value).alias("n_filled"), F.count_if(number).alias("n_numbers"),
            F.count_if(number & value.rlike(_PADDED)).alias("n_padded"), F.count_if(fraction).alias("n_fractions"),
        ))
    files = records.groupBy(SOURCE_FILE).agg(F.array(*per_file).alias("columns")).select(F.inline("columns"))
    own = F.when(F.col("n_filled") > 0, _type({c: F.col(c) for c in _COUNTS}, least_numbers))
    sums = files.groupBy("column_name").agg(*[F.sum(c).alias(c) for c in _COUNTS], F.array_sort(F.collect_set(own)).alias("types"))
    # A column that only files without records have is in no summary.
    listed = records.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    found = listed.join(sums, "column_name", "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in _COUNTS}
    kind = _type(counts, least_numbers)
    nulled = F.when(kind == "string", 0).otherwise(counts["n_filled"] - counts["n_numbers"])
    return found.select(
        "column_name", kind.alias("type"), counts["n_filled"].alias("n_filled"), nulled.cast("long").alias("n_nulled"),
        F.when(F.size("types") > 0, F.array_join("types", ",")).alias("file_types"),
    )


def with_types(records: DataFrame, types: dict[str, str], tokens: tuple[str, ...] = ()) -> DataFrame:
    """The records with each column of ``types`` in its type. Missing values, and those that the type can't
    hold, become NULL; no record is dropped. Other columns stay as they are."""
    parse = {"bigint": try_long, "double": try_double, "string": lambda value: value}
    return records.select(*[parse[types[c]](_value(c, tokens)).alias(c) if c in types else F.col(f"`{c}`") for c in records.columns])

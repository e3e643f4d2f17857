"""Combining tables: a diagonal union that reconciles types, matching on alternative key sets, and a
skew-tolerant left fan-out of a large fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBERS = (*_WHOLE, T.FloatType, T.DoubleType)


def common_type(types: list[T.DataType]) -> str | None:
    """The type that holds all values of ``types`` as they are, or None if there is none. Numbers beside text
    become text and never the other way round, so ``'007'`` stays ``'007'``."""
    kinds = [t for t in types if not isinstance(t, T.NullType)]
    if len({t.simpleString() for t in kinds}) <= 1:
        return kinds[0].simpleString() if kinds else "string"
    if all(isinstance(t, _WHOLE) for t in kinds):
        return "bigint"
    if all(isinstance(t, _NUMBERS) for t in kinds):
        return "double"
    if all(isinstance(t, (T.StringType, *_NUMBERS)) for t in kinds):
        return "string"
    if all(isinstance(t, (T.DateType, T.TimestampType)) for t in kinds):
        return "timestamp"
    return None


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, ignoring case; a column that a frame lacks is NULL there. A column whose
    type differs between frames gets their common one (see ``common_type``). If any has none, the error
    names them all."""
    fields: dict[str, list[T.StructField]] = {}
    for frame in frames:
        for field in frame.schema.fields:
            fields.setdefault(field.name.lower(), []).append(field)
    types = {name: common_type([f.dataType for f in own]) for name, own in fields.items()}
    apart = [f"{own[0].name} ({', '.join(sorted({f.dataType.simpleString() for f in own}))})" for name, own in fields.items() if types[name] is None]
    if apart:
        raise TypeError(f"columns without a common type: {'; '.join(apart)}")

    def cast(frame: DataFrame) -> DataFrame:
        return frame.select(*[F.col(f"`{f.name}`").cast(types[f.name.lower()]).alias(fields[f.name.lower()][0].name) for f in frame.schema.fields])

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(cast, frames))


def _left_join(left: DataFrame, right: DataFrame, keys: dict[str, str], payload: list[str]) -> DataFrame:
    """``left LEFT JOIN right``, where ``keys`` names the column of ``right`` for each of ``left``; keeps
    ``payload`` of ``right``.

    It is planned as an inner join plus an anti join on the distinct keys of ``right``: an inner join
    lets adaptive execution broadcast a small left side or split a hot key of ``right`` across tasks,
    which a left outer join with a skewed right side cannot do.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    partner = right.select(*[F.col(c).alias(name) for c, name in zip(keys.values(), names, strict=True)], *payload).dropna(subset=names)
    known = partner.select(*names).distinct()

    def same(other: DataFrame) -> F.Column:
        return reduce(lambda a, b: a & b, [left[c] == other[name] for c, name in zip(keys, names, strict=True)])

    matched = left.join(partner, same(partner), "inner").select(*left.columns, *payload)
    nulls = [F.lit(None).cast(partner.schema[c].dataType).alias(c) for c in payload]
    return matched.unionByName(left.join(known, same(known), "left_anti").select(*left.columns, *nulls))


def match_on_key_sets(
    left: DataFrame,
    right: DataFrame,
    key_sets: list[list[str]],
    left_columns: list[str],
    payload: list[str],
) -> DataFrame:
    """Left-join ``left`` to ``right`` once per key set and keep the distinct union of all
    branches, including each branch's NULL-padded rows.

    This is neither a fallback join nor an OR join: a left row matched in one branch also keeps
    that other branch's NULL-padded row, and rows only merge when identical. Each branch is an
    equi-join (NULL never matches), so no branch plans as a nested loop.
    """
    base = left.select(*left_columns)
    branches = [_left_join(base, right, {key: key for key in keys}, payload) for keys in key_sets]
    return reduce(lambda a, b: a.unionByName(b), branches).distinct()


def fan_out_facts(
    left: DataFrame,
    facts: DataFrame,
    left_key: str,
    fact_key: str,
    fact_columns: list[str],
) -> DataFrame:
    """``left LEFT JOIN facts ON left_key = fact_key``, keeping ``fact_columns`` of the facts.

    Each left row repeats once per matching fact and appears once, NULL-padded, without one. An empty key
    matches nothing.
    """
    return _left_join(left, facts.where(F.col(fact_key) != ""), {left_key: fact_key}, fact_columns)

"""Typed view of raw complaint records shared by the complaint analytics.

Every analytic reads the raw ``complaint_lines`` text and derives, per record:

* ``key``: NULL for NULL, a missing-value token or blank text; else the unstripped text
  zero-filled to 8 characters (the report's join key rule);
* ``year``: the year text as an integer, NULL when missing or unparseable;
* ``quarter``: the leading digit (1 to 4) of the quarter text ('3º' gives 3);
* ``qidx``: year * 4 + quarter - 1, a dense calendar-quarter index;
* counts: stripped of Unicode white space; NULL, '' or a token gives NULL; else an integer
  (anything else fails the job, naming the column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import parse_count_stripped_tokens
from sluice.functions.text import pad_key_or_null, strip_whitespace

COUNT_SOURCES = {
    "upheld": "quantidade_de_reclamacoes_reguladas_procedentes",
    "regulated_other": "quantidade_de_reclamacoes_reguladas_outras",
    "unregulated": "quantidade_de_reclamacoes_nao_reguladas",
    "total": "quantidade_total_de_reclamacoes",
    "customers": "quantidade_total_de_clientes_ccs_e_scr",
    "ccs": "quantidade_de_clientes_ccs",
    "scr": "quantidade_de_clientes_scr",
}


def year_of(text: Column) -> Column:
    s = strip_whitespace(text)
    return F.when(s.rlike(r"^[0-9]{1,9}\z"), s.cast("int"))


def quarter_of(text: Column) -> Column:
    digit = F.regexp_extract(text, r"^([1-4])", 1)
    return F.when(digit != "", digit.cast("int"))


def complaint_records(lines: DataFrame, counts: list[str] | None = None) -> DataFrame:
    """Add key, year, quarter, qidx and the parsed counts (all of them unless ``counts``
    names a subset) to the raw complaint records; the raw columns stay."""
    wanted = list(COUNT_SOURCES) if counts is None else counts
    year = year_of(F.col("ano"))
    quarter = quarter_of(F.col("trimestre"))
    derived = {
        "key": pad_key_or_null(F.col("cnpj_if")),
        "year": year,
        "quarter": quarter,
        "qidx": year.cast("long") * 4 + quarter - 1,
    }
    for name in wanted:
        derived[name] = parse_count_stripped_tokens(F.col(COUNT_SOURCES[name]), COUNT_SOURCES[name])
    return lines.withColumns(derived)


def keyed_quarters(lines: DataFrame, counts: list[str] | None = None) -> DataFrame:
    """Records with a key, a year and a quarter."""
    recs = complaint_records(lines, counts)
    return recs.where(F.col("key").isNotNull() & F.col("year").isNotNull() & F.col("quarter").isNotNull())


def registry_keys(bank_lines: DataFrame) -> DataFrame:
    """Bank registry records with ``cnpj_key``: the cnpj text ('' as NULL) zero-filled to 8."""
    from sluice.functions.text import zero_fill

    return bank_lines.withColumn("cnpj_key", zero_fill(F.nullif(F.col("cnpj"), F.lit(""))))


# --- the same record rules in DuckDB SQL, used by the reference queries of the analytics -----

# Unicode White_Space as a regular-expression class (DuckDB's \s is ASCII only).
WS_CLASS_SQL = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)) + ")"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS_SQL}+|{WS_CLASS_SQL}+$', '', 'g')"


def zero_fill_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) >= 8 THEN {x} "
        f"WHEN substr({x}, 1, 1) IN ('-', '+') THEN substr({x}, 1, 1) || lpad(substr({x}, 2), 7, '0') "
        f"ELSE lpad({x}, 8, '0') END"
    )


def key_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN {TOKENS_SQL} OR regexp_full_match({x}, '{WS_CLASS_SQL}*') THEN NULL ELSE {zero_fill_sql(x)} END"


def count_sql(x: str) -> str:
    s = strip_sql(x)
    return f"CASE WHEN {s} IS NULL OR {s} IN {TOKENS_SQL} THEN NULL ELSE CAST({s} AS BIGINT) END"


YEAR_SQL = f"CASE WHEN regexp_full_match({strip_sql('ano')}, '[0-9]{{1,9}}') THEN CAST({strip_sql('ano')} AS INTEGER) END"
QUARTER_SQL = "CASE WHEN regexp_matches(trimestre, '^[1-4]') THEN CAST(substr(trimestre, 1, 1) AS INTEGER) END"

# All complaint records with the derived columns, as a DuckDB subquery.
COMPLAINT_RECORDS_SQL = (
    "(SELECT *, "
    + f"{key_sql('cnpj_if')} AS key, {YEAR_SQL} AS year, {QUARTER_SQL} AS quarter, "
    + ", ".join(f"{count_sql(src)} AS {name}" for name, src in COUNT_SOURCES.items())
    + " FROM complaint_lines)"
)
KEYED_QUARTERS_SQL = f"(SELECT *, CAST(year AS BIGINT) * 4 + quarter - 1 AS qidx FROM {COMPLAINT_RECORDS_SQL} WHERE key IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL)"
_REGISTRY_CNPJ = "NULLIF(cnpj, '')"
REGISTRY_KEYS_SQL = f"(SELECT *, {zero_fill_sql(_REGISTRY_CNPJ)} AS cnpj_key FROM bank_lines)"

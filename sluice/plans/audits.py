"""Data-quality audits over the raw record tables: repeats, key rules, registry conflicts,
missing-value tokens, employer file kinds and institution families."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import parse_count_tokens
from sluice.functions.text import NULL_TOKENS, pad_key_or_null, zero_fill
from sluice.operators.components import connected_components
from sluice.plans.complaint_facts import (
    COUNT_SOURCES,
    REGISTRY_KEYS_SQL,
    TOKENS_SQL,
    complaint_records,
    key_sql,
    registry_keys,
    strip_sql,
    zero_fill_sql,
)
from sluice.session import stored

RECORD_ID = ("file_path", "line_no")


def zero_fill_report(bank_lines: DataFrame) -> DataFrame:
    """Every bank record's raw tax ID and its zero-filled form."""
    return bank_lines.select("file_path", "line_no", F.col("cnpj").alias("raw"), zero_fill("cnpj").alias("filled"))


def pad_key_report(lines: DataFrame) -> DataFrame:
    """Every complaint record's raw institution key and its join key."""
    return lines.select("file_path", "line_no", F.col("cnpj_if").alias("raw"), pad_key_or_null("cnpj_if").alias("key"))


def parse_count_report(lines: DataFrame) -> DataFrame:
    """The three customer counts of every complaint record parsed as integers; a value that is
    neither a token, blank nor an integer fails the query, naming its column."""
    cols = [COUNT_SOURCES[c] for c in ("customers", "ccs", "scr")]
    return lines.select("file_path", "line_no", *[parse_count_tokens(F.col(c), c).alias(c) for c in cols])


def duplicate_record_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: records, distinct records over the value columns (NULLs equal) and repeats."""
    parts = []
    for name, df in tables.items():
        values = [c for c in df.columns if c not in RECORD_ID]
        n_records = df.select(F.count(F.lit(1))).scalar()
        distinct = df.select(*values).distinct().select(F.count(F.lit(1)).alias("n_distinct"))
        parts.append(
            distinct.select(
                F.lit(name).alias("dataset"),
                n_records.alias("n_records"),
                F.col("n_distinct"),
                (n_records - F.col("n_distinct")).alias("n_repeated"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def registry_key_conflicts(bank_lines: DataFrame) -> DataFrame:
    """Bank keys that the registry gives more than one (segment, name) pair."""
    recs = registry_keys(bank_lines).where(F.col("cnpj_key").isNotNull())
    recs = recs.select(
        "cnpj_key", F.nullif(F.col("segmento"), F.lit("")).alias("seg"), F.nullif(F.col("nome"), F.lit("")).alias("nom")
    )
    pairs = recs.groupBy("cnpj_key", "seg", "nom").agg(F.count(F.lit(1)).alias("n"))
    per_key = pairs.groupBy(F.col("cnpj_key").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.count_distinct("seg").alias("n_segments"),
        F.count_distinct("nom").alias("n_names"),
        F.sum("n").alias("n_records"),
    )
    return per_key.where(F.col("n_variants") >= 2)


def employer_source_overlap(employer_lines: DataFrame) -> DataFrame:
    """Employers present in both kinds of review file, with record counts from each."""
    match = F.col("cnpj").isNull() & F.col("segmento").isNotNull()
    match_less = F.col("segmento").isNull() & F.col("cnpj").isNotNull()
    per_name = employer_lines.where(F.col("employer_name").isNotNull()).groupBy("employer_name").agg(
        F.count_if(match).alias("n_match"), F.count_if(match_less).alias("n_match_less")
    )
    return per_name.where((F.col("n_match") > 0) & (F.col("n_match_less") > 0))


def unmatched_employers(employer_lines: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Employer records that match no bank record by tax ID or by (segment, name)."""
    def blank(c: str):
        return F.nullif(F.col(c), F.lit(""))

    employers = employer_lines.select(
        "file_path",
        "line_no",
        zero_fill(blank("cnpj")).alias("cnpj"),
        blank("segmento").alias("segmento"),
        blank("nome").alias("nome"),
    )
    banks = bank_lines.select(
        zero_fill(blank("cnpj")).alias("b_cnpj"), blank("segmento").alias("b_segmento"), blank("nome").alias("b_nome")
    )
    by_id = banks.where(F.col("b_cnpj").isNotNull()).select("b_cnpj").distinct()
    by_name = banks.where(F.col("b_segmento").isNotNull() & F.col("b_nome").isNotNull()).select("b_segmento", "b_nome").distinct()
    left = employers.join(by_id, employers["cnpj"] == by_id["b_cnpj"], "left_anti")
    cond = (left["segmento"] == by_name["b_segmento"]) & (left["nome"] == by_name["b_nome"])
    return left.join(by_name, cond, "left_anti")


def null_token_census(lines: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """How often each exact missing-value token occurs per complaint column."""
    values = [c for c in lines.columns if c not in RECORD_ID]
    long = lines.select(*values).unpivot([], values, "column_name", "token")
    hits = long.where(F.col("token").isin(list(tokens)))
    return hits.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("n_records"))


def conglomerate_components(lines: DataFrame) -> DataFrame:
    """Connected families of institution keys linked by sharing a published (folded) name: every
    key with the smallest key of its family and the family's size."""
    from sluice.plans.complaint_analytics import fold_name

    recs = complaint_records(lines, []).where(F.col("key").isNotNull())
    named = recs.select("key", fold_name(F.col("instituicao_financeira")).alias("name")).distinct()
    named = stored(named, "key-names")
    # Linking each key to the smallest with the same name connects all that share it.
    smallest = named.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("key").alias("a"))
    families = connected_components(named.join(smallest, "name").select("a", F.col("key").alias("b")))
    keys = named.select("key").distinct().join(families, F.col("key") == F.col("node"), "left")
    keys = stored(keys.select("key", F.coalesce("component", "key").alias("family")), "families")
    return keys.join(keys.groupBy("family").agg(F.count(F.lit(1)).alias("family_size")), "family").select("key", "family", "family_size")


# --- reference SQL (DuckDB, over the record tables registered as views) ---------------------

ZERO_FILL_SQL = f"SELECT file_path, line_no, cnpj AS raw, {zero_fill_sql('cnpj')} AS filled FROM bank_lines"

PAD_KEY_OR_NULL_SQL = f"SELECT file_path, line_no, cnpj_if AS raw, {key_sql('cnpj_if')} AS key FROM complaint_lines"


def _strict_count_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN {TOKENS_SQL} OR {strip_sql(c)} = '' THEN NULL ELSE CAST({strip_sql(c)} AS BIGINT) END AS {c}"


PARSE_COUNT_SQL = (
    "SELECT file_path, line_no, "
    + ", ".join(_strict_count_sql(COUNT_SOURCES[c]) for c in ("customers", "ccs", "scr"))
    + " FROM complaint_lines"
)


def _dup_sql(table: str, values: str) -> str:
    return (
        f"SELECT '{table}' AS dataset, (SELECT count(*) FROM {table}) AS n_records, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {values} FROM {table})) AS n_distinct, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {values} FROM {table})) AS n_repeated"
    )


DUPLICATE_RECORD_REPORT_SQL = " UNION ALL ".join(
    [
        _dup_sql("bank_lines", "* EXCLUDE (file_path, line_no)"),
        _dup_sql("employer_lines", "* EXCLUDE (file_path, line_no)"),
        _dup_sql("complaint_lines", "* EXCLUDE (file_path, line_no)"),
    ]
)

REGISTRY_KEY_CONFLICTS_SQL = f"""
WITH r AS (SELECT cnpj_key, NULLIF(segmento, '') AS seg, NULLIF(nome, '') AS nom FROM {REGISTRY_KEYS_SQL} WHERE cnpj_key IS NOT NULL),
p AS (SELECT cnpj_key, seg, nom, count(*) AS n FROM r GROUP BY ALL)
SELECT cnpj_key AS cnpj, count(*) AS n_variants, count(DISTINCT seg) AS n_segments, count(DISTINCT nom) AS n_names,
       CAST(sum(n) AS BIGINT) AS n_records
FROM p GROUP BY cnpj_key HAVING count(*) >= 2"""

EMPLOYER_SOURCE_OVERLAP_SQL = """
SELECT employer_name,
       count(*) FILTER (WHERE cnpj IS NULL AND segmento IS NOT NULL) AS n_match,
       count(*) FILTER (WHERE segmento IS NULL AND cnpj IS NOT NULL) AS n_match_less
FROM employer_lines WHERE employer_name IS NOT NULL GROUP BY employer_name
HAVING n_match > 0 AND n_match_less > 0"""

_E_CNPJ = zero_fill_sql("NULLIF(e.cnpj, '')")
_B_CNPJ = zero_fill_sql("NULLIF(b.cnpj, '')")
UNMATCHED_EMPLOYERS_SQL = f"""
SELECT e.file_path, e.line_no, {_E_CNPJ} AS cnpj, NULLIF(e.segmento, '') AS segmento, NULLIF(e.nome, '') AS nome
FROM employer_lines e
WHERE NOT EXISTS (SELECT 1 FROM bank_lines b WHERE {_B_CNPJ} = {_E_CNPJ})
  AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE NULLIF(b.segmento, '') = NULLIF(e.segmento, '') AND NULLIF(b.nome, '') = NULLIF(e.nome, ''))"""

NULL_TOKEN_CENSUS_SQL = f"""
SELECT column_name, token, count(*) AS n_records FROM (
  UNPIVOT (SELECT * EXCLUDE (file_path, line_no) FROM complaint_lines) ON COLUMNS(*) INTO NAME column_name VALUE token)
WHERE token IN {TOKENS_SQL} GROUP BY column_name, token"""

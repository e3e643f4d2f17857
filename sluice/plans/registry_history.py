"""Bank versions over time, and the delivery report's content as a star schema.

The report repeats complaints for every employer of a bank, so its counts can't be summed. Here banks,
employers and complaints are tables of their own, and each complaint names the version of its bank that
was in force when its file landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sluice.plans import jobs
from sluice.plans import schema as S
from sluice.plans.complaint_facts import key_sql, registry_keys, strip_sql, TOKENS_SQL, zero_fill_sql
from sluice.sinks.parquet import replace_parquet
from sluice.sinks.versions import new_version
from sluice.sources.delimited import LINE_NO, SOURCE_FILE


def as_scanned(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Raw records with the columns that a scan of their files gives: upper case, '' as NULL."""
    text = [F.nullif(F.col(c.lower()), F.lit("")).alias(c) for c in columns]
    return lines.select(F.col("file_path").alias(SOURCE_FILE), F.col("line_no").alias(LINE_NO), *text)


def landing_times(files: DataFrame) -> DataFrame:
    return files.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))


def bank_registry_history(bank_lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per version of a bank's segment and name, with the period in which it was valid.

    A file states what its last record of a CNPJ says; of files that landed together, the one with
    the largest path counts. A version ends when another one starts; VALID_TO of the current is NULL.
    """
    records = registry_keys(bank_lines).where("cnpj_key IS NOT NULL").join(landing_times(files), "file_path")
    state = F.struct(F.nullif("segmento", F.lit("")).alias("SEGMENTO"), F.nullif("nome", F.lit("")).alias("NOME"))
    stated = records.groupBy(F.col("cnpj_key").alias("CNPJ"), F.col("landed_at").alias("VALID_FROM")).agg(
        F.max_by(state, F.struct("file_path", "line_no")).alias("state")
    )
    in_time = Window.partitionBy("CNPJ").orderBy("VALID_FROM")
    changes = stated.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("CNPJ", "state.*", "VALID_FROM", F.lead("VALID_FROM").over(in_time).alias("VALID_TO"))


def bank_employers(bank_lines: DataFrame, employer_lines: DataFrame) -> DataFrame:
    """The distinct employer records of every CNPJ, by both ways of matching them."""
    banks = jobs.clean_banks(as_scanned(bank_lines, S.BANK_COLUMNS))
    employers = jobs.clean_employers(as_scanned(employer_lines, S.EMPLOYER_KEYS + S.EMPLOYER_PAYLOAD))
    matched = jobs.matched_rows(banks, employers).select("CNPJ", *S.EMPLOYER_PAYLOAD)
    return matched.where(F.col("CNPJ").isNotNull()).dropna("all", subset=S.EMPLOYER_PAYLOAD).distinct()


def write_history(bank_lines: DataFrame, files: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/banks``, replacing it, and return the written table. Files that are given again
    change nothing."""
    replace_parquet(bank_registry_history(bank_lines, files), f"{out}/banks")
    return bank_lines.sparkSession.read.parquet(f"{out}/banks")


# --- reference SQL (DuckDB, over the record tables registered as views) ---------------------

_CNPJ = "NULLIF(cnpj, '')"
BANK_REGISTRY_HISTORY_SQL = f"""
WITH r AS (SELECT {zero_fill_sql(_CNPJ)} AS CNPJ, NULLIF(segmento, '') AS SEGMENTO, NULLIF(nome, '') AS NOME, landed_at, file_path, line_no
           FROM bank_lines JOIN source_files USING (file_path)),
s AS (SELECT * FROM r WHERE CNPJ IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY CNPJ, landed_at ORDER BY file_path DESC, line_no DESC) = 1),
c AS (SELECT *, row_number() OVER w AS n, lag(SEGMENTO) OVER w AS old_segment, lag(NOME) OVER w AS old_name
      FROM s WINDOW w AS (PARTITION BY CNPJ ORDER BY landed_at))
SELECT CNPJ, SEGMENTO, NOME, landed_at AS VALID_FROM, lead(landed_at) OVER (PARTITION BY CNPJ ORDER BY landed_at) AS VALID_TO
FROM c WHERE n = 1 OR SEGMENTO IS DISTINCT FROM old_segment OR NOME IS DISTINCT FROM old_name"""


def _complaint_sql(name: str, kind: str) -> str:
    text = strip_sql(name.lower()) if name in S.CUSTOMER_COUNTS else name.lower()
    value = f"CASE WHEN {text} NOT IN {TOKENS_SQL} THEN {text} END"
    return f"CAST({value} AS {'BIGINT' if kind == 'long' else 'VARCHAR'}) AS {name}"


DELIVERY_STAR_SCHEMA_SQL = f"""
WITH h AS ({BANK_REGISTRY_HISTORY_SQL}),
c AS (SELECT *, {key_sql('cnpj_if')} AS key FROM complaint_lines JOIN source_files USING (file_path))
SELECT file_path AS SOURCE_FILE, line_no AS LINE_NO, key AS CNPJ,
       coalesce((SELECT max(VALID_FROM) FROM h WHERE CNPJ = key AND VALID_FROM <= landed_at),
                (SELECT min(VALID_FROM) FROM h WHERE CNPJ = key)) AS VALID_FROM,
       {', '.join(_complaint_sql(c, t) for c, t in S.REPORT_TYPES if c in S.COMPLAINT_PAYLOAD)}
FROM c WHERE key IN (SELECT CNPJ FROM h)"""

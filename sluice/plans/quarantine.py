"""Set faulty complaint records aside, so that one bad value doesn't stop a refresh."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import empty_to_null, null_tokens_to_null, pad_key_or_null, strip_whitespace
from sluice.plans import schema as S
from sluice.plans.complaint_facts import TOKENS_SQL, key_sql, strip_sql
from sluice.sinks.parquet import replace_parquet
from sluice.sources.delimited import LINE_NO, SOURCE_FILE

log = logging.getLogger(__name__)

QUARTERS = ["1º", "2º", "3º", "4º"]
COMPLAINT_COUNTS = [c for c in S.COMPLAINT_COLUMNS if c.startswith("QUANTIDADE") and c not in S.CUSTOMER_COUNTS]


def _clean(name: str) -> Column:
    """A record's value, NULL if missing. Customer counts may be blank or have white space around them, but
    missing-value tokens may not: ``' NA '`` is no count, and the trusted job would fail on it."""
    text = F.col(name.lower())
    if name == "CNPJ_IF":
        return pad_key_or_null(text)
    value = null_tokens_to_null(text)
    return empty_to_null(strip_whitespace(value)) if name in S.CUSTOMER_COUNTS else value


def fault_reasons(lines: DataFrame) -> DataFrame:
    """Add ``reasons`` to raw complaint records: which of ``count``, ``key`` and ``period`` are faulty,
    joined by commas; '' for sound records."""

    def sound_count(name: str) -> Column:
        value = _clean(name)
        return value.isNull() | (value.rlike(r"^[0-9]+\z") & value.try_cast("long").isNotNull())

    counts = F.forall(F.array(*map(sound_count, COMPLAINT_COUNTS + S.CUSTOMER_COUNTS)), lambda sound: sound)
    sound = {
        "count": counts,
        "key": _clean("CNPJ_IF").rlike(r"^[0-9]{8}\z"),
        "period": _clean("ANO").rlike(r"^[0-9]{4}\z") & _clean("TRIMESTRE").isin(QUARTERS),
    }
    return lines.withColumn("reasons", F.concat_ws(",", *[F.when(~F.coalesce(ok, F.lit(False)), name) for name, ok in sound.items()]))


def quarantine_complaints(lines: DataFrame, out: str) -> DataFrame:
    """Write the sound records, cleaned, to ``<out>/accepted`` and the others, as they were, with their
    reasons to ``<out>/quarantined``; return file, line number and reasons of the latter."""
    judged = fault_reasons(lines)
    place = [F.col("file_path").alias(SOURCE_FILE), F.col("line_no").alias(LINE_NO)]
    values = [(_clean(c).try_cast("long") if c in S.CUSTOMER_COUNTS else _clean(c)).alias(c) for c in S.COMPLAINT_COLUMNS]
    accepted = replace_parquet(judged.where("reasons = ''").select(*place, *values), f"{out}/accepted")
    raw = [F.col(c.lower()).alias(c) for c in S.COMPLAINT_COLUMNS]
    replace_parquet(judged.where("reasons <> ''").select(*place, *raw, "reasons"), f"{out}/quarantined")
    quarantined = lines.sparkSession.read.parquet(f"{out}/quarantined")
    log.info("complaints: %s records accepted", accepted)
    for row in quarantined.select(F.explode(F.split("reasons", ",")).alias("reason")).groupBy("reason").count().collect():
        log.info("complaints: %s records quarantined for their %s", row["count"], row["reason"])
    return quarantined.select(SOURCE_FILE, LINE_NO, "reasons")


# --- reference SQL (DuckDB, over the record tables registered as views) ---------------------


def _bad_count_sql(name: str) -> str:
    text = f"NULLIF({strip_sql(name.lower())}, '')" if name in S.CUSTOMER_COUNTS else name.lower()
    return f"coalesce({name.lower()} NOT IN {TOKENS_SQL} AND {text} IS NOT NULL AND (NOT regexp_full_match({text}, '[0-9]+') OR TRY_CAST({text} AS BIGINT) IS NULL), false)"


COMPLAINT_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT file_path AS SOURCE_FILE, line_no AS LINE_NO, concat_ws(',',
    CASE WHEN {' OR '.join(map(_bad_count_sql, COMPLAINT_COUNTS + S.CUSTOMER_COUNTS))} THEN 'count' END,
    CASE WHEN NOT coalesce(regexp_full_match({key_sql('cnpj_if')}, '[0-9]{{8}}'), false) THEN 'key' END,
    CASE WHEN NOT coalesce(regexp_full_match(ano, '[0-9]{{4}}') AND trimestre IN ('1º', '2º', '3º', '4º'), false) THEN 'period' END) AS reasons
  FROM complaint_lines) WHERE reasons <> ''"""

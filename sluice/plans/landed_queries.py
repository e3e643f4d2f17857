"""Queries over the landed raw files of a landing root (the bucket root holding raw-data/,
trust-data/ and delivery-data/). Each takes ``(spark, root, ...)``.

Scans return text exactly as the files hold it; the trusted and delivery functions run the
jobs of :mod:`sluice.plans.jobs` and return what they wrote, read back. They write their zones under
``out``, by default ``root``, where the next run replaces the tables that this one returned.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.headers import header_names
from sluice.functions.text import NULL_TOKENS, null_tokens_to_null
from sluice.operators.combine import union_by_name
from sluice.plans import jobs, regression
from sluice.plans import schema as S
from sluice.plans.complaint_facts import quarter_of
from sluice.plans.type_inference import infer_types, with_types
from sluice.session import fresh_dir, stored
from sluice.sinks.bulk_csv import read_bulk_csv, write_bulk_csv
from sluice.sinks.jdbc import Warehouse, read_jdbc_table, replace_jdbc_table
from sluice.sinks.parquet import replace_parquet
from sluice.sources.delimited import LINE_NO, SOURCE_FILE
from sluice.sources.files import LandedFile, qualify

log = logging.getLogger(__name__)

BANK_TEXT = [SOURCE_FILE, LINE_NO, *S.BANK_COLUMNS]
EMPLOYER_TEXT = [SOURCE_FILE, LINE_NO, *S.EMPLOYER_KEYS, *S.EMPLOYER_PAYLOAD]
COMPLAINT_TEXT = [SOURCE_FILE, LINE_NO, *S.COMPLAINT_COLUMNS]


def _text_scan(spark: SparkSession, root: str, dataset: str, columns: list[str]) -> DataFrame:
    df = jobs.scan_dataset(spark, root, dataset, with_line_no=True)
    if df is None:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.LongType() if c == LINE_NO else T.StringType()) for c in columns]))
    missing = [F.lit(None).cast("string").alias(c) for c in columns if c not in df.columns]
    return df.select("*", *missing).select(*columns)


def scan_tsv_glob(spark: SparkSession, root: str) -> DataFrame:
    """Every bank registry record as text, bound by header name, with file and line number."""
    return _text_scan(spark, root, S.BANKS, BANK_TEXT)


def scan_pipe_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every employer-review record as text, bound by header name, with file and line number."""
    return _text_scan(spark, root, S.EMPLOYERS, EMPLOYER_TEXT)


def scan_lenient_types(spark: SparkSession, root: str) -> DataFrame:
    """Employer-review records with declared types; unparseable cells are NULL, rows stay."""
    return jobs.type_employers(scan_pipe_csv(spark, root)).select(*EMPLOYER_TEXT)


def scan_inferred_types(spark: SparkSession, root: str, dataset: str, out: str | None = None) -> DataFrame:
    """Find a dataset's column types from all its landed records, write the records with these types to
    ``typed-data/<dataset>`` under ``out`` (by default ``root``) and return the types (see ``infer_types``). A
    dataset without files has no columns, and nothing is written for it."""
    tokens = NULL_TOKENS if dataset == S.COMPLAINTS else ()
    records = jobs.scan_dataset(spark, root, dataset)
    if records is None:
        return infer_types(spark.createDataFrame([], f"{SOURCE_FILE} string"))
    found = stored(infer_types(records, tokens), "types")
    types = {r.column_name: r.type for r in found.collect()}  # one row for each column
    replace_parquet(with_types(records, types, tokens), f"{(out or root).rstrip('/')}/typed-data/{dataset}")
    return found


def landed_type_inference(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``scan_inferred_types`` for all three datasets."""
    found = [scan_inferred_types(spark, root, d, out).select(F.lit(d).alias("dataset"), "*") for d in (S.BANKS, S.EMPLOYERS, S.COMPLAINTS)]
    return reduce(DataFrame.unionByName, found)


def union_employer_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both kinds of employer file, those that name banks by tax ID and those that don't, stacked by column
    name. Each kind has the types found in its own records; where they differ, the common one holds both."""
    files = jobs.landed_files(spark, root, S.EMPLOYERS)
    separator = jobs.DIALECTS[S.EMPLOYERS].separator
    kinds: dict[bool, list[LandedFile]] = {}
    layouts = jobs.dataset_layouts(spark, root, S.EMPLOYERS, files)
    for f in files:
        if f.path in layouts:
            kinds.setdefault("CNPJ" in header_names(layouts[f.path].header, separator), []).append(f)
    typed = []
    for own in kinds.values():
        records = jobs.scan_dataset(spark, root, S.EMPLOYERS, files=own)
        typed.append(with_types(records, {r.column_name: r.type for r in infer_types(records).collect()}))
    if not typed:
        raise jobs.NoFilesFound(f"no employer file under {root}")
    return union_by_name(typed)


def union_files_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint record as decoded text, each file bound by its own header."""
    return _text_scan(spark, root, S.COMPLAINTS, COMPLAINT_TEXT)


def null_tokens(spark: SparkSession, root: str) -> DataFrame:
    """:func:`union_files_by_header` with exact missing-value tokens turned into NULL."""
    df = union_files_by_header(spark, root)
    return df.select(SOURCE_FILE, LINE_NO, *[null_tokens_to_null(c).alias(c) for c in S.COMPLAINT_COLUMNS])


def _listing(spark: SparkSession, root: str, files: list[LandedFile]) -> DataFrame:
    qroot = qualify(spark, root).rstrip("/") + "/"
    rows = [(f.path[len(qroot):] if f.path.startswith(qroot) else f.path, f.size) for f in files]
    schema = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("n_bytes", T.LongType())])
    return spark.createDataFrame(rows, schema)


def scan_skip_empty(spark: SparkSession, root: str) -> DataFrame:
    """The landed complaint files with their sizes; zero-byte ones are marked skipped (with a
    warning each). No file: an empty result and a warning. Every file empty: an error."""
    files = jobs.landed_files(spark, root, S.COMPLAINTS)
    if not files:
        log.warning("no complaint file under %s", root)
    elif all(f.size == 0 for f in files):
        raise jobs.NoFilesFound(f"every complaint file under {root} is empty")
    for f in files:
        if f.size == 0:
            log.warning("skipping empty file %s", f.path)
    return _listing(spark, root, files).withColumn("skipped", F.col("n_bytes") == 0)


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data records per landed complaint file; zero-byte and header-only files give 0."""
    files = jobs.landed_files(spark, root, S.COMPLAINTS)
    listing = _listing(spark, root, files)
    scan = jobs.scan_dataset(spark, root, S.COMPLAINTS, files=files) if any(f.size for f in files) else None
    if scan is None:
        return listing.select("file_path", F.lit(0).cast("long").alias("n_rows"), "n_bytes")
    counts = scan.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(F.count(F.lit(1)).alias("n_rows"))
    return listing.join(counts, "file_path", "left").select("file_path", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_bytes")


def trusted_banks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the bank job (writes trust-data/bancos) and return the written table."""
    jobs.run_trusted_banks(spark, root, out)
    return spark.read.parquet(jobs.trusted_path(out or root, S.BANKS))


def trusted_employers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the employer job (writes trust-data/empregados) and return the written table."""
    jobs.run_trusted_employers(spark, root, out)
    return spark.read.parquet(jobs.trusted_path(out or root, S.EMPLOYERS))


def trusted_complaints(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the complaint job (writes trust-data/reclamacoes) and return the written table, without
    the columns of blank header fields."""
    jobs.run_trusted_complaints(spark, root, out)
    return spark.read.parquet(jobs.trusted_path(out or root, S.COMPLAINTS)).select(*S.COMPLAINT_COLUMNS)


def match_on_key_sets(spark: SparkSession, root: str) -> DataFrame:
    """Trusted banks matched to trusted employers on CNPJ and, separately, on (SEGMENTO, NOME)."""
    return jobs.matched_rows(jobs.trusted_banks_from(spark, root), jobs.trusted_employers_from(spark, root))


def delivery_report(spark: SparkSession, root: str, warehouse: Warehouse | None = None, out: str | None = None) -> DataFrame:
    """Write the trusted tables, then run the delivery job (report Parquet and, when given,
    the warehouse table) and return the written report."""
    for step in (jobs.run_trusted_banks, jobs.run_trusted_employers, jobs.run_trusted_complaints):
        step(spark, root, out)
    jobs.run_delivery(spark, out or root, warehouse)
    return spark.read.parquet(jobs.report_path(out or root))


def raw_to_delivery(spark: SparkSession, root: str, warehouse: Warehouse | None = None, out: str | None = None) -> DataFrame:
    """Full refresh from raw files to delivery; returns the written report."""
    jobs.refresh(spark, root, warehouse, out)
    return spark.read.parquet(jobs.report_path(out or root))


def stage_row_counts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts of every stage of a full refresh, taken while the stages ran."""
    run = jobs.refresh(spark, root, warehouse)
    rows = [(stage, n) for stage, n in run.stage_rows.items()]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


def report_of_files(spark: SparkSession, root: str, files: dict[str, list[LandedFile]] | None = None) -> DataFrame:
    """The delivery report of landed files, without writing any zone. The cleaned tables are stored
    on the way, since both ways of matching read them and raw text is slow to read twice."""
    files = files or {}
    banks = stored(jobs.trusted_banks_from(spark, root, files.get(S.BANKS)), "banks")
    employers = stored(jobs.trusted_employers_from(spark, root, files.get(S.EMPLOYERS)), "employers")
    complaints = jobs.trusted_complaints_from(spark, root, files.get(S.COMPLAINTS))
    if complaints is None:
        raise jobs.NoFilesFound(f"no complaint file under {root}")
    return jobs.delivery_report(banks, employers, stored(complaints, "complaints"))


def widen_for_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The report with every column cast to its warehouse type."""
    from sluice.operators.casting import widen_for_warehouse as widen

    return widen(report_of_files(spark, root))


def sink_parquet(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the trusted complaint rows (blank-header columns left out) to ``target`` as
    Parquet, replacing what was there, and return the table read back."""
    target = target or fresh_dir(spark, "sink-parquet")
    rows = jobs.trusted_complaints_from(spark, root).select(*S.COMPLAINT_COLUMNS)
    replace_parquet(rows, target)
    return spark.read.parquet(target)


def sink_bulk_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the report as headered CSV and return the files read back with the report types."""
    target = target or fresh_dir(spark, "sink-csv")
    report = report_of_files(spark, root)
    write_bulk_csv(report, target)
    return read_bulk_csv(spark, target, report.schema)


def sink_jdbc_replace(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Replace the warehouse report table with the report and return the table read back."""
    replace_jdbc_table(report_of_files(spark, root), warehouse, S.REPORT_TABLE)
    return read_jdbc_table(spark, warehouse, S.REPORT_TABLE)


# --- audits over the zone tables a refresh wrote ------------------------------------------------

def _zone(spark: SparkSession, root: str, *datasets: str) -> tuple[DataFrame, ...]:
    """The trusted tables written under ``root``: those of ``datasets``, by default banks, employers and
    complaints."""
    return tuple(spark.read.parquet(jobs.trusted_path(root, d)) for d in datasets or (S.BANKS, S.EMPLOYERS, S.COMPLAINTS))


def employer_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Employer ratings per bank segment over the matched rows that have an employer."""
    banks, employers = _zone(spark, root, S.BANKS, S.EMPLOYERS)
    matched = jobs.matched_rows(banks, employers).where(F.col("EMPLOYER_NAME").isNotNull())
    return matched.groupBy("SEGMENTO").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("CNPJ").alias("n_banks"),
        F.avg("GERAL").alias("avg_geral"),
        F.min("GERAL").alias("min_geral"),
        F.max("GERAL").alias("max_geral"),
        F.avg("CULTURA_E_VALORES").alias("avg_cultura"),
        F.avg("REMUNERACAO_E_BENEFICIOS").alias("avg_remuneracao"),
    )


def match_case_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Bank rows by how they match employers (both, id_only, name_only, none), with the number
    of matched rows they produce."""
    banks, employers = _zone(spark, root, S.BANKS, S.EMPLOYERS)
    ids = employers.where(F.col("CNPJ").isNotNull()).select(F.col("CNPJ").alias("_id")).distinct().withColumn("by_id", F.lit(True))
    names = (
        employers.where(F.col("SEGMENTO").isNotNull() & F.col("NOME").isNotNull())
        .select(F.col("SEGMENTO").alias("_seg"), F.col("NOME").alias("_nome"))
        .distinct()
        .withColumn("by_name", F.lit(True))
    )
    flagged = (
        banks.join(ids, banks["CNPJ"] == ids["_id"], "left")
        .join(names, (banks["SEGMENTO"] == names["_seg"]) & (banks["NOME"] == names["_nome"]), "left")
        .select(*S.BANK_COLUMNS, F.coalesce("by_id", F.lit(False)).alias("by_id"), F.coalesce("by_name", F.lit(False)).alias("by_name"))
    )
    case = (
        F.when(F.col("by_id") & F.col("by_name"), "both")
        .when(F.col("by_id"), "id_only")
        .when(F.col("by_name"), "name_only")
        .otherwise("none")
    )
    flagged = flagged.withColumn("match_case", case)
    per_case = flagged.groupBy("match_case").agg(F.count(F.lit(1)).alias("n_banks"))
    # Matched rows carry the bank's (SEGMENTO, CNPJ, NOME); count them per distinct bank triple
    # and attribute them to each bank row's case through that triple.
    matched = jobs.matched_rows(banks, employers)
    per_triple = matched.groupBy("SEGMENTO", "CNPJ", "NOME").agg(F.count(F.lit(1)).alias("n_matched"))
    triples = flagged.select("SEGMENTO", "CNPJ", "NOME", "match_case").distinct()
    rows = triples.join(per_triple, [triples[c].eqNullSafe(per_triple[c]) for c in ("SEGMENTO", "CNPJ", "NOME")], "left")
    per_case_rows = rows.groupBy("match_case").agg(F.sum(F.coalesce("n_matched", F.lit(0))).alias("n_matched_rows"))
    return per_case.join(per_case_rows, "match_case").select("match_case", "n_banks", F.col("n_matched_rows").cast("long"))


def report_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per bank CNPJ: matched rows, complaint rows and report rows (n_report is n_matched times
    the larger of 1 and n_complaints)."""
    banks, employers, complaints = _zone(spark, root)
    matched = jobs.matched_rows(banks, employers)
    report = spark.read.parquet(jobs.report_path(root))
    cnpjs = banks.where(F.col("CNPJ").isNotNull()).select(F.col("CNPJ").alias("cnpj")).distinct()
    n_matched = matched.groupBy(F.col("CNPJ").alias("cnpj")).agg(F.count(F.lit(1)).alias("n_matched"))
    n_complaints = complaints.where(F.col("CNPJ_IF").isNotNull()).groupBy(F.col("CNPJ_IF").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("n_complaints")
    )
    n_report = report.groupBy(F.col("CNPJ").alias("cnpj")).agg(F.count(F.lit(1)).alias("n_report"))
    out = cnpjs.join(n_matched, "cnpj", "left").join(n_complaints, "cnpj", "left").join(n_report, "cnpj", "left")
    return out.select("cnpj", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_matched", "n_complaints", "n_report")])


def bank_quarter_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per bank and quarter: its employer rating and its complaint totals, each complaint
    counted once (not once per report row)."""
    banks, employers, complaints = _zone(spark, root)
    matched = jobs.matched_rows(banks, employers)
    ratings = matched.where(F.col("CNPJ").isNotNull()).groupBy(F.col("CNPJ").alias("cnpj")).agg(
        F.avg("GERAL").alias("rating"), F.count("EMPLOYER_NAME").alias("n_reviews")
    )
    cnpjs = banks.where(F.col("CNPJ").isNotNull()).select(F.col("CNPJ").alias("cnpj")).distinct()
    year = F.when(F.col("ANO").rlike(r"^[0-9]{1,9}\z"), F.col("ANO").cast("int"))
    recs = complaints.select(
        F.col("CNPJ_IF").alias("cnpj"),
        year.alias("year"),
        quarter_of(F.col("TRIMESTRE")).alias("quarter"),
        *[_count(c).alias(n) for c, n in (("QUANTIDADE_DE_RECLAMACOES_REGULADAS_PROCEDENTES", "upheld"), ("QUANTIDADE_TOTAL_DE_RECLAMACOES", "total"))],
    ).where(F.col("cnpj").isNotNull() & F.col("year").isNotNull() & F.col("quarter").isNotNull())
    per_q = recs.groupBy("cnpj", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("upheld").alias("upheld"), F.sum("total").alias("total")
    )
    out = per_q.join(cnpjs, "cnpj", "left_semi").join(ratings, "cnpj", "left")
    return out.select("cnpj", "year", "quarter", "rating", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "n_records", "upheld", "total")


def _count(name: str):
    from sluice.functions.numbers import parse_count

    return parse_count(F.col(name), name)


def _complaint_index(complaints: DataFrame) -> DataFrame:
    """Upheld complaints per million customers (``idx``) of each ``cnpj`` with customers."""
    facts = complaints.where(F.col("CNPJ_IF").isNotNull()).groupBy(F.col("CNPJ_IF").alias("cnpj")).agg(
        F.sum(_count("QUANTIDADE_DE_RECLAMACOES_REGULADAS_PROCEDENTES")).alias("upheld"),
        F.sum("QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR").alias("customers"),
    )
    index = F.col("upheld") / F.col("customers") * F.lit(1000000.0)
    return facts.where(F.col("customers") > 0).select("cnpj", index.alias("idx"))


def complaint_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which aspects of employee satisfaction go with fewer upheld complaints, the others held equal."""
    banks, employers, complaints = _zone(spark, root)
    return regression.complaint_drivers(jobs.matched_rows(banks, employers), _complaint_index(complaints).dropna())


def rating_vs_complaint_index(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the Pearson correlation between banks' overall employer rating and their
    upheld complaints per million customers."""
    banks, employers, complaints = _zone(spark, root)
    matched = jobs.matched_rows(banks, employers).where(F.col("CNPJ").isNotNull())
    per_bank = matched.groupBy(F.col("CNPJ").alias("cnpj")).agg(F.avg("GERAL").alias("rating"), F.min("SEGMENTO").alias("segment"))
    scored = per_bank.join(_complaint_index(complaints), "cnpj").where(F.col("rating").isNotNull())
    defined = (F.count(F.lit(1)) >= 2) & (F.var_pop("rating") > 0) & (F.var_pop("idx") > 0)
    return scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_banks"), F.when(defined, F.corr("rating", "idx")).alias("pearson")
    )


def report_growth_since_cutoff(spark: SparkSession, root: str, cutoff: datetime | None = None) -> DataFrame:
    """Report rows per CNPJ from the files landed before ``cutoff`` against all files."""
    cutoff = cutoff or datetime(2024, 1, 1, tzinfo=timezone.utc)
    cutoff_ms = int(cutoff.timestamp() * 1000)
    every = {d: jobs.landed_files(spark, root, d) for d in (S.BANKS, S.EMPLOYERS, S.COMPLAINTS)}
    early = {d: [f for f in fs if f.modified_ms < cutoff_ms] for d, fs in every.items()}
    before = report_of_files(spark, root, early).groupBy(F.col("CNPJ").alias("cnpj")).agg(F.count(F.lit(1)).alias("rows_before"))
    after = report_of_files(spark, root, every).groupBy(F.col("CNPJ").alias("cnpj")).agg(F.count(F.lit(1)).alias("rows_after"))
    out = before.join(after, before["cnpj"].eqNullSafe(after["cnpj"]), "full")
    rows_before = F.coalesce("rows_before", F.lit(0))
    rows_after = F.coalesce("rows_after", F.lit(0))
    return out.select(
        F.coalesce(before["cnpj"], after["cnpj"]).alias("cnpj"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_after - rows_before).alias("delta"),
    )

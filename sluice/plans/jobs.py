"""The raw-to-delivery pipeline.

Three trusted jobs clean the landed files of each dataset, and the delivery job joins the
trusted tables into the 37-column report, published to Parquet and to a warehouse table.

* banks:      header-bound scan -> zero-filled CNPJ -> whole-row distinct
* employers:  header-bound scan of both file kinds -> typed values -> zero-filled CNPJ -> distinct
* complaints: header-bound scan per file -> missing-value tokens to NULL -> guarded key,
              parsed customer counts (duplicates and re-deliveries kept)
* report:     banks matched to employers on CNPJ and, separately, on (SEGMENTO, NOME); each
              matched row repeated per complaint of its CNPJ; strict casts to published types.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache, partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import parse_count, try_double, try_long
from sluice.functions.text import null_tokens_to_null, pad_key_or_null, zero_fill
from sluice.operators.casting import cast_columns
from sluice.operators.combine import fan_out_facts, match_on_key_sets
from sluice.plans import schema as S
from sluice.session import fresh_dir
from sluice.sinks.jdbc import Warehouse, replace_jdbc_table
from sluice.sinks.parquet import replace_parquet
from sluice.sinks.versions import new_version
from sluice.sources.delimited import SOURCE_FILE, DelimitedDialect, scan_delimited
from sluice.sources.files import LandedFile, delete_own, list_landed_files, path_exists, qualify, read_text_file, write_text_file
from sluice.sources.layouts import FileLayout, file_layouts

log = logging.getLogger(__name__)

DIALECTS = {
    S.BANKS: DelimitedDialect(separator="\t", encoding="UTF-8"),
    S.EMPLOYERS: DelimitedDialect(separator="|", encoding="UTF-8"),
    S.COMPLAINTS: DelimitedDialect(separator=";", encoding="ISO-8859-1"),
}


class NoFilesFound(RuntimeError):
    """No landed file matches a dataset's pattern."""


def landed_files(spark: SparkSession, root: str, dataset: str) -> list[LandedFile]:
    """Landed files of ``dataset`` under the landing ``root``, zero-byte files included."""
    return list_landed_files(spark, f"{qualify(spark, root)}/{S.RAW_PATTERNS[dataset]}")


def dataset_layouts(spark: SparkSession, root: str, dataset: str, files: list[LandedFile]) -> dict[str, FileLayout]:
    """Layouts of a dataset's files, kept beside the trusted tables, so that each file is opened for it
    once."""
    dialect = DIALECTS[dataset]
    store = f"{qualify(spark, root)}/{S.ZONE_TRUSTED}/_layouts/{dataset}"
    return file_layouts(spark, files, dialect.encoding, dialect.quote, store)


def scan_dataset(
    spark: SparkSession,
    root: str,
    dataset: str,
    *,
    with_line_no: bool = False,
    files: list[LandedFile] | None = None,
) -> DataFrame | None:
    """Header-bound text scan of a dataset's landed files (all columns strings, '' as NULL).

    ``SOURCE_FILE`` holds each record's file path relative to ``root``. Zero-byte files are
    skipped with a warning. Returns None when no file matches; a choice of ``files`` that holds no
    text gives no records.
    """
    qroot = qualify(spark, root)
    if files is not None and not any(f.size for f in files):
        return spark.range(0).select(F.lit(None).cast("string").alias(SOURCE_FILE))
    files = landed_files(spark, root, dataset) if files is None else files
    if not files:
        log.warning("no %s file found under %s", dataset, root)
        return None
    for f in files:
        if f.size == 0:
            log.warning("skipping empty file %s", f.path)
    nonempty = [f.path for f in files if f.size > 0]
    if not nonempty:
        raise NoFilesFound(f"every {dataset} file under {root} is empty")
    layouts = dataset_layouts(spark, root, dataset, files)
    return scan_delimited(spark, nonempty, DIALECTS[dataset], root=qroot, with_line_no=with_line_no, layouts=layouts)


def _with_columns(df: DataFrame, required: list[str], dtype: str = "string") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    return df.select("*", *[F.lit(None).cast(dtype).alias(c) for c in missing]) if missing else df


def clean_banks(raw: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trusted banks from a header-bound bank scan: CNPJ zero-filled, whole-row distinct. ``keep`` names scan
    columns (SOURCE_FILE, LINE_NO) to carry through in front."""
    df = _with_columns(raw.drop(*_not_kept(keep)), S.BANK_COLUMNS)
    extras = [c for c in df.columns if c not in (*keep, *S.BANK_COLUMNS)]
    return df.select(*keep, *S.BANK_COLUMNS, *extras).withColumn("CNPJ", zero_fill("CNPJ")).distinct()


def _not_kept(keep: tuple[str, ...]) -> list[str]:
    return [c for c in (SOURCE_FILE, "LINE_NO") if c not in keep]


def type_employers(raw: DataFrame) -> DataFrame:
    """Employer records with declared types: unparseable cells become NULL, rows stay."""
    df = _with_columns(raw, S.EMPLOYER_KEYS + S.EMPLOYER_PAYLOAD)
    front = [c for c in (SOURCE_FILE, "LINE_NO") if c in df.columns]
    extras = [c for c in df.columns if c not in front + S.EMPLOYER_KEYS + S.EMPLOYER_PAYLOAD]
    typed = []
    for name in S.EMPLOYER_KEYS + S.EMPLOYER_PAYLOAD:
        kind = S.EMPLOYER_TYPES.get(name)
        expr = try_long(name) if kind == "long" else try_double(name) if kind == "double" else F.col(name)
        typed.append(expr.alias(name))
    return df.select(*front, *typed, *extras)


def clean_employers(raw: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trusted employers: typed values, CNPJ zero-filled, whole-row distinct. ``keep`` as in ``clean_banks``."""
    typed = type_employers(raw.drop(*_not_kept(keep)))
    return typed.withColumn("CNPJ", zero_fill("CNPJ")).distinct()


def clean_complaints(raw: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trusted complaints: missing-value tokens to NULL in every column, the guarded join key
    and parsed customer counts. Duplicates and re-delivered records are kept. ``keep`` names
    scan columns (SOURCE_FILE, LINE_NO) to carry through in front."""
    df = _with_columns(raw.drop(*_not_kept(keep)), S.COMPLAINT_COLUMNS)
    extras = sorted((c for c in df.columns if c not in S.COMPLAINT_COLUMNS + list(keep)), key=_unnamed_order)
    return df.select(*keep, *[_clean_complaint_value(name) for name in S.COMPLAINT_COLUMNS + extras])


@cache
def _clean_complaint_value(name: str) -> Column:
    """A cleaned complaint column. Each is formed once, since streams need it again for every batch."""
    value = null_tokens_to_null(name)
    if name == "CNPJ_IF":
        value = pad_key_or_null(value)
    elif name in S.CUSTOMER_COUNTS:
        value = parse_count(value, name)
    return value.alias(name)


def _unnamed_order(name: str) -> tuple[int, str]:
    tail = name.rsplit("_", 1)[-1]
    return (int(tail), name) if name.startswith("UNNAMED_") and tail.isdigit() else (1 << 30, name)


def matched_rows(banks: DataFrame, employers: DataFrame) -> DataFrame:
    """Banks matched to employers on CNPJ and, separately, on (SEGMENTO, NOME)."""
    return match_on_key_sets(
        banks,
        employers,
        key_sets=[["CNPJ"], ["SEGMENTO", "NOME"]],
        left_columns=["SEGMENTO", "CNPJ", "NOME"],
        payload=S.EMPLOYER_PAYLOAD,
    )


def report_from_matched(matched: DataFrame, complaints: DataFrame) -> DataFrame:
    """Repeat each matched row per complaint of its CNPJ and cast to the published types."""
    fanned = fan_out_facts(matched, complaints, "CNPJ", "CNPJ_IF", S.COMPLAINT_PAYLOAD)
    return cast_columns(fanned, S.REPORT_TYPES)


def delivery_report(banks: DataFrame, employers: DataFrame, complaints: DataFrame) -> DataFrame:
    """The 37-column delivery report from the three trusted tables."""
    return report_from_matched(matched_rows(banks, employers), complaints)


# --- building trusted tables straight from landed files ------------------------------------

def trusted_banks_from(spark: SparkSession, root: str, files: list[LandedFile] | None = None) -> DataFrame:
    raw = scan_dataset(spark, root, S.BANKS, files=files)
    if raw is None:
        raise NoFilesFound(f"no bank file under {root}")
    return clean_banks(raw)


def trusted_employers_from(spark: SparkSession, root: str, files: list[LandedFile] | None = None) -> DataFrame:
    raw = scan_dataset(spark, root, S.EMPLOYERS, files=files)
    if raw is None:
        raise NoFilesFound(f"no employer file under {root}")
    return clean_employers(raw)


def trusted_complaints_from(spark: SparkSession, root: str, files: list[LandedFile] | None = None) -> DataFrame | None:
    raw = scan_dataset(spark, root, S.COMPLAINTS, files=files)
    return None if raw is None else clean_complaints(raw)


# --- jobs that write the zones ---------------------------------------------------------------

def trusted_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{S.ZONE_TRUSTED}/{dataset}"


def report_path(root: str) -> str:
    return f"{root.rstrip('/')}/{S.REPORT_PATH}"


# Every job reads the landed files under ``root`` and writes its zone there too, or under ``out``: a
# table that somebody still reads needs a folder of its own, since the next run replaces it.

_RULES = 1  # raise this when a cleaning rule changes, so that refreshes write the trusted tables anew


def _inputs(spark: SparkSession, root: str, dataset: str) -> str:
    """A fingerprint of a dataset's landed files and of the rules that clean them."""
    files = [(f.path, f.size, f.modified_ms) for f in landed_files(spark, root, dataset)]
    return sha256(json.dumps([_RULES, files]).encode()).hexdigest()


def _ledger(out: str, dataset: str) -> str:
    return f"{out.rstrip('/')}/{S.ZONE_TRUSTED}/_stages/{dataset}/finished.json"


def _note(spark: SparkSession, out: str, dataset: str, inputs: str, **counts: int) -> None:
    """Note that the trusted table of a dataset is finished, and from which files."""
    write_text_file(spark, _ledger(out, dataset), json.dumps({"inputs": inputs, "counts": counts}))


def finished_stage(spark: SparkSession, root: str, out: str, dataset: str) -> dict[str, int] | None:
    """The row counts of a trusted table that was written from just the files that are landed now; None if it
    has to be written."""
    noted = read_text_file(spark, _ledger(out, dataset))
    if noted is None or not path_exists(spark, trusted_path(out, dataset)):
        return None
    entry = json.loads(noted)
    return entry["counts"] if entry["inputs"] == _inputs(spark, root, dataset) else None


def run_trusted_banks(spark: SparkSession, root: str, out: str | None = None) -> int:
    """Write trust-data/bancos from the landed bank files; returns and logs the row count."""
    inputs = _inputs(spark, root, S.BANKS)
    rows = replace_parquet(trusted_banks_from(spark, root), trusted_path(out or root, S.BANKS))
    _note(spark, out or root, S.BANKS, inputs, rows=rows)
    log.info("trusted banks: %s rows", rows)
    return rows


def run_trusted_employers(spark: SparkSession, root: str, out: str | None = None) -> int:
    """Write trust-data/empregados from both kinds of employer file; returns the row count."""
    inputs = _inputs(spark, root, S.EMPLOYERS)
    rows = replace_parquet(trusted_employers_from(spark, root), trusted_path(out or root, S.EMPLOYERS))
    _note(spark, out or root, S.EMPLOYERS, inputs, rows=rows)
    log.info("trusted employers: %s rows", rows)
    return rows


# Counts taken while the files are read. The sketch is exact up to 750,000 files; beyond, it names the
# largest files. It only feeds the log.
_ROWS_PER_FILE = f"approx_top_k({SOURCE_FILE}, 1000000, 1000000)"


@dataclass
class ComplaintRun:
    written: bool
    rows: int | None = None
    concatenated: int | None = None


def run_trusted_complaints(spark: SparkSession, root: str, out: str | None = None) -> ComplaintRun:
    """Write trust-data/reclamacoes; with no matching file, warn and write nothing."""
    inputs = _inputs(spark, root, S.COMPLAINTS)
    raw = scan_dataset(spark, root, S.COMPLAINTS)
    if raw is None:
        log.warning("no complaint file matched; trust-data/%s left as it was", S.COMPLAINTS)
        return ComplaintRun(written=False)
    concatenated = Observation("complaints_concatenated")
    raw = raw.observe(concatenated, F.count(F.lit(1)).alias("rows"), F.expr(_ROWS_PER_FILE).alias("per_file"))
    rows = replace_parquet(clean_complaints(raw), trusted_path(out or root, S.COMPLAINTS))
    n_raw = int(concatenated.get["rows"])
    _note(spark, out or root, S.COMPLAINTS, inputs, rows=rows, concatenated=n_raw)
    for found in concatenated.get["per_file"]:
        log.info("complaints: %s rows in %s", found["count"], found["item"])
    log.info("complaints: %s records concatenated, %s trusted rows", n_raw, rows)
    return ComplaintRun(written=True, rows=rows, concatenated=n_raw)


@dataclass
class DeliveryRun:
    matched: int
    report: int
    report_written: int
    warehouse_loaded: int | None


def run_delivery(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DeliveryRun:
    """Build the report from the trusted tables under ``root``, replace delivery-data/joined_data and, when a
    warehouse is given, replace its report table from the written Parquet in one transaction."""
    banks = spark.read.parquet(trusted_path(root, S.BANKS))
    employers = spark.read.parquet(trusted_path(root, S.EMPLOYERS))
    complaints = spark.read.parquet(trusted_path(root, S.COMPLAINTS))
    # The matched rows feed two joins; writing them once to the shared folder cuts the lineage
    # and gives their count without a second pass.
    matched_dir = fresh_dir(spark, "matched")
    matched_obs = Observation("matched")
    matched_rows(banks, employers).observe(matched_obs, F.count(F.lit(1)).alias("rows")).write.parquet(matched_dir)
    n_matched = int(matched_obs.get["rows"])
    matched = spark.read.parquet(matched_dir)
    report = report_from_matched(matched, complaints)
    out = report_path(root)
    n_report = replace_parquet(report, out)
    n_written = spark.read.parquet(out).count()
    delete_own(spark, matched_dir)
    loaded = None
    if warehouse is not None:
        loaded = replace_jdbc_table(spark.read.parquet(out), warehouse, S.REPORT_TABLE)
    log.info("delivery: %s matched rows, %s report rows", n_matched, n_report)
    return DeliveryRun(n_matched, n_report, n_written, loaded)


@dataclass
class RefreshRun:
    stage_rows: dict[str, int] = field(default_factory=dict)
    reused_complaints: bool = False


_TRUSTED_JOBS = {
    S.BANKS: (run_trusted_banks, lambda rows: rows),
    S.EMPLOYERS: (run_trusted_employers, lambda rows: rows),
    S.COMPLAINTS: (run_trusted_complaints, partial(ComplaintRun, True)),
}


def refresh_trusted(spark: SparkSession, root: str, out: str | None = None, datasets: Iterable[str] = tuple(_TRUSTED_JOBS)) -> list:
    """Run the trusted jobs of ``datasets`` together and return what each returns. Tables that an earlier run
    finished from the same files are kept as they are."""
    out = out or root

    def unless_finished(dataset):
        run, kept = _TRUSTED_JOBS[dataset]
        counts = finished_stage(spark, root, out, dataset)
        if counts is None:
            return run(spark, root, out)
        log.info("trusted %s: finished before from the same files, %s rows", dataset, counts["rows"])
        return kept(**counts)

    with ThreadPoolExecutor(max_workers=len(_TRUSTED_JOBS)) as pool:
        return list(pool.map(unless_finished, datasets))


def refresh(spark: SparkSession, root: str, warehouse: Warehouse | None = None, out: str | None = None) -> RefreshRun:
    """Full refresh: the three trusted jobs run together; the delivery job runs only once all
    three have succeeded. Every write replaces its target, so a stopped run that is started
    again ends in the same state as one clean run. Trusted tables that an earlier run finished from the
    same files are kept as they are."""
    out = out or root
    n_banks, n_employers, complaint_run = refresh_trusted(spark, root, out)
    run = RefreshRun()
    if not complaint_run.written:
        if not path_exists(spark, trusted_path(out, S.COMPLAINTS)):
            raise NoFilesFound("no complaint file landed and no earlier trusted complaint table exists")
        log.warning("reusing the earlier trusted complaint table")
        run.reused_complaints = True
    delivery = run_delivery(spark, out, warehouse)
    run.stage_rows = {
        "banks_trusted": n_banks,
        "employers_trusted": n_employers,
        "complaints_concatenated": complaint_run.concatenated,
        "complaints_trusted": complaint_run.rows,
        "matched": delivery.matched,
        "report": delivery.report,
        "report_written": delivery.report_written,
        "warehouse_loaded": delivery.warehouse_loaded,
    }
    for stage, rows in run.stage_rows.items():
        log.info("stage %s: %s rows", stage, rows)
    return run


def refresh_as_version(spark: SparkSession, root: str, warehouse: Warehouse | None = None, keep: int = 3) -> RefreshRun:
    """Full refresh into a new version under ``<root>/versions``: the trusted tables and the report become
    current together once all are written and the warehouse is loaded. Readers find them with
    ``current_version(spark, f"{root}/versions").folder`` as the root of the zones.

    Unlike ``refresh``, this never moves a table, which would copy it on object stores, but it writes the
    trusted tables anew each time."""
    with new_version(spark, f"{root.rstrip('/')}/versions", keep) as version:
        return refresh(spark, root, warehouse, out=version.folder)


STEPS = {
    "bancos": lambda spark, root, warehouse: run_trusted_banks(spark, root),
    "empregados": lambda spark, root, warehouse: run_trusted_employers(spark, root),
    "reclamacoes": lambda spark, root, warehouse: run_trusted_complaints(spark, root),
    "join_and_load": run_delivery,
    "refresh": refresh,
    "refresh_as_version": refresh_as_version,
}


def run_step(spark: SparkSession, root: str, step: str = "refresh", warehouse: Warehouse | None = None):
    """Run one named step, or the full refresh, and return what it counted."""
    if step not in STEPS:
        raise ValueError(f"unknown step {step}; known are {', '.join(STEPS)}")
    return STEPS[step](spark, root, warehouse)

"""Queries that read the stored record tables of a folder (``<folder>/<table>.parquet``).

Each function takes ``(spark, folder)`` and returns a DataFrame; the work is defined in the modules
imported here. Those that write tables take the folder ``out`` for them, by default a new one under
the shared folder for intermediate data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import audits, complaint_analytics as ca, manifest, modeling, name_matching, quarantine, registry_history
from sluice.session import fresh_dir
from sluice.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "complaint_lines")


def _banks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_lines")


def _employers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employer_lines")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def complaints_per_bank_quarter(spark, folder):
    return ca.complaints_per_bank_quarter(_lines(spark, folder))


def quarterly_bank_ranking(spark, folder):
    return ca.quarterly_bank_ranking(_lines(spark, folder))


def top_banks_by_complaints(spark, folder):
    return ca.top_banks_by_complaints(_lines(spark, folder))


def quarter_over_quarter_change(spark, folder):
    return ca.quarter_over_quarter_change(_lines(spark, folder))


def rolling_four_quarter_complaints(spark, folder):
    return ca.rolling_four_quarter_complaints(_lines(spark, folder))


def segment_quarter_summary(spark, folder):
    return ca.segment_quarter_summary(_lines(spark, folder), _banks(spark, folder))


def complaint_rollup(spark, folder):
    return ca.complaint_rollup(_lines(spark, folder))


def complaints_quarter_pivot(spark, folder):
    return ca.complaints_quarter_pivot(_lines(spark, folder))


def institution_name_variants(spark, folder):
    return ca.institution_name_variants(_lines(spark, folder))


def category_share_per_quarter(spark, folder):
    return ca.category_share_per_quarter(_lines(spark, folder))


def institution_activity_span(spark, folder):
    return ca.institution_activity_span(_lines(spark, folder))


def approx_distinct_institutions(spark, folder):
    return ca.approx_distinct_institutions(_lines(spark, folder))


def approx_complaint_quantiles(spark, folder):
    return ca.approx_complaint_quantiles(_lines(spark, folder))


def heavy_hitter_institutions(spark, folder):
    return ca.heavy_hitter_institutions(_lines(spark, folder))


def complaint_spike_flags(spark, folder):
    return ca.complaint_spike_flags(_lines(spark, folder))


def customer_count_consistency(spark, folder):
    return ca.customer_count_consistency(_lines(spark, folder))


def complaint_total_mismatch(spark, folder):
    return ca.complaint_total_mismatch(_lines(spark, folder))


def indice_mismatch(spark, folder):
    return ca.indice_mismatch(_lines(spark, folder))


def invalid_key_report(spark, folder):
    return ca.invalid_key_report(_lines(spark, folder))


def orphan_complaints(spark, folder):
    return ca.orphan_complaints(_lines(spark, folder), _banks(spark, folder))


def banks_without_complaints(spark, folder):
    return ca.banks_without_complaints(_lines(spark, folder), _banks(spark, folder))


def mojibake_names(spark, folder):
    return ca.mojibake_names(_lines(spark, folder))


def zero_fill(spark, folder):
    return audits.zero_fill_report(_banks(spark, folder))


def pad_key_or_null(spark, folder):
    return audits.pad_key_report(_lines(spark, folder))


def parse_count(spark, folder):
    return audits.parse_count_report(_lines(spark, folder))


def duplicate_record_report(spark, folder):
    tables = {"bank_lines": _banks(spark, folder), "employer_lines": _employers(spark, folder), "complaint_lines": _lines(spark, folder)}
    return audits.duplicate_record_report(tables)


def registry_key_conflicts(spark, folder):
    return audits.registry_key_conflicts(_banks(spark, folder))


def employer_source_overlap(spark, folder):
    return audits.employer_source_overlap(_employers(spark, folder))


def unmatched_employers(spark, folder):
    return audits.unmatched_employers(_employers(spark, folder), _banks(spark, folder))


def null_token_census(spark, folder):
    return audits.null_token_census(_lines(spark, folder))


def conglomerate_components(spark, folder):
    return audits.conglomerate_components(_lines(spark, folder))


def normalize_headers(spark, folder):
    return manifest.normalize_headers(_files(spark, folder))


def header_drift_report(spark, folder):
    return manifest.header_drift_report(_files(spark, folder))


def late_files(spark, folder):
    return manifest.late_files(_files(spark, folder), _lines(spark, folder))


def redelivered_files(spark, folder):
    return manifest.redelivered_files(_files(spark, folder), _lines(spark, folder))


def complaint_volume_forecast(spark, folder):
    return modeling.complaint_volume_forecast(_lines(spark, folder))


def institution_complaint_clusters(spark, folder):
    return modeling.institution_complaint_clusters(_lines(spark, folder))


def employer_bank_similarity_match(spark, folder):
    return name_matching.employer_bank_similarity_match(_employers(spark, folder), _banks(spark, folder))


def keyless_complaint_resolution(spark, folder):
    return ca.keyless_complaint_resolution(_lines(spark, folder), _banks(spark, folder))


def report_quarter_freshness(spark, folder):
    return ca.report_quarter_freshness(_files(spark, folder), _banks(spark, folder), _lines(spark, folder))


def complaint_quarantine(spark, folder, out=None):
    return quarantine.quarantine_complaints(_lines(spark, folder), out or fresh_dir(spark, "quarantine"))


def bank_registry_history(spark, folder, out=None):
    return registry_history.write_history(_banks(spark, folder), _files(spark, folder), out or fresh_dir(spark, "history"))


def delivery_star_schema(spark, folder, out=None):
    tables = [read(spark, folder) for read in (_banks, _employers, _lines, _files)]
    return registry_history.write_star_schema(*tables, out or fresh_dir(spark, "star"))

"""Analytics and audits on one small set of made-up records, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from sluice.plans import audits
from sluice.plans import complaint_analytics as ca
from sluice.plans.complaint_facts import COUNT_SOURCES

FIELDS = ["cnpj_if", "ano", "trimestre", "categoria", "instituicao_financeira", *COUNT_SOURCES.values()]
NONE = [None] * 7
M = "1000000"
# Key, year, quarter, category, name; upheld, other regulated, unregulated and total complaints; all, CCS and SCR customers.
RECORDS = [
    ["7", "2022", "4º", "A", "Alfa", "1", "2", "3", "6", M, "600000", "500000"],
    ["7", "2022", "4º", "A", "ALFA", "2", "0", "0", "2", M, M, "0"],
    ["00000007", " 2023 ", "1º", "B", " alfa  ", "", " 4 ", "NA", "10", "0", "0", "0"],
    ["7", "2023", "3º", "A", "Beta", "1", "1", "1", "NA", "500000", "600000", "1"],
    ["8", "2022", "4º", "A", "Gama", "3", "0", "0", "3", "2000000", M, "500000"],
    ["8", "2023", "1º", None, None, "0", "0", "0", "0", None, "1", "1"],
    ["8", "2023", "2º", "B", "Gama", "5", "0", "0", "5", M, "500000", "500000"],
    ["123456789", "2023", "1º", "B", "Longo", "1", "1", "0", "1", "NA", "1", "1"],
    [None, "2023", "1º", "A", "Alfa", "9", "9", "9", "99", "1", "5", "5"],
    ["  ", "2023", "1º", "A", "Alfa", *NONE],
    ["7", None, "1º", "A", "Beta", None, None, None, "50", None, None, None],
    ["7", "2023", "5º", "A", "Beta", None, None, None, "50", None, None, None],
    ["1 2", "?", "1º", None, None, *NONE],
    ["9", "2022", "4º", "A", "Delta", "1", "2", "0", "3", M, "1", M],
    ["9", "2023", "2º", "A", "Delta", None, None, None, "4", None, None, None],
    ["9", "2023", "4º", "B", "Delta", None, None, None, "1", None, None, None],
]
# Segment, tax ID, name.
BANKS = [["S2", "7", "ALFA"], ["S1", "00000007", "ALFA"], ["", "8", "GAMA"], ["S3", None, "NO KEY"], ["S1", "9", "DELTA"],
         ["S4", "10", "ZETA"], ["S4", "0000010", "ETA"], ["S4", "10", "ZETA"]]
K7, K8, K9, LONG = "00000007", "00000008", "00000009", "123456789"


def _frame(spark, fields, rows):
    schema = "file_path string, line_no long, " + ", ".join(f"{c} string" for c in fields)
    return spark.createDataFrame([("f", i, *row) for i, row in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def lines(spark):
    return _frame(spark, FIELDS, RECORDS).cache()


@pytest.fixture(scope="module")
def banks(spark):
    return _frame(spark, ["segmento", "cnpj", "nome"], BANKS)


def _check(df, want):
    assert sorted(map(tuple, df.collect()), key=str) == sorted(want, key=str)


def test_totals_per_quarter(lines):
    _check(ca.complaints_per_bank_quarter(lines), [
        (K7, 2022, 4, 2, 3, 2, 3, 8), (K7, 2023, 1, 1, None, 4, None, 10), (K7, 2023, 3, 1, 1, 1, 1, None),
        (K8, 2022, 4, 1, 3, 0, 0, 3), (K8, 2023, 1, 1, 0, 0, 0, 0), (K8, 2023, 2, 1, 5, 0, 0, 5),
        (K9, 2022, 4, 1, 1, 2, 0, 3), (K9, 2023, 2, 1, None, None, None, 4), (K9, 2023, 4, 1, None, None, None, 1),
        (LONG, 2023, 1, 1, 1, 1, 0, 1),
    ])
    _check(ca.complaints_quarter_pivot(lines), [
        (K7, 2022, None, None, None, 8, 8), (K7, 2023, 10, None, None, None, 10), (K8, 2022, None, None, None, 3, 3),
        (K8, 2023, 0, 5, None, None, 5), (K9, 2022, None, None, None, 3, 3), (K9, 2023, None, 4, None, 1, 5),
        (LONG, 2023, 1, None, None, None, 1),
    ])
    _check(ca.complaint_rollup(lines), [
        (2022, 4, "A", 0, 4, 14), (2022, 4, None, 1, 4, 14), (2022, None, None, 2, 4, 14),
        (2023, 1, "B", 0, 2, 11), (2023, 1, None, 0, 1, 0), (2023, 1, None, 1, 3, 11),
        (2023, 2, "A", 0, 1, 4), (2023, 2, "B", 0, 1, 5), (2023, 2, None, 1, 2, 9),
        (2023, 3, "A", 0, 1, None), (2023, 3, None, 1, 1, None), (2023, 4, "B", 0, 1, 1), (2023, 4, None, 1, 1, 1),
        (2023, None, None, 2, 7, 21), (None, None, None, 3, 11, 35),
    ])
    _check(ca.category_share_per_quarter(lines), [
        (2022, 4, "A", 14, 1.0), (2023, 1, "B", 11, 1.0), (2023, 1, None, 0, 0.0), (2023, 2, "A", 4, 4 / 9), (2023, 2, "B", 5, 5 / 9),
        (2023, 3, "A", 0, None), (2023, 4, "B", 1, 1.0),
    ])


def test_rankings_share_places_or_break_ties_by_key(lines):
    _check(ca.quarterly_bank_ranking(lines), [
        (2022, 4, "A", K7, 3, 2000000, 1.5, 1), (2022, 4, "A", K8, 3, 2000000, 1.5, 1), (2022, 4, "A", K9, 1, 1000000, 1.0, 2),
        (2023, 2, "B", K8, 5, 1000000, 5.0, 1), (2023, 3, "A", K7, 1, 500000, 2.0, 1),
    ])
    _check(ca.top_banks_by_complaints(lines, 2), [
        (2022, 4, 1, K7, 8), (2022, 4, 2, K8, 3), (2023, 1, 1, K7, 10), (2023, 1, 2, LONG, 1), (2023, 2, 1, K8, 5), (2023, 2, 2, K9, 4),
        (2023, 4, 1, K9, 1),
    ])


def test_changes_go_by_calendar_quarters(lines):
    _check(ca.quarter_over_quarter_change(lines), [
        (K7, 2022, 4, 8, None, None, None), (K7, 2023, 1, 10, 8, 2, 25.0), (K8, 2022, 4, 3, None, None, None),
        (K8, 2023, 1, 0, 3, -3, -100.0), (K8, 2023, 2, 5, 0, 5, None), (K9, 2022, 4, 3, None, None, None),
        (K9, 2023, 2, 4, None, None, None), (K9, 2023, 4, 1, None, None, None), (LONG, 2023, 1, 1, None, None, None),
    ])
    _check(ca.rolling_four_quarter_complaints(lines), [
        (K7, 2022, 4, 8, 8, 1), (K7, 2023, 1, 10, 18, 2), (K7, 2023, 3, 0, 18, 3), (K8, 2022, 4, 3, 3, 1), (K8, 2023, 1, 0, 3, 2),
        (K8, 2023, 2, 5, 8, 3), (K9, 2022, 4, 3, 3, 1), (K9, 2023, 2, 4, 7, 2), (K9, 2023, 4, 1, 5, 2), (LONG, 2023, 1, 1, 1, 1),
    ])
    _check(ca.institution_activity_span(lines), [
        (K7, 2022, 4, 2023, 3, 3, 1), (K8, 2022, 4, 2023, 2, 3, 0), (K9, 2022, 4, 2023, 4, 3, 2), (LONG, 2023, 1, 2023, 1, 1, 0),
    ])


def test_institutions_and_the_registry(lines, banks):
    _check(ca.segment_quarter_summary(lines, banks), [
        ("S1", 2022, 4, 2, 3, 11), (None, 2022, 4, 1, 1, 3), ("S1", 2023, 1, 1, 1, 10), (None, 2023, 1, 2, 2, 1),
        (None, 2023, 2, 1, 1, 5), ("S1", 2023, 2, 1, 1, 4), ("S1", 2023, 3, 1, 1, None), ("S1", 2023, 4, 1, 1, 1),
    ])
    _check(ca.institution_name_variants(lines), [(K7, 4, 2, "ALFA"), (K8, 1, 1, "GAMA"), (K9, 1, 1, "DELTA"), (LONG, 1, 1, "LONGO")])
    _check(ca.heavy_hitter_institutions(lines, 0.2), [(K7, 6, 6 / 14), (K8, 3, 3 / 14), (K9, 3, 3 / 14)])
    _check(ca.orphan_complaints(lines, banks), [(LONG, 1, 1, 1), ("000001 2", 1, None, 0)])
    _check(ca.banks_without_complaints(lines, banks), [("00000010", 3, "ETA")])
    _check(audits.registry_key_conflicts(banks), [(K7, 2, 2, 1, 2), ("00000010", 2, 1, 2, 3)])


def test_faulty_records(lines):
    _check(ca.customer_count_consistency(lines), [("f", 3, 600000, 1, 500000), ("f", 4, 1000000, 500000, 2000000), ("f", 8, 5, 5, 1)])
    _check(ca.complaint_total_mismatch(lines), [("f", 7, LONG, 2, 1, -1), ("f", 8, None, 27, 99, 72)])
    _check(ca.invalid_key_report(lines), [("000001 2", 1, "1 2"), (LONG, 1, LONG)])
    texts = lines.select("file_path", "line_no", "trimestre", *COUNT_SOURCES.values())
    _check(audits.null_token_census(texts), [
        (COUNT_SOURCES["upheld"], "", 1), (COUNT_SOURCES["unregulated"], "NA", 1), (COUNT_SOURCES["total"], "NA", 1), (COUNT_SOURCES["customers"], "NA", 1),
    ])


def test_exactly_the_smallest_share_is_enough(spark):
    # 0.07 * 100 is a little more than 7 in floating point.
    for share, n in ((0.01, 5700), (0.1, 30), (0.07, 100)):
        hit = round(share * n)
        keys = spark.range(n).select(F.when(F.col("id") < hit, "1").otherwise((F.col("id") + 10**7).cast("string")).alias("cnpj_if"), F.lit("2023").alias("ano"), F.lit("1").alias("trimestre"))
        assert ca.heavy_hitter_institutions(keys, share).first() == ("00000001", hit, hit / n)


def test_employers_of_both_kinds_and_without_a_bank(spark, banks):
    # Tax ID, segment, bank name, employer name.
    rows = [["7", None, None, "Alfa"], [None, "S1", "DELTA", "Alfa"], [None, "S1", "DELTA", "Alfa"], ["77", None, None, "Beta"],
            [None, "S1", "delta", "Gama"], ["", "S3", "NO KEY", "Gama"], [None, None, None, None], [None, "", "GAMA", "Gama"]]
    employers = _frame(spark, ["cnpj", "segmento", "nome", "employer_name"], rows)
    _check(audits.employer_source_overlap(employers), [("Alfa", 2, 1)])
    _check(audits.unmatched_employers(employers, banks), [
        ("f", 3, "00000077", None, None), ("f", 4, None, "S1", "delta"), ("f", 6, None, None, None), ("f", 7, None, None, "GAMA"),
    ])
    _check(audits.duplicate_record_report({"banks": banks, "employers": employers}), [("banks", 8, 7, 1), ("employers", 8, 7, 1)])

"""Bank versions, quarantine, name resolution and report freshness on made-up records, with results
worked out by hand."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sluice.plans import complaint_analytics as ca
from sluice.plans import quarantine, registry_history
from sluice.plans import schema as S

DAY = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def files(spark):
    rows = [(name, DAY + timedelta(days=day)) for name, day in (("b1", 0), ("b2", 1), ("b3", 1), ("b4", 3), ("c1", 0), ("c2", 2), ("c3", 4))]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp")


@pytest.fixture(scope="module")
def banks(spark):
    rows = [
        ("b1", 1, "S1", "7", "WRONG"), ("b1", 2, "S1", "7", "ALFA"), ("b1", 3, "S1", None, "NO KEY"),
        ("b2", 1, "S2", "7", "ALFA"), ("b3", 1, "S1", "7", "ALFA"),  # b3 counts: same time, larger path
        ("b4", 1, None, "7", "ALFA"), ("b4", 2, "S3", "8", "BETA"),
    ]
    return spark.createDataFrame(rows, "file_path string, line_no long, segmento string, cnpj string, nome string")


def _complaints(spark, rows):
    """Rows of file, line number and some fields; all other fields are empty."""
    df = spark.createDataFrame([(f, n, fields) for f, n, fields in rows], "file_path string, line_no long, fields map<string,string>")
    return df.select("file_path", "line_no", *[F.coalesce(F.col("fields")[c.lower()], F.lit("")).alias(c.lower()) for c in S.COMPLAINT_COLUMNS])


def _record(key, quarter="1º", year="2023", **fields):
    return {"cnpj_if": key, "ano": year, "trimestre": quarter, **fields}


def test_quarantine_names_every_reason(spark, scratch):
    total, customers = "quantidade_total_de_reclamacoes", "quantidade_de_clientes_ccs"
    lines = _complaints(spark, [
        ("c", 1, _record("7", **{total: "5", customers: " 12 "})),
        ("c", 2, _record(" ", **{total: " 5"})),
        ("c", 3, _record("7", year="23", **{customers: "9" * 20})),
        ("c", 4, _record("7", quarter="5º", **{total: "NA"})),
        ("c", 5, _record("7", year="2023\n")),
        ("c", 6, _record("7", **{customers: " NA "})),
        ("c", 7, _record("7", **{customers: " \u00a0"})),
    ])
    found = quarantine.quarantine_complaints(lines, scratch)
    assert {r.LINE_NO: r.reasons for r in found.collect()} == {2: "count,key", 3: "count,period", 4: "period", 5: "period", 6: "count"}
    accepted = spark.read.parquet(f"{scratch}/accepted").collect()
    assert sorted((r.LINE_NO, r.CNPJ_IF, r.QUANTIDADE_DE_CLIENTES_CCS) for r in accepted) == [(1, "00000007", 12), (7, "00000007", None)]


def test_keyless_complaints_find_the_only_institution_of_their_name(spark, banks):
    lines = _complaints(spark, [(f, n, _record(key, instituicao_financeira=name)) for f, n, key, name in (
        ("c", 1, "", "beta  (Conglomerado)"), ("c", 2, "", "Alfa"), ("c", 3, "9", "ALFA"), ("c", 4, "", "NA"), ("c", 5, "", "Gama"), ("c", 6, "6", "gama"),
    )])
    found = ca.keyless_complaint_resolution(lines, banks).drop("file_path")
    assert sorted(map(tuple, found.collect())) == [
        (1, "BETA", 1, "00000008", True), (2, "ALFA", 2, None, False), (4, None, 0, None, False), (5, "GAMA", 1, "00000006", False)
    ]


def test_freshness_waits_for_the_bank(spark, files, banks):
    lines = _complaints(spark, [("c1", 1, _record("8", "4º")), ("c1", 2, _record("7", "1º")), ("c2", 1, _record("7", "2º")), ("c3", 1, _record("8", "4º"))])
    found = ca.report_quarter_freshness(files, banks, lines)
    assert sorted(map(tuple, found.collect())) == [
        (date(2024, 1, 1), 2, 2023, 1, 1), (date(2024, 1, 2), 4, 2023, 1, 1), (date(2024, 1, 3), 5, 2023, 2, 1),
        (date(2024, 1, 4), 6, 2023, 4, 1), (date(2024, 1, 5), 7, 2023, 4, 2),
    ]

"""Complaint analytics on records whose results were worked out by hand."""

from decimal import Decimal

import pytest

from sluice.plans import complaint_analytics as ca
from sluice.plans.complaint_facts import COUNT_SOURCES

COLUMNS = ["file_path", "line_no", "ano", "trimestre", "cnpj_if", "instituicao_financeira", "indice", *COUNT_SOURCES.values()]


def _lines(spark, rows):
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in COLUMNS)
    return spark.createDataFrame([tuple({"file_path": "f", "line_no": i, **row}.get(c) for c in COLUMNS) for i, row in enumerate(rows)], schema)


def test_index_is_rounded_once_and_compared_unrounded(spark):
    upheld, customers = COUNT_SOURCES["upheld"], COUNT_SOURCES["customers"]
    lines = _lines(spark, [
        {"indice": "0", upheld: "2", customers: "112328"},  # 17.80499...
        {"indice": "1,0149", upheld: "1", customers: "1000000"},  # 0.0149 apart
        {"indice": "1,01", upheld: "1", customers: "1000000"},  # 0.01 apart: no mismatch
        {"indice": "5\n", upheld: "1", customers: "0"},
        {"indice": None, upheld: "1", customers: "5"},
        {"indice": "3,5", upheld: "1", customers: "200000000"},  # 0.005 rounds up
    ])
    got = {r.line_no: (r.indice_value, r.expected) for r in ca.indice_mismatch(lines).collect()}
    assert got == {
        0: (Decimal("0.00"), Decimal("17.80")),
        1: (Decimal("1.01"), Decimal("1.00")),
        5: (Decimal("3.50"), Decimal("0.01")),
    }


def test_spikes_keep_all_digits_of_large_totals(spark):
    base = 10**9
    totals = [base, base, base, base + 1, base, base + 1, 2 * base]
    lines = _lines(spark, [
        {"ano": str(2015 + i // 4), "trimestre": f"{i % 4 + 1}º", "cnpj_if": "1", COUNT_SOURCES["total"]: str(t)}
        for i, t in enumerate(totals)
    ])
    [row] = ca.complaint_spike_flags(lines).collect()
    assert (row.key, row.year, row.quarter, row.total) == ("00000001", 2016, 3, 2 * base)
    assert row["mean"] == pytest.approx(base + 1 / 3, abs=1e-6)
    assert row.sd == pytest.approx((2 / 9) ** 0.5, rel=1e-12)

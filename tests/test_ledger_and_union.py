"""Stages kept between refreshes, and unions of tables whose types differ. All records are made up."""

import os

import pytest

from sluice.operators.combine import union_by_name
from sluice.plans import jobs
from sluice.plans import landed_queries as lq
from sluice.plans import schema as S
from sluice.sinks import parquet
from sluice.sinks.versions import current_version, versions

FILES = {
    "bancos/a.tsv": "SEGMENTO\tCNPJ\tNOME\nS1\t1\tALFA\nS1\t1\tALFA\n",
    "empregados/a.csv": "CNPJ|Nome|employer_name|reviews_count|geral\n007|ALFA|alfa|12|4.5\n",
    "empregados/b.csv": "Segmento|Nome|employer_name|reviews_count|geral\nS1|ALFA|alfa|12.5|n/d\n",
    "reclamacoes/a.csv": "ANO;CNPJ_IF\n2021;1\n2022;1\n",
}


def _land(root, path, text):
    full = f"{root}/raw-data/{path}"
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as file:
        file.write(text)


def test_a_stopped_refresh_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    for path, text in FILES.items():
        _land(scratch, path, text)
    ran = []
    clean = {"banks": jobs.clean_banks, "employers": jobs.clean_employers, "complaints": jobs.clean_complaints}
    for name, function in clean.items():
        monkeypatch.setattr(jobs, f"clean_{name}", lambda *a, name=name, function=function, **k: ran.append(name) or function(*a, **k))
    deliver = jobs.run_delivery
    monkeypatch.setattr(jobs, "run_delivery", lambda *a: (_ for _ in ()).throw(InterruptedError))
    with pytest.raises(InterruptedError):
        jobs.refresh(spark, scratch)
    assert sorted(ran) == sorted(clean)
    monkeypatch.setattr(jobs, "run_delivery", deliver)
    ran.clear()
    run = jobs.refresh(spark, scratch)
    assert not ran
    assert {k: v for k, v in run.stage_rows.items() if v is not None} == {
        "banks_trusted": 1, "employers_trusted": 2, "complaints_concatenated": 2, "complaints_trusted": 2, "matched": 2, "report": 4, "report_written": 4}
    _land(scratch, "bancos/b.tsv", "SEGMENTO\tCNPJ\tNOME\nS2\t2\tBETA\n")
    assert jobs.refresh(spark, scratch).stage_rows["banks_trusted"] == 2 and ran == ["banks"]


def test_types_are_reconciled(spark):
    frames = [
        spark.sql("SELECT '007' AS code, 1 AS n, date'2024-01-01' AS d, 'x' AS only, NULL AS void"),
        spark.sql("SELECT 7L AS CODE, 2.5D AS N, timestamp'2024-01-02 03:04:05' AS D, 3 AS void"),
    ]
    found = union_by_name(frames)
    assert found.dtypes == [("code", "string"), ("n", "double"), ("d", "timestamp"), ("only", "string"), ("void", "int")]
    assert sorted((r.code, r.n, r.only, r.void) for r in found.collect()) == [("007", 1.0, "x", None), ("7", 2.5, None, 3)]
    with pytest.raises(TypeError, match=r"code \(boolean, string\); n \(date, int\)"):
        union_by_name([frames[0], spark.sql("SELECT true AS code, date'2024-01-01' AS n, 'x' AS only")])


def test_both_kinds_of_employer_file(spark, scratch):
    for path, text in FILES.items():
        _land(scratch, path, text)
    found = lq.union_employer_sources(spark, scratch)
    assert dict(found.dtypes) | {"CNPJ": "string", "REVIEWS_COUNT": "double", "GERAL": "string"} == dict(found.dtypes)
    assert sorted((r.CNPJ or "", r.SEGMENTO or "", r.REVIEWS_COUNT, r.GERAL) for r in found.collect()) == [("", "S1", 12.5, "n/d"), ("007", "", 12.0, "4.5")]


def test_a_refresh_publishes_its_tables_together(spark, scratch, monkeypatch):
    for path, text in FILES.items():
        _land(scratch, path, text)
    monkeypatch.setattr(parquet, "rename", lambda *a: pytest.fail("a table was moved"))
    folder = f"{scratch}/versions"

    def rows():
        root = current_version(spark, folder).folder
        paths = [jobs.trusted_path(root, S.COMPLAINTS), jobs.report_path(root)]
        return [spark.read.parquet(path).count() for path in paths]

    run = jobs.run_step(spark, scratch, "refresh_as_version")
    assert rows() == [2, run.stage_rows["report"]] == [2, 4]  # no employer by tax ID and one by name, for each complaint

    _land(scratch, "reclamacoes/b.csv", "ANO;CNPJ_IF\n2023;1\n")
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "run_delivery", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            jobs.refresh_as_version(spark, scratch)
    assert rows() == [2, run.stage_rows["report"]]
    for _ in range(3):
        later = jobs.refresh_as_version(spark, scratch, keep=2)
    assert rows() == [3, later.stage_rows["report"]] and len(versions(spark, folder)) == 2


def test_trusted_tables_without_complaints_or_a_report(spark, scratch):
    for path, text in FILES.items():
        if not path.startswith(S.COMPLAINTS):
            _land(scratch, path, text)
    assert jobs.refresh_trusted(spark, scratch, datasets=(S.BANKS, S.EMPLOYERS)) == [1, 2]
    row = lq.employer_rating_summary(spark, scratch).first()
    assert (row.SEGMENTO, row.n_rows, row.n_banks) == ("S1", 1, 1)
    assert [(r.match_case, r.n_banks) for r in lq.match_case_breakdown(spark, scratch).collect()] == [("name_only", 1)]
    assert sorted(os.listdir(f"{scratch}/trust-data")) == ["_layouts", "_stages", S.BANKS, S.EMPLOYERS]
    assert not os.path.exists(jobs.report_path(scratch))

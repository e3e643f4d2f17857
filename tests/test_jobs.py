import os
import uuid
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluice.plans import jobs, landed_queries
from sluice.plans import schema as S

# The small golden fixture: keys are raw (not yet zero-filled); EMPLOYER_NAME stands for the
# employer payload and TRIMESTRE for the complaint payload. All values are made up.
BANKS = [("S1", "0", "ALFA"), ("S1", "0", "ALFA"), ("S2", "208", "BETA"), ("S3", "1234567", "GAMA"),
         ("S4", "12345678", "DELTA"), ("S5", "123456789", "ÔMEGA")]
EMPLOYERS_A = [("beta", "S2", "BETA"), ("gama", "S3", "GAMA"), ("delta-a", "S4", "DELTA"),
               ("wrong-segment", "S9", "ALFA"), ("no-accent", "S5", "OMEGA")]
EMPLOYERS_B = [("alfa", "0", "ALFA S.A."), ("gama", "1234567", "GAMA"), ("delta-b", "12345678", "DELTA")]
COMPLAINTS = [("0", "1º"), ("0", "2º"), ("1234567", "1º"), ("1234567", "1º"), (" ", "1º"), (" 208", "1º"), ("999", "1º")]


@pytest.fixture()
def golden(spark):
    banks = jobs.clean_banks(spark.createDataFrame(BANKS, "SEGMENTO string, CNPJ string, NOME string"))
    a = spark.createDataFrame(EMPLOYERS_A, "EMPLOYER_NAME string, SEGMENTO string, NOME string")
    b = spark.createDataFrame(EMPLOYERS_B, "EMPLOYER_NAME string, CNPJ string, NOME string")
    employers = jobs.clean_employers(a.unionByName(b, allowMissingColumns=True))
    complaints = jobs.clean_complaints(spark.createDataFrame(COMPLAINTS, "CNPJ_IF string, TRIMESTRE string"))
    return banks, employers, complaints


def test_golden_matched_rows(golden):
    banks, employers, _ = golden
    matched = jobs.matched_rows(banks, employers)
    got = Counter((r.NOME, r.EMPLOYER_NAME) for r in matched.collect())
    assert got == Counter({
        ("ALFA", "alfa"): 1, ("ALFA", None): 1, ("BETA", None): 1, ("BETA", "beta"): 1, ("GAMA", "gama"): 1,
        ("DELTA", "delta-a"): 1, ("DELTA", "delta-b"): 1, ("ÔMEGA", None): 1,
    })
    assert banks.count() == 5


def test_golden_report(golden):
    report = jobs.delivery_report(*golden)
    assert report.columns == S.REPORT_COLUMNS
    rows = report.collect()
    assert len(rows) == 11
    per_bank = Counter(r.NOME for r in rows)
    assert per_bank == Counter({"ALFA": 4, "BETA": 2, "GAMA": 2, "DELTA": 2, "ÔMEGA": 1})
    assert {r.CNPJ for r in rows if r.NOME == "ÔMEGA"} == {"123456789"}


def test_report_law_rows_per_bank(golden):
    banks, employers, complaints = golden
    matched = jobs.matched_rows(banks, employers).groupBy("CNPJ").count().collect()
    n_complaints = dict(complaints.groupBy("CNPJ_IF").count().collect())
    report = dict(jobs.delivery_report(*golden).groupBy("CNPJ").count().collect())
    for row in matched:
        assert report[row.CNPJ] == row["count"] * max(1, n_complaints.get(row.CNPJ, 0))


def test_report_casts_fail_on_bad_text(spark, golden):
    banks, employers, _ = golden
    bad = jobs.clean_complaints(spark.createDataFrame([("0", "20x1")], "CNPJ_IF string, ANO string"))
    with pytest.raises(PySparkException, match="ANO"):
        jobs.delivery_report(banks, employers, bad).collect()


def test_employer_types_are_lenient(spark):
    # Made-up review rows with cells that do not parse.
    raw = spark.createDataFrame(
        [("1", "n/d", "4,1", "1998.0"), ("2", "", "4.5", "1998")],
        "CNPJ string, REVIEWS_COUNT string, GERAL string, EMPLOYERFOUNDED string",
    )
    rows = jobs.clean_employers(raw).orderBy("CNPJ").collect()
    assert [(r.CNPJ, r.REVIEWS_COUNT, r.GERAL, r.EMPLOYERFOUNDED) for r in rows] == [
        ("00000001", None, None, 1998.0), ("00000002", None, 4.5, 1998.0),
    ]


def _land(root, files):
    for rel, text, encoding in files:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode(encoding))


def _landing(root, employer_extra=""):
    # Made-up raw files in the three dialects, with drifting headers.
    _land(root, [
        ("raw-data/bancos/a.tsv", "Segmento\tCnpj\tNOME\nS1\t0\tALFA\nS2\t208\tBETA\n", "utf-8"),
        ("raw-data/bancos/b.tsv", "NOME\tCNPJ\tUf\tSEGMENTO\nGAMA\t1234567\tSP\tS3\n", "utf-8"),
        ("raw-data/empregados/m.csv", "Segmento|Nome|employer_name|Geral\nS2|BETA|beta|4.1\n", "utf-8"),
        ("raw-data/empregados/l.csv", f"CNPJ|Nome|employer_name|Geral\n0|ALFA|alfa|3.0{employer_extra}\n", "utf-8"),
        ("raw-data/reclamacoes/r1.csv", "Ano;Trimestre;CNPJ IF;Quantidade de clientes - CCS\n2021;1º;0; 12 \n2021;1º; 208;NA\n", "iso-8859-1"),
        ("raw-data/reclamacoes/r2.csv", "CNPJ_IF;ANO ;TRIMESTRE;\n1234567;2022;2º;\n", "iso-8859-1"),
        ("raw-data/reclamacoes/empty.csv", "", "iso-8859-1"),
    ])


def test_results_written_elsewhere_outlive_the_next_run(spark, scratch):
    _landing(scratch)
    first = landed_queries.raw_to_delivery(spark, scratch, out=f"{scratch}/first")
    rows = first.count()
    assert landed_queries.raw_to_delivery(spark, scratch, out=f"{scratch}/second").count() == rows
    assert len(first.collect()) == rows > 0
    assert landed_queries.report_of_files(spark, scratch).count() == rows


def test_trusted_complaints_from_files(spark, scratch):
    _landing(scratch)
    df = jobs.trusted_complaints_from(spark, scratch)
    rows = sorted(df.select("ANO", "TRIMESTRE", "CNPJ_IF", "QUANTIDADE_DE_CLIENTES_CCS").collect(), key=str)
    assert [tuple(r) for r in rows] == sorted(
        [("2021", "1º", "00000000", 12), ("2021", "1º", "0000 208", None), ("2022", "2º", "01234567", None)], key=str
    )
    assert "UNNAMED_3" in df.columns
    assert df.where(F.col("UNNAMED_3").isNotNull()).count() == 0


def test_named_step_logs_the_rows_of_each_file(spark, scratch, caplog):
    _landing(scratch)
    with caplog.at_level("INFO", logger="sluice.plans.jobs"):
        run = jobs.run_step(spark, scratch, "reclamacoes")
    per_file = [r.args for r in caplog.records if " rows in " in r.msg]
    assert per_file and sum(n for n, _ in per_file) == run.concatenated
    with pytest.raises(ValueError, match="unknown step"):
        jobs.run_step(spark, scratch, "other")

"""Plan checks: the report plans without Python, without nested-loop joins, and with the
complaint key filter pushed into the Parquet scan."""

from sluice.plans import jobs
from sluice.plans import complaint_analytics as ca


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_from_trusted_tables(spark, scratch):
    banks = jobs.clean_banks(spark.createDataFrame([("S1", "1", "A", None)], "SEGMENTO string, CNPJ string, NOME string, UF string"))
    employers = jobs.clean_employers(spark.createDataFrame([("1", "A", "S1", "a")], "CNPJ string, NOME string, SEGMENTO string, EMPLOYER_NAME string"))
    complaints = jobs.clean_complaints(spark.createDataFrame([("1", "2021")], "CNPJ_IF string, ANO string"))
    for name, df in (("banks", banks), ("employers", employers), ("complaints", complaints)):
        df.write.parquet(f"{scratch}/{name}")
    report = jobs.delivery_report(*(spark.read.parquet(f"{scratch}/{n}") for n in ("banks", "employers", "complaints")))
    plan = _plan(report)
    for forbidden in ("NestedLoopJoin", "CartesianProduct", "EvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert "LeftOuter" not in plan  # such a join would leave a hot key to one task
    assert "isnotnull(CNPJ_IF" in plan.replace(" ", "") or "IsNotNull(CNPJ_IF)" in plan
    assert report.count() == 1


def test_analytics_plans_stay_in_the_jvm(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/complaint_lines.parquet")
    for query in (ca.complaints_per_bank_quarter, ca.quarterly_bank_ranking, ca.segment_quarter_summary):
        args = (lines, spark.read.parquet(f"{data_dir}/sf0.001/bank_lines.parquet")) if query is ca.segment_quarter_summary else (lines,)
        plan = _plan(query(*args))
        assert "EvalPython" not in plan and "NestedLoopJoin" not in plan
        assert "HashAggregate" in plan

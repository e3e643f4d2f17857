"""Queries without reference SQL, checked against plain-Python versions on small rows."""

from collections import defaultdict

import pandas as pd

from sluice.functions.headers import header_names, normalize_name
from sluice.plans import audits
from sluice.plans.complaint_analytics import approx_complaint_quantiles, approx_distinct_institutions


def _lines(spark, rows):
    cols = ["file_path", "line_no", "ano", "trimestre", "cnpj_if", "instituicao_financeira", "quantidade_total_de_reclamacoes"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))


def test_families_match_union_find(spark):
    # Made-up institution names linking keys into families, with a chain and an isolated key.
    rows = [
        ("f", 1, "2021", "1º", "1", "Banco A", "1"),
        ("f", 2, "2021", "1º", "2", "banco  a ", "1"),
        ("f", 3, "2021", "1º", "2", "Banco B", "1"),
        ("f", 4, "2021", "1º", "3", "BANCO B", "1"),
        ("f", 5, "2021", "1º", "4", "Banco C", "1"),
        ("f", 6, "2021", "1º", "5", None, "1"),
        ("f", 7, "2021", "1º", "NA", "Banco C", "1"),
        ("f", 8, None, None, "6", "Banco Z", "1"),
        ("f", 9, "2021", "1º", "7", "Banco Z", "1"),
    ]
    got = {r.key: (r.family, r.family_size) for r in audits.conglomerate_components(_lines(spark, rows)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    names = defaultdict(set)
    for _, _, _, _, raw, name, _ in rows:
        if raw in ("NA",):
            continue
        key = raw.zfill(8)
        find(key)
        if name is not None:
            names[" ".join(name.split()).upper()].add(key)
    for keys in names.values():
        keys = sorted(keys)
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for k in list(parent):
        members[find(k)].append(k)
    want = {k: (min(m), len(m)) for m in members.values() for k in m}
    assert got == want
    assert got["00000001"] == ("00000001", 3)


def test_approximate_distinct_within_five_percent(spark, data_dir):
    from sluice.plans.complaint_facts import keyed_quarters
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{data_dir}/sf0.01/complaint_lines.parquet")
    exact = {(r.year, r.quarter): r.n for r in keyed_quarters(lines, []).groupBy("year", "quarter").agg(F.count_distinct("key").alias("n")).collect()}
    for r in approx_distinct_institutions(lines).collect():
        assert abs(r.est_institutions - exact[(r.year, r.quarter)]) <= 0.05 * exact[(r.year, r.quarter)]


def test_approximate_quantiles_within_rank_tolerance(spark, data_dir):
    import math

    from sluice.plans.complaint_analytics import quarter_totals

    lines = spark.read.parquet(f"{data_dir}/sf0.01/complaint_lines.parquet")
    totals = defaultdict(list)
    for r in quarter_totals(lines).collect():
        totals[(r.year, r.quarter)].append(r.total)
    for r in approx_complaint_quantiles(lines).collect():
        values = sorted(totals[(r.year, r.quarter)])
        n = len(values)
        assert r.n_institutions == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(rank - exact_rank) <= tol for rank in ranks)


def test_normalize_name_applied_once():
    assert normalize_name(normalize_name("col_1")) == "COL_1"


def test_mojibake_names_match_python(spark, data_dir):
    import re
    from collections import Counter

    from sluice.plans.complaint_analytics import mojibake_names

    lines = spark.read.parquet(f"{data_dir}/sf0.01/complaint_lines.parquet")
    got = {(r.name, r.n_records, r.repaired) for r in mojibake_names(lines).collect()}
    names = Counter(r[0] for r in lines.select("instituicao_financeira").collect() if r[0] is not None)
    want = set()
    for name, n in names.items():
        if not re.search("Ã[\u0080-¿]", name):
            continue
        try:
            repaired = name.encode("latin-1").decode("utf-8")
        except (UnicodeEncodeError, UnicodeDecodeError):
            repaired = None
        want.add((name, n, repaired))
    assert got == want
    assert len(want) > 0

from sluice.operators.components import connected_components
from sluice.plans import jobs


def test_long_chain_loops_and_nulls(spark):
    chain = [(i, i + 1) for i in range(1, 200)] + [(500, 500), (None, 3), (700, 701), (701, 700)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {700: 700, 701: 700}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_files_with_special_names_are_read(spark, tmp_path):
    folder = tmp_path / "raw-data" / "bancos"
    folder.mkdir(parents=True)
    names = ["plain.tsv", "with space.tsv", "per%cent.tsv", "a+b.tsv", "ação.tsv"]
    for i, name in enumerate(names):
        (folder / name).write_text(f"Segmento\tCNPJ\tNome\nS1\t{i + 1}\tBANCO {i}\n", encoding="utf-8")
    jobs.run_trusted_banks(spark, str(tmp_path))
    banks = spark.read.parquet(f"{tmp_path}/trust-data/*")
    assert banks.count() == len(names)

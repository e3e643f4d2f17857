"""Types found from all records. The records are made up."""

import os

from pyspark.sql import functions as F

from sluice.plans import landed_queries as lq
from sluice.plans.type_inference import infer_types, with_types


def test_types_come_from_all_records(spark):
    ones = [("a", str(i), f"{i}.5", f"0{i}", str(i), "1", str(10**18 * i), "", "x") for i in range(1, 20)]
    bad = [("b", "n/d", "4,1", "7", "n/d", None, "+3", "", "NA"), ("b", "", "-2", "", "n/d", "1 ", "-1.0", None, None)]
    names = ["SOURCE_FILE", "WHOLE", "PART", "CODE", "MOSTLY", "SPACED", "BIG", "NOTHING", "TEXT"]
    records = spark.createDataFrame(ones + bad, ", ".join(f"{n} string" for n in names))
    found = {r.column_name: tuple(r)[1:] for r in infer_types(records, ("NA",)).collect()}
    assert found == {
        "WHOLE": ("bigint", 20, 1, "bigint,string"), "PART": ("double", 21, 1, "double,string"), "CODE": ("string", 20, 0, "bigint,string"),
        "MOSTLY": ("bigint", 21, 2, "bigint,string"), "SPACED": ("bigint", 20, 1, "bigint,string"), "BIG": ("double", 21, 0, "double"),
        "NOTHING": ("string", 0, 0, None), "TEXT": ("string", 19, 0, "string"),
    }
    typed = with_types(records, {n: t[0] for n, t in found.items()}, ("NA",))
    assert dict(typed.dtypes)["PART"] == "double" and typed.count() == 21
    last = typed.where("SOURCE_FILE = 'b'").orderBy(F.col("PART").isNull()).collect()
    assert [tuple(r) for r in last] == [("b", None, -2.0, None, None, None, -1.0, None, None), ("b", None, None, "7", None, None, 3.0, None, None)]


def test_typed_tables_keep_every_record(spark, scratch):
    folder = f"{scratch}/raw-data/bancos"
    os.makedirs(folder)
    for name, body in (("a.tsv", "Cnpj\tNome\tTotal\t\n" + "007\tA\t1\t\n" * 9), ("b.tsv", "TOTAL\tcnpj\nn/d\t12\n"), ("c.tsv", "Only here\n")):
        with open(f"{folder}/{name}", "w") as file:
            file.write(body)
    found = {r.column_name: (r.type, r.n_filled, r.n_nulled) for r in lq.landed_type_inference(spark, scratch).collect()}
    assert found == {"CNPJ": ("string", 10, 0), "NOME": ("string", 9, 0), "TOTAL": ("bigint", 10, 1), "ONLY_HERE": ("string", 0, 0)}
    table = spark.read.parquet(f"{scratch}/typed-data/bancos")
    assert table.count() == 10 and table.agg(F.sum("TOTAL")).first()[0] == 9

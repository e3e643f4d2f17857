import os

import pytest
from pyspark.errors import PySparkException

from sluice.sources import layouts
from sluice.sources.delimited import DelimitedDialect, scan_delimited
from sluice.sources.files import list_landed_files, qualify

SEMI = DelimitedDialect(separator=";", encoding="ISO-8859-1")


def _write(folder, name, text, encoding="ISO-8859-1"):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def _scan(spark, folder, dialect=SEMI, **kw):
    files = list_landed_files(spark, f"{qualify(spark, folder)}/*.csv")
    paths = [f.path for f in files if f.size > 0]
    return scan_delimited(spark, paths, dialect, root=qualify(spark, folder), **kw)


def test_columns_bind_by_each_files_header(spark, scratch):
    # Made-up records: two files with the same columns in another order and spelling.
    _write(scratch, "a.csv", "Ano;CNPJ IF;Instituição\n2021;10;Banco Á\n2022;;\n")
    _write(scratch, "b.csv", "instituicao;cnpj_if;ANO \nBanco B;0020;2020\n")
    rows = _scan(spark, scratch, with_line_no=True).orderBy("SOURCE_FILE", "LINE_NO").collect()
    got = [(r.SOURCE_FILE, r.LINE_NO, r.ANO, r.CNPJ_IF, r.INSTITUICAO) for r in rows]
    assert got == [
        ("a.csv", 1, "2021", "10", "Banco Á"),
        ("a.csv", 2, "2022", None, None),
        ("b.csv", 1, "2020", "0020", "Banco B"),
    ]


def test_quotes_separators_and_line_breaks(spark, scratch):
    # Made-up note text with a separator, a doubled quote and a line break.
    _write(scratch, "q.csv", 'A;NOTE\n1;"x;y ""z""\nsecond line"\n2;plain\n')
    rows = _scan(spark, scratch, with_line_no=True).orderBy("LINE_NO").collect()
    assert [(r.LINE_NO, r.A, r.NOTE) for r in rows] == [(1, "1", 'x;y "z"\nsecond line'), (2, "2", "plain")]


def test_empty_header_only_missing_columns_and_blank_header(spark, scratch):
    _write(scratch, "data.csv", "A;B;\n1;2;\n")
    _write(scratch, "header_only.csv", "A;C\n")
    _write(scratch, "zero.csv", "")
    df = _scan(spark, scratch)
    assert set(df.columns) == {"SOURCE_FILE", "A", "B", "UNNAMED_2", "C"}
    rows = df.collect()
    assert [(r.A, r.B, r.C, r.UNNAMED_2) for r in rows] == [("1", "2", None, None)]


def test_paths_of_records_are_not_decoded_to_find_their_header(spark, scratch, capsys):
    _write(scratch, "a b%c+d.csv", "A;B\n1;2\n")
    df = _scan(spark, scratch)
    assert [tuple(r) for r in df.collect()] == [("a b%c+d.csv", "1", "2")]
    df.explain()
    reading = capsys.readouterr().out.rsplit("HashJoin", 1)[1]
    assert "FileScan csv" in reading and "decode" not in reading


def test_longer_record_is_rejected(spark, scratch):
    _write(scratch, "long.csv", "A;B\n1;2;3\n")
    with pytest.raises(PySparkException, match="more fields than its header"):
        _scan(spark, scratch).collect()


def test_shorter_record_is_padded(spark, scratch):
    _write(scratch, "short.csv", "A;B;C\n1\n")
    assert [tuple(r) for r in _scan(spark, scratch).select("A", "B", "C").collect()] == [("1", None, None)]


def test_utf8_pipe_files(spark, scratch):
    dialect = DelimitedDialect(separator="|", encoding="UTF-8")
    _write(scratch, "e.csv", "Nome|Remuneração e benefícios\nÂ|4.1\n", encoding="UTF-8")
    rows = _scan(spark, scratch, dialect).collect()
    assert [(r.NOME, r.REMUNERACAO_E_BENEFICIOS) for r in rows] == [("Â", "4.1")]


def test_only_the_start_of_a_file_is_read_for_its_header(spark, scratch):
    path = f"{scratch}/big.csv"
    with open(path, "wb") as fh:
        fh.write("\ufeffAno;Nome\r\n".encode())
        fh.truncate(1 << 40)  # a terabyte of nothing, which takes no space
    assert layouts.read_header_lines(spark, [path], "UTF-8") == {path: "Ano;Nome"}


@pytest.fixture
def small_splits(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, 4096)
    yield
    spark.conf.set(key, before)


def test_large_files_are_read_in_parts(spark, scratch, small_splits):
    # Made-up records; the second file has one quoted line break, the third a record without any value.
    plain = "".join(f'{i};"Banco {i}; ""Ação""";\n' for i in range(900))
    _write(scratch, "a.csv", f"Id;Nome;\n{plain}")
    _write(scratch, "b.csv", f'Nome;Id\n{"".join(f"B;{i}{chr(10)}" for i in range(2000))}"two\nlines";2000\n')
    _write(scratch, "c.csv", "Id\tNome\n" + "1\tC\n" * 2000 + "\t\n")
    files = list_landed_files(spark, f"{qualify(spark, scratch)}/*.csv")
    found = layouts.file_layouts(spark, files, "ISO-8859-1", '"')
    assert {p[-5:]: x.by_line for p, x in found.items()} == {"a.csv": True, "b.csv": False, "c.csv": False}
    paths = [f.path for f in files[:2]]
    whole, parts = (scan_delimited(spark, paths, SEMI, with_line_no=True, layouts=x) for x in (None, found))
    assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0 and whole.count() == 900 + 2001
    assert [r.ID for r in parts.where("SOURCE_FILE LIKE '%a.csv'").orderBy("LINE_NO").collect()] == [str(i) for i in range(900)]
    one = scan_delimited(spark, paths[:1], SEMI, layouts=found)
    assert one.rdd.getNumPartitions() > 4 and one.selectExpr("spark_partition_id() AS p").distinct().count() > 4


def test_layouts_are_found_once(spark, scratch, monkeypatch):
    _write(scratch, "a.csv", "A;B\n1;2\n")
    store = f"{scratch}/layouts"

    def find():
        layouts._KNOWN.clear()  # as in a new process
        return layouts.file_layouts(spark, list_landed_files(spark, f"{qualify(spark, scratch)}/*.csv"), "UTF-8", '"', store)

    first, opened = find(), []
    monkeypatch.setattr(layouts, "first_line", lambda spark, path, encoding: opened.append(path) or "C;D")
    assert find() == first and not opened
    _write(scratch, "b.csv", "C;D\n1;2\n")
    assert len(find()) == 2 and [p[-5:] for p in opened] == ["b.csv"]
    assert len(find()) == 2 and len(opened) == 1


def test_plan_does_not_grow_with_layouts(spark, scratch):
    # Made-up records in 60 files that each have a column of their own, in turn before and after the others.
    for i in range(60):
        own, value = f"Extra {i}", f"x{i}"
        _write(scratch, f"{i:02}.csv", f"{own};A;B\n{value};1;{i}\n" if i % 2 else f"B;A;{own}\n{i};1;{value}\n")
    df = _scan(spark, scratch)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("csv") == 1
    assert sorted((int(r.B), r.A, r[f"EXTRA_{r.B}"], sum(v is not None for v in r)) for r in df.collect()) == [(i, "1", f"x{i}", 4) for i in range(60)]


def test_chosen_columns_and_order(spark, scratch):
    for name, text in (("a", "B;A\n1;2\n3;4\n"), ("b", "a;C\n5;6\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    paths = [f"file:{scratch}/{name}.csv" for name in "ab"]
    rows = scan_delimited(spark, paths, SEMI, with_order=True, columns=["A", "D"])
    assert set(rows.columns) == {"SOURCE_FILE", "LINE_NO", "A", "D"}
    assert [(r.A, r.D) for r in rows.orderBy("SOURCE_FILE", "LINE_NO").collect()] == [("2", None), ("4", None), ("5", None)]
    assert "Window" not in rows._jdf.queryExecution().toString()  # nothing is numbered for it


def test_looking_up_many_files_takes_few_tasks(spark, scratch):
    for i in range(60):
        _write(scratch, f"{i:02}.csv", f"A;B\n{i};1\n")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, sc = spark.conf.get(setting), spark.sparkContext
    sc.setJobGroup("many-files", "")
    df = _scan(spark, scratch)
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("many-files") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * sc.defaultParallelism
    assert spark.conf.get(setting) == before and df.count() == 60

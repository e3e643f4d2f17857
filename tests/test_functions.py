import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluice.functions import headers
from sluice.functions.numbers import parse_count, parse_count_tokens, try_double, try_long
from sluice.functions.text import null_tokens_to_null, pad_key_or_null, strip_whitespace, zero_fill

NBSP = " "


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_zero_fill_edge_vectors(spark):
    values = ["0", "208", "12345678", "123456789", "-12", "", None, "+7", "ÔMEGA"]
    assert _apply(spark, values, zero_fill) == [
        "00000000", "00000208", "12345678", "123456789", "-0000012", "00000000", None, "+0000007", "000ÔMEGA",
    ]


def test_zero_fill_laws(spark):
    raw = ["1", "12345", "987654321", "", "-3", "abc"]
    filled = _apply(spark, raw, zero_fill)
    twice = _apply(spark, filled, zero_fill)
    assert filled == twice
    for r, f in zip(raw, filled):
        assert len(f) == max(8, len(r))
        assert f.endswith(r.lstrip("-+"))


def test_pad_key_or_null(spark):
    values = ["", " ", "\t", None, "208", " 208", "NA", "null", " NA", NBSP, "123456789"]
    assert _apply(spark, values, pad_key_or_null) == [
        None, None, None, None, "00000208", "0000 208", None, None, "00000 NA", None, "123456789",
    ]


def test_strip_whitespace_unicode(spark):
    values = [f"{NBSP} 12\t", "　x ", "a b", None]
    assert _apply(spark, values, strip_whitespace) == ["12", "x", "a b", None]


def test_parse_count_accepts_padding_and_blanks(spark):
    values = [" 12 ", f"{NBSP}12", "", " ", None, "-4"]
    assert _apply(spark, values, lambda c: parse_count(c, "n")) == [12, 12, None, None, None, -4]


@pytest.mark.parametrize("bad", ["1.234", "abc", "12a"])
def test_parse_count_rejects_non_integers(spark, bad):
    with pytest.raises(PySparkException, match="column n holds a non-integer value"):
        _apply(spark, ["1", bad], lambda c: parse_count(c, "n"))


def test_parse_count_tokens_are_exact(spark):
    values = ["NA", "N/A", "None", "#N/A", "nan", " 7"]
    assert _apply(spark, values, lambda c: parse_count_tokens(c, "n")) == [None, None, None, None, None, 7]


def test_null_tokens_exact_match(spark):
    values = ["NA", "N/A", "null", "None", " ", "na", " NA", "-", "", None, "x"]
    assert _apply(spark, values, null_tokens_to_null) == [None, None, None, None, " ", "na", " NA", "-", None, None, "x"]


def test_lenient_numbers(spark):
    assert _apply(spark, ["12", "n/d", "", "4,1", "-3"], try_long) == [12, None, None, None, -3]
    assert _apply(spark, ["4.1", "4,1", "n/d", "1998", "1998.0", ""], try_double) == [4.1, None, None, 1998.0, 1998.0, None]


def test_a_sound_count_is_stripped_three_times_at_most(spark, capsys):
    spark.range(1).select(parse_count(F.col("id").cast("string"), "n")).explain()
    for_sound_values = capsys.readouterr().out.split("raise_error")[0]
    assert 1 <= for_sound_values.count("trim(cast(id#") <= 3


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("Instituição financeira", "INSTITUICAO_FINANCEIRA"),
        ("employer-website", "EMPLOYERWEBSITE"),
        ("clientes \x96 CCS", "CLIENTES_CCS"),
        ("pessoas (%)", "PESSOAS"),
        ("__a__b__", "A_B"),
        ("2021 total", "col_2021_TOTAL"),
        ("Nº", "No"),
        ("Unnamed: 14", "UNNAMED_14"),
        ("Cnpj  IF", "CNPJ_IF"),
        ("ano ", "ANO"),
    ],
)
def test_normalize_name_vectors(raw, expected):
    assert headers.normalize_name(raw) == expected


def test_header_names_blank_fields():
    assert headers.header_names("a;;b;", ";") == ["A", "UNNAMED_1", "B", "UNNAMED_3"]


@pytest.mark.parametrize("names", [["%%"], ["a b", "a_b"], ["Nº", "no"]])
def test_check_names_rejects(names):
    with pytest.raises(ValueError):
        headers.check_names([headers.normalize_name(n) for n in names], "file")


def test_normalize_name_udf_matches_python(spark):
    raw = ["Instituição financeira", "employer-website", "Nº", "2021 total", None]
    got = _apply(spark, raw, headers.normalize_name_col)
    assert got == [None if r is None else headers.normalize_name(r) for r in raw]

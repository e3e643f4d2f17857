"""The corpus pipeline and the functions that read the tables of a folder, over small tables with odd rows, and
over empty ones. All texts are made up for the tests."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import language, language_model, licenses, mixing, packing, personal_data, quality, simhash, vector_search, whitening
from sluice.session import stored

WORDS = "the cat sat on a mat while rain fell over quiet hills and nobody came to see it when evening lamps were lit".split()
GERMAN = "der Hund lag auf dem Sofa und schlief während draußen Regen über die stillen Hügel zog bis niemand mehr kam".split()


def prose(i, words=WORDS):
    rng = np.random.default_rng(i)
    return " ".join(rng.choice(words, 80 + i % 50))


DOCS = [(i, prose(i, GERMAN if i % 4 == 0 else WORDS), "de" if i % 4 == 0 else "en", ["a", "b", None][i % 3], 1) for i in range(60)]
DOCS += [(100, None, "en", "a", None), (101, "", None, None, 0), (102, prose(5), "en", "é", 1), (102, prose(5), "en", "é", 1), (104, prose(900) + " ann@mail.test", None, "a", 1)]
DOCS += [(105, " ".join(prose(i) for i in range(200, 320)), "en", "b", 5), (None, prose(77), "en", "b", 1), (7, prose(78), "en", "b", 1)]
VECTORS = [(i, [float(x) for x in np.random.default_rng(i).integers(-4, 5, 6) / 8]) for i in range(120)] + [(3, None), (500, [None] * 6), (501, [float("nan")] * 6)]

FUNCTIONS = {
    simhash.document_groups: "doc_id bigint, fingerprint string, component_id bigint",
    quality.document_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    vector_search.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    personal_data.document_personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    language_model.document_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    packing.document_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    mixing.document_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    language.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    whitening.whitened_embeddings: "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    licenses.document_licenses: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder with the tables, and one where they are empty. Column names clash with those that stages use."""
    made = {}
    clashing = {name: F.lit("own") for name in ("spans", "target", "words_before", "size", "row", "place", "fingerprint", "piece")}
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long").withColumns(clashing)
    vectors = spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    for name, share in (("full", 1.0), ("empty", 0.0)):
        made[name] = str(tmp_path_factory.mktemp(name))
        docs.where(F.lit(share > 0)).repartition(3).write.parquet(f"{made[name]}/documents.parquet")
        vectors.where(F.lit(share > 0)).write.parquet(f"{made[name]}/embeddings.parquet")
    return made


@pytest.mark.parametrize("function", FUNCTIONS, ids=lambda f: f.__name__)
def test_columns_and_rows(spark, folders, function):
    want = FUNCTIONS[function].split(", ")
    found = function(spark, folders["full"])
    assert [f"{n} {t}" for n, t in found.dtypes][: len(want)] == want
    rows = found.collect()
    if "doc_id bigint" in want and "piece int" not in want:
        assert sorted(r.doc_id or -1 for r in rows) == sorted(d[0] or -1 for d in DOCS)
    remainder = {language_model.document_scores: 7, language.document_languages: 4}.get(function)
    if remainder:
        assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % remainder == 2) for r in rows)
    empty = function(spark, folders["empty"])
    assert [f"{n} {t}" for n, t in empty.dtypes][: len(want)] == want and empty.count() == 0


def test_each_stage_keeps_its_promise(spark, folders):
    docs = spark.read.parquet(f"{folders['full']}/documents.parquet")
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns
    ids = {}
    for name in list(stages)[:-1]:
        before, docs = docs, stored(stages[name](spark, docs, folders["full"]), "stage")
        assert docs.columns == columns
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert {(r.spans, r.target, r.words_before) for r in docs.select("spans", "target", "words_before").distinct().collect()} == {("own",) * 3}
        assert set(ids[name]) <= {r.doc_id for r in before.select("doc_id").collect()}
    good = {d[0] for d in DOCS} - {100, 101, 105}  # without text, and one that repeats itself
    assert set(ids["quality rules"]) == good and len(ids["quality rules"]) == len(DOCS) - 3
    assert sorted(i or -1 for i in ids["near-duplicates"]) == sorted(i or -1 for i in [*good - {102}, 7])
    assert docs.where("contains(text, '@')").count() == 0


def test_whole_pipeline(spark, folders):
    packed = corpus_pipeline.run(spark, folders["full"]).toPandas()
    assert {100, 101, 102}.isdisjoint(packed.doc_id.dropna())
    fill = packed.groupby("sequence_id").length.sum()
    assert (fill <= 4096).all() and len(fill) <= -(-fill.sum() // 4096) + 1
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0


def test_unlabelled_languages_are_kept(spark):
    """English words that make up half of English text say nothing about Polish."""
    polish = "ludzie mówią że w tym mieście nie ma już żadnych drzew ale ja znam jedno które rośnie za starym młynem i wszyscy je lubią".split()
    docs = [(i, " ".join(w for word in prose(i).split() for w in (word, f"thing{i}{len(word)}")), "en") for i in range(50)]
    docs += [(1000 + i, prose(i, polish), None) for i in range(30)]
    table = spark.createDataFrame([(i, re.sub(r"[0-9]+", "", t), lang) for i, t, lang in docs], "doc_id long, text string, lang string")
    rules = quality.Rules(max_repeated_percent=100)
    kept = quality.keep_good(table, quality.learn_references(table), rules)
    assert {r.doc_id for r in kept.collect()} >= {1000 + i for i in range(30)}


def test_mix_equals_plain_targets(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, None: 40, "é": 7}

    def plain(names, weights, total):
        open_, target, left = dict(zip(names, weights, strict=False)), {}, 1.5 * total
        while True:
            full = [n for n in open_ if left * open_[n] / sum(open_.values()) > 2 * sizes[n]]
            if not full:
                return target | {n: left * w / sum(open_.values()) for n, w in open_.items()}
            for n in full:
                target[n] = 2 * sizes[n]
            left = 1.5 * total - sum(target.values())
            open_ = {n: w for n, w in open_.items() if n not in target}

    want = plain(["a", "b", "c", "é", None], [5, 2, 1, 5, 2], sum(sizes.values()))
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(want)


def test_base_kinds_equal_plain_patterns(spark):
    rng = np.random.default_rng(4)
    alphabet = [*"0123456789" * 4, *". -+()@ab%_é", " 4111 1111 1111 1111 ", "10.2.3.4", " +49 30 1234567 ", "x.y@b-c.de"]
    texts = ["".join(rng.choice(alphabet, 60)) for _ in range(400)]

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(hit):
        return re.sub("[^0-9]", "", hit)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: max(map(int, hit.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(digits(hit)) <= 15),
    }
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in found:
        want = [(kind, m.start(), m.end()) for kind, (pattern, valid) in plain.items() for m in re.finditer(pattern, r.text) if valid(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.base_spans] == want, r.text

"""Operators on texts against plain computations, over small rows with odd ones among them. All texts,
numbers and addresses here are made up for the tests."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.llm import language, language_model, mixing, packing, personal_data, quality, simhash
from sluice.llm.tokens import WordEncoder

WORDS = "the cat sat on a mat while rain fell over quiet hills and nobody came to see it".split()
TEXTS = [None, "", "  \n\t", "one", "two words", "The CAT sat", "a\u00a0b c", "é\u0085ß ÀB", "x " * 300, "long " * 20000]
TEXTS += [" ".join(WORDS[(i * j) % len(WORDS)] for j in range(1, 60)) for i in range(1, 12)] * 2


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b", "é"][i % 4], "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicate_groups(docs):
    def plain(text):
        w = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), seed=42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    kept = simhash.keep_one_of_each_group(docs)
    assert {r.doc_id for r in kept.collect()} == set(group) and kept.columns == docs.columns


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_all_close_fingerprints(spark, distance):
    from sluice.operators.components import connected_components

    rng = np.random.default_rng(3)
    values = {0, -1}
    for start in rng.integers(-(2**63), 2**63 - 1, 8).tolist():
        for _ in range(12):  # a chain of near copies
            values.add(start)
            start ^= simhash._signed(1 << int(rng.integers(64)))
    found = connected_components(simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance))
    group = {v: v for v in values} | {r.node: r.component for r in found.collect()}
    for a in values:
        assert all(group[a] == group[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    masks = simhash.covering_masks(distance)
    assert all(any(not any(m >> i & 1 for i in bits) for m in masks) for bits in combinations(range(64), distance))


def test_quality_measures(docs):
    def plain(text):
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        again = sum(any(windows[tuple(w[j : j + 3])] > 1 for j in range(max(0, i - 2), min(i, len(w) - 3) + 1)) for i in range(len(w)))
        return len(w), sum(map(len, w)), len(lines) - len(set(lines)), again

    refs = quality.learn_references(docs)
    assert refs.languages == ["en"]
    for r in quality.quality_report(docs.where("doc_id <> 9"), refs).collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == plain(TEXTS[r.doc_id]), r
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.learn_references(docs.limit(0)).languages == []
    good, noise = " ".join(WORDS * 9), "$$$ &&& ### %%% " * 40
    assert quality.jensen_shannon(np.array([1.0, 0]), np.array([[1.0, 0], [0, 1.0]])).tolist() == [0, 1]
    rules = quality.Rules(max_repeated_percent=100)
    assert quality.judge(good.encode(), refs, rules)[6] and not quality.judge(noise.encode(), refs, rules)[6]


def test_texts_of_rare_languages_are_kept(spark):
    russian = "и в не на что он как это по но из за то же все она так его только мне было вот от меня еще нет о ему теперь когда".split()
    greek = "και το να η δεν που με για από είναι θα στο τα ο μου".split()

    def text(words, i):
        return " ".join(words[(i * j + j * j // 7) % len(words)] for j in range(1, 121))

    rows = [(0, text(russian, 7), "ru"), (1, text(greek, 4), None), (2, "$$$ &&& ### %%% " * 40, None)]
    rows += [(i, text(WORDS, i) * 20, "en") for i in range(3, 103)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    refs = quality.learn_references(docs)
    assert refs.languages == ["en", "ru"]
    rules = quality.Rules(max_repeated_percent=100)
    kept = {r.doc_id for r in quality.keep_good(docs.where("doc_id < 4"), refs, rules).collect()}
    assert kept == {0, 1, 3}


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO9386011117947"]
    texts = [f"Pay {n}{after}" for n in numbers for after in (" Please", " BIC COBADEFF", " 2024", "", ".")]
    found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    clean = found.select("text", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert {r.text: r.clean for r in clean} == {f"Pay {n}{after}": f"Pay [IBAN]{after}" for n in numbers for after in (" Please", " BIC COBADEFF", " 2024", "", ".")}


def test_personal_data(spark):
    texts = [None, "", "mail é😀 x@y.zz, a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111 or 4111-1111-1111-1112",
             "+1 (017) 555-7713 and GB82 WEST 1234 5698 7654 32; GB83 WEST 1234 5698 7654 32", "1" * 50000, "a@b" + ".c" * 30000]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans] for r in found.collect()}
    kinds = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"\+[0-9][\x20().0-9-]+[0-9]")
    emails = [f"email:{m.start()}:{m.end()}" for m in re.finditer(kinds[0], texts[2])]
    assert got[2][: len(emails)] == emails and len(emails) == 3
    assert [x.split(":")[0] for x in got[2][3:]] == ["ip", "ip", "card"]
    assert [x.split(":")[0] for x in got[3]] == ["phone", "iban"]
    assert got[0] == got[1] == got[4] == [] and got[5] == [f"email:0:{len(texts[5])}"]
    clean = found.where("doc_id = 3").select(personal_data.redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "[PHONE] and [IBAN]; GB83 WEST 1234 5698 7654 32"


@pytest.mark.parametrize(("order", "size"), [(1, 1 << 24), (2, 1 << 10), (3, 1 << 10), (3, 1 << 24), (4, 1 << 12)])
def test_text_scores(docs, order, size):
    """``size`` makes one block of texts or many."""
    training = {i for i in range(len(TEXTS)) if i % 5}
    tokens = [[*words(lower(t)), None] for t in TEXTS]
    seen = Counter(tuple(tokens[i][j : j + n]) for i in training for n in range(1, order + 1) for j in range(len(tokens[i]) - n + 1))
    total = sum(len(tokens[i]) for i in training)
    distinct, m = sum(len(g) == 1 for g in seen), 50.0

    def share(gram):
        if len(gram) == 1:
            return (seen[gram] + 1) / (total + distinct + 1)
        return (seen[gram] + m * share(gram[1:])) / (seen[gram[:-1]] + m)

    scored = language_model.score_texts(docs.withColumn("training", F.col("doc_id") % 5 != 0), order, m, size).collect()
    assert len(scored) == len(TEXTS)
    for r in scored:
        own = tokens[r.doc_id]
        grams = [tuple(own[max(0, i - order + 1) : i + 1]) for i in range(len(own))]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w,] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(share((w,))) for w in own))
        assert r.score == pytest.approx(sum(math.log10(share(g)) for g in grams))


def test_packing_keeps_every_token(docs):
    tokenizer = packing.read_tokenizer()
    encoder = WordEncoder(tokenizer)
    for text in ["It\'s 12ab ÉCOLE œuvre naïve.", "a<|endoftext|>b", "İ ß 漢字 e\u0301", *filter(None, TEXTS[:8])]:
        assert encoder.encode(text.encode()) == encoder.encode_fully(text)
    packed = packing.pack(packing.token_pieces(docs, tokenizer, capacity=256), capacity=256).toPandas()
    for i, own in packed.sort_values("piece").groupby("doc_id"):
        assert b"".join(own.ids) == encoder.encode((TEXTS[i] or "").encode()) + b"\1\0\0\0"
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 1


def test_mix_reaches_targets(docs):
    sized = docs.withColumn("n", mixing.word_count(F.col("text")))
    mixed = mixing.mix(sized, "n").toPandas()
    assert len(mixed) == len(TEXTS) and (mixed.finish_times.map(len) <= 2).all() and set(mixed["size"]) == {"clash"}
    assert (mixed.n == [len(words(TEXTS[i])) for i in mixed.doc_id]).all()
    per_source = mixed.groupby("source", dropna=False).first()
    assert per_source.target.sum() == pytest.approx(1.5 * mixed.n.sum())
    assert (per_source.target <= 2 * per_source.source_size).all()
    assert (mixed.n * mixed.finish_times.map(len)).sum() <= 1.5 * mixed.n.sum()
    assert mixing.mixed_copies(docs).count() == mixed.finish_times.map(len).sum()
    assert mixing.mix(sized.limit(0), "n").count() == 0


def test_languages(spark):
    rows = [(i, " ".join(w[(i * j) % 5] for j in range(1, 30)), lang) for i in range(1, 40)
            for lang, w in (("en", ["the", "with", "that", "wheat", "which"]), ("de", ["der", "und", "nicht", "schön", "auch"]))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, None), (2, "12 !!\0"), (3, "that which"), (4, "NICHT schön"), (5, "")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, model).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "und", 2: "und", 3: "en", 4: "de", 5: "und"}
    assert all(0 <= s <= 1 for _, s in found.values())
    nothing = language.train(odd.limit(0).withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    rows = [(i, "the wheat that grows with which", "en") for i in range(2999)] + [(3000, "kissa ja koira juoksevat yhdessä metsässä", "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    assert model.languages == ["en", "fi"]
    found = language.identify(docs.where("doc_id >= 2998"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {2998: "en", 3000: "fi"}

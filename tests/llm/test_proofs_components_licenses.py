"""Merkle manifests, whitening and license scans against plain computations. All texts are made up for the
tests."""

import re
from hashlib import sha256
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import licenses, merkle, whitening

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_digest(row):
    texts = [None if v is None else str(v) for v in row]
    return h(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes):
    """The root of a list of digests, and each one's neighbours on the way."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k in range(len(run)):
                for leaf in groups[i + k]:
                    paths[leaf] += run[:k] + run[k + 1 :]
            above.append(h(*run))
            merged.append(sum(groups[i : i + 2], []))
        nodes, groups = above, merged
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 8])
def test_proofs_lead_to_the_root(spark, levels):
    rows = [(i, f"s{i % 3}", "en", i, "word " * (i % 5)) for i in range(0, 70, 2)] + [(i, None, "de", None, None) for i in (5, 3, 9)]
    rows += [(1, "é", None, 2, ""), (11, "-", "fr", 0, "1:"), (11, "-", "fr", 0, "1:"), (13, "x", "é", 1, "long " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    docs = docs.withColumns({"leaf": merkle.record_digest(*map(F.col, FIELDS)), "root": F.lit("clash")})
    found = merkle.prove(docs, "lang", "doc_id", "leaf", levels)
    assert found.columns == [*FIELDS, "leaf", "subroot", "root", "proof"]
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)

    by_lang = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_lang.setdefault(row[2], []).append(plain_digest(row))
    names = [None, *sorted(filter(None, by_lang), key=str.encode)]
    trees = {name: climb(by_lang[name]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    want = sorted((leaf, trees[name][0], root, [*path, *up]) for name, up in zip(names, upper, strict=True)
                  for leaf, path in zip(by_lang[name], trees[name][1], strict=True))
    assert sorted((r.leaf, r.subroot, r.root, [s.digest for s in r.proof if s.digest]) for r in found) == want
    assert all(r.folded == root for r in found)
    assert merkle.prove(docs.limit(0), "lang", "doc_id", "leaf").count() == 0
    assert merkle.prove(docs.where("doc_id = 1"), "lang", "doc_id", "leaf").first().root == by_lang[None][0]


def test_audit_finds_changed_documents(spark):
    docs = spark.createDataFrame([(i, "a", "en", i if i % 4 else None, f"text {i}") for i in range(40)], "doc_id long, source string, lang string, n_chars long, text string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = merkle.audit(docs.withColumn("claimed", F.struct("doc_id", "source", "lang", changed.alias("n_chars"), "text"))).collect()
    assert {r.doc_id for r in found if not r.verified} == {5, 10, 15, 25, 30, 35}
    assert len(found) == 40 and all(r.verified == (r.folded_root == r.root) for r in found)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 2, 3], [9, 2, 2, 2, 2, 1e-3], [7, 7, 7, 1], [1, 1, 1], [1e6, 1, 1e-6], [3, 0, 0], [4]])
def test_principal_components(values):
    n = len(values)
    turn = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.principal_components((matrix + matrix.T) / 2, 3)
    want = [v for v in sorted(values, reverse=True)[:3] if v > 0]
    assert found == pytest.approx(want, rel=1e-9, abs=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * n * max(values))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.standard_normal(8) * range(1, 9)).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[3][1]) for i in range(100)] + [rows[0], (None, [0.5] * 8), (7000, [1.0])]
    odd = [(2000, None), (2001, [1.0, None] * 4), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("component", F.lit("clash"))
    found = whitening.whiten(vectors.repartition(4)).toPandas()
    x = np.floor(256 * np.array([v + [0.0] * (8 - len(v)) for _, v in rows])).astype(int)
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    covariance = (distinct - mean).T @ (distinct - mean) / n
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(rows) and (found.n == n).all() and found.identity_error.max() < 1e-12
    by_vector = found.pivot_table(index="vec_id", columns="component", values="whitened")
    for i, row in zip([r[0] for r in rows], x, strict=True):
        if i is not None:
            want = (row - mean) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
            assert np.abs(by_vector.loc[i]).to_numpy() == pytest.approx(np.abs(want), abs=1e-9)
            assert set(found[found.vec_id == i].deviation) == {int(((n * row - distinct.sum(axis=0)) ** 2).sum())}
    assert found.groupby("component").explained.first().to_numpy() == pytest.approx(values[::-1][:4] / values.sum())
    assert whitening.whiten(vectors.where("vec_id >= 2000 AND vec_id < 3000")).count() == 0
    assert whitening.whiten(vectors.where("vec_id >= 1000 AND vec_id < 2000")).count() == 0


TEXTS = [None, "", " \n", "CC-BY cc\nby; cc by", "The GNU General-Public License, all rights reserved. General public license", "cc byé by",
         "// Licensed under the Apache License,\n// Version 2.0 " + "filler " * 70 + "released under the mit licence", "Released under the MIT License.",
         "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation",
         "license the under 2 version apache " * 3, "word " * 20000 + "licensed under the apache license version 2 0", "ÀCC BY"]


def test_licenses_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")], "doc_id long, text string, labels string")
    notices = [(label, re.findall("[0-9a-z]+", text.lower())) for label, text in licenses.NOTICES]
    length = max(len(own) for _, own in notices)
    found = licenses.scan_licenses(docs.repartition(3)).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id] or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        base, shares = {label for _, label in places}, {}
        for start in range(0, len(words), length):
            block = set(words[start : start + 2 * length])
            for label, own in notices:
                common = len(block & set(own))
                if common >= ceil(0.9 * len(set(own)) - 1e-9):
                    shares[label] = max(shares.get(label, 0), common / len(set(own)))
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(base)) and r.labels == ",".join(sorted(base | set(shares)))
        assert r.score == pytest.approx(1 if base else max(shares.values(), default=0))
    labels = {r.doc_id: r.labels for r in found}
    assert labels[6] == labels[10] == "apache-2.0" and labels[7] == labels[8] == "mit" and labels[9] == ""
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
    assert licenses.scan_licenses(docs, notices=()).count() == len(found)

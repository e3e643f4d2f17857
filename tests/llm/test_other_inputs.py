"""Vector search, token files and quotations against plain computations."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import quotations, token_files, vector_search


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(300)]  # many ties
    odd = [(1000, None), (1050, [1.0, None] * 3), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (None, [1.0] * 6), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    for blocks in ({}, {"rows_per_block": 70, "queries_per_block": 2}):
        found = {}
        for r in vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, **blocks).orderBy("rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        for q in range(0, 300, 50):
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            assert found.pop(q) == [(i, -s) for s, i in best]
        assert not found


def test_queries_pass_an_index_in_batches(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 1 + i % 7)]) for i in range(200)]  # vectors of many lengths
    whole = {i: np.pad(np.array(v, int), (0, 7 - len(v))) for i, v in rows}
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, 7)
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = vector_search.top_k(vectors, F.col("vec_id") % 3 == 0, k=4, scale=1, rows_per_block=64, queries_per_block=30).collect()
    finally:
        spark.conf.set(setting, before)
    want = {(q, rank, i, -s) for q in range(0, 200, 3)
            for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4], 1)}
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_documents_across_blocks(spark, tmp_path):
    files = {"a.bin": [[1, 2], [], [3] * 25, [4]], "b.bin": [[5] * 9], "c.bin": []}
    for name, docs in files.items():
        np.array([t for d in docs for t in [*d, 0]], "<u2").tofile(tmp_path / name)
    with (tmp_path / "b.bin").open("ab") as file:
        np.array([7, 7], "<u2").tofile(file)
    for block in (1, 4, 1000):
        found = token_files.document_tokens(spark, f"{tmp_path}/*.bin", 0, block_tokens=block).collect()
        rows = sorted((r.file[-5:], r.document, r.start, r.n_tokens, r.ended) for r in found)
        assert rows == [("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 25, True), ("a.bin", 3, 30, 1, True),
                        ("b.bin", 0, 0, 9, True), ("b.bin", 1, 10, 2, False)]


def test_conversations_from_quotes(spark):
    # Invented mail; message 5 answers 2, which quotes 1.
    texts = {1: "Hello\nthere", 2: "Hi!\n> hello\n> there", 3: "Hi!", 4: "Well\n> nothing known", 5: "Good\n> Hi!\n> > Hello there",
             6: None, 7: "", 8: ">> odd"}
    rows = quotations.conversations(spark.createDataFrame(list(texts.items()), "message_id long, text string")).collect()
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in rows}
    assert found == {1: (1, 0, None, "Hello\nthere"), 2: (1, 1, 1, "Hi!"), 5: (1, 2, 2, "Good"), 3: (3, 0, None, "Hi!"),
                     4: (4, 0, None, "Well"), 6: (6, 0, None, ""), 7: (7, 0, None, ""), 8: (8, 0, None, "")}
    assert [r.message_id for r in rows] == [1, 2, 5, 3, 4, 6, 7, 8]


def test_replies_answer_the_latest_message_with_the_quoted_text(spark):
    # Invented mail: every conversation opens alike; some answers are alike too.
    rows = [(10 * i + 1, "Hi") for i in range(400)] + [(10 * i + 5, f"Hello {i % 3}\n> Hi") for i in range(400)]
    rows += [(10 * i + 7, f"Bye\n> Hello {i % 3}\n> > Hi") for i in range(400)] + [(0, "Too early\n> Hi"), (5000, "Hi\n> Hi")]
    messages = spark.createDataFrame(rows, "message_id long, text string").repartition(4)
    want = {10 * i + j: p and 10 * i + p for i in range(400) for j, p in ((1, None), (5, 1), (7, 5))} | {0: None, 5000: 3991}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (1, 13):  # the common text in one range, and in several
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = quotations.conversations(messages).collect()
            assert {r.message_id: r.parent_id for r in found} == want
            assert all(r.conversation_id == r.message_id // 10 * 10 + 1 for r in found if r.message_id not in (0, 5000))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_replies_that_quote_only_parts(spark):
    # Invented mail: a reply to one paragraph, one without the signature, and one between the quotes.
    first = "Hi all,\n\nthe boat leaves at nine.\nBe there.\n\nBring some food.\n-- \nAnn"
    texts = {1: first, 2: "Hi all,\n\nsomething else", 3: "Which boat?\n> the boat leaves at nine.\n> Be there.",
             4: "Fine\n> Hi all,\n>\n> the boat leaves at nine.\n> Be there.\n>\n> Bring some food.",
             5: "> the boat leaves at nine.\n> Be there.\nI will.\n> Bring some food.\nBread?", 6: "Yes\n> Bread?", 7: "No\n> the boat"}
    found = quotations.conversations(spark.createDataFrame(list(texts.items()), "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 5, 7: None}

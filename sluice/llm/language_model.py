"""Score texts with an n-gram language model learned from the corpus.

The model is a weighted backoff automaton over words. Its states are the histories seen in training: the
last word, the last two, and so on up to ``order - 1`` words, and a root without history. State h has an
arc for every word w that followed it, with weight

    log10 (count(h w) + m * p(w after h')) / (count(h) + m)

where h' is h without its first word and m a pseudo-count (Dirichlet smoothing), and a failure arc to
state h' with weight log10 m / (count(h) + m). The root has an arc of weight log10 p(w) for every word, its
add-one share. A text is read once from left to right, from the root: each word takes its arc from the
present state, or failure arcs to ever shorter histories until one has it, and leads to the longest known
history that ends in it.

The automaton of a large corpus fits no single machine. The texts are dealt into blocks, each block asks
for just the n-grams that occur in it, and gets the part of the automaton that reading it can touch.
N-grams stand as hashes; they are counted within each block first, so that a frequent one costs one number
a block, and the hashes spread evenly over the tasks that add the counts up. Longer n-grams are asked for
after shorter ones, and only if both of their shorter parts occur in other blocks too: otherwise the block
holds all of their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

_END = np.uint64(0x9AE16A3B2F90404F)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ANSWER = "block long, part long, size int, totals binary"


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of a text's lower-case words and of its end."""
    words = text.lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[-1] = _END
    return hashes


class Reader:
    """Reads the texts of a block, and learns for rising n how often training saw the n-gram that ends at
    each token.

    ``lengthen`` goes on to the next n; then ``hashes`` holds the block's distinct n-grams, ``local`` their
    training counts in the block, and ``asked`` which of them other blocks may hold too. ``learn`` takes the
    answers for those and sets ``counts``, one for each token."""

    def __init__(self, table: pa.Table, bits: int):
        texts = table.column("text").cast(pa.binary()).to_pylist()
        each = [token_hashes(t or b"") for t in texts]
        self.lengths = np.array([len(t) for t in each])
        self.first = np.cumsum(self.lengths) - self.lengths
        self.tokens = np.concatenate(each)
        self.place = np.arange(len(self.tokens)) - np.repeat(self.first, self.lengths)
        self.training = np.repeat(table.column("training").to_numpy(), self.lengths)
        self.shared = np.ones(len(self.tokens), bool)
        self.bits, self.size = np.uint64(bits), 0

    def lengthen(self) -> None:
        self.size += 1
        if self.size == 1:
            self.grams = self.tokens
        else:
            before = np.roll(self.grams, 1)
            mixed = ((before * _MIX) ^ (before >> np.uint64(29))) + self.tokens
            self.grams = (mixed * _MIX) ^ (mixed * _MIX >> np.uint64(32))
            self.shared = self.shared & np.roll(self.shared, 1)
        self.whole = self.place >= self.size - 1
        self.hashes, self.at = np.unique(self.grams[self.whole] >> (np.uint64(64) - self.bits), return_inverse=True)
        self.local = np.bincount(self.at[self.training[self.whole]], minlength=len(self.hashes))
        self.asked = np.zeros(len(self.hashes), bool)
        self.asked[self.at[self.shared[self.whole]]] = True

    def learn(self, answers: np.ndarray) -> None:
        """``answers``: twice the training count of each asked n-gram, plus 1 if several blocks asked for it."""
        totals, shared = self.local.copy(), np.zeros(len(self.hashes), bool)
        totals[self.asked], shared[self.asked] = answers >> 1, answers & 1
        self.counts, self.shared = np.zeros(len(self.tokens), np.int64), np.zeros(len(self.tokens), bool)
        self.counts[self.whole], self.shared[self.whole] = totals[self.at], shared[self.at]


def _parts(hashes: np.ndarray, bits: int, n_parts: int) -> Iterator[tuple[int, slice]]:
    """The sorted hashes by equal ranges of their values."""
    part = ((hashes >> np.uint64(bits - 32)) * np.uint64(n_parts) >> np.uint64(32)).astype(np.int64)
    at = np.flatnonzero(np.diff(part, prepend=-1))
    for i, j in zip(at, np.append(at, len(part))[1:], strict=True):
        yield int(part[i]), slice(i, j)


def _answers(table: pa.Table, size: int) -> np.ndarray:
    """The answers for n-grams of ``size``, in the order of their hashes."""
    own = table.filter(pa.compute.equal(table["size"], size)).sort_by("part")
    return np.concatenate([np.array([], np.uint64), *map(_from_bytes, own["totals"].to_pylist())]).astype(np.int64)


def _to_bytes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes that compress well: first all lowest bytes, then all second lowest, and so on."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def corpus_size(docs: DataFrame) -> tuple[int, int, int]:
    """(tokens, distinct tokens) of the training texts, and bytes of all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes = n_tokens = 0
        words: set[bytes] = set()

        def out() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
            words.clear()
            return pa.RecordBatch.from_arrays([pa.array(hashes), pa.nulls(len(hashes), pa.int64()), pa.nulls(len(hashes), pa.int64())], ["word", "n_tokens", "n_bytes"])

        for batch in batches:
            for text, training in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("training").to_pylist(), strict=True):
                n_bytes += len(text or b"")
                if training:
                    own = (text or b"").lower().split()
                    n_tokens += len(own) + 1
                    words.update(own)
                    if len(words) > 500_000:
                        yield out()
        yield out()
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.array([n_tokens]), pa.array([n_bytes])], ["word", "n_tokens", "n_bytes"])

    counted = docs.select("text", "training").mapInArrow(run, "word long, n_tokens long, n_bytes long")
    words = counted.groupBy("word").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_bytes").alias("n_bytes"))
    n_tokens, distinct, n_bytes = words.agg(F.sum("n_tokens"), F.count("word"), F.sum("n_bytes")).first()
    return n_tokens or 0, distinct + (1 if n_tokens else 0), n_bytes or 0


def score_texts(docs: DataFrame, order: int = 3, pseudo_count: float = 50.0, block_bytes: int = 3 << 22) -> DataFrame:
    """Log10 probability of every text of ``docs`` (columns ``doc_id``, ``text`` and the boolean
    ``training``, which says what the model learns from).

    ``order`` is the length of the longest n-grams. Returns ``doc_id``, ``n_tokens`` (words and the end),
    ``n_known`` (those that training saw), ``train_tokens`` (all tokens of the training texts), ``base_score``
    (add-one single words) and ``score`` (the automaton). Null and empty texts hold only the end. Repeated
    rows count as often as they occur, and score alike. Without any training text, all words are equally
    unknown. An empty table gives no rows. ``block_bytes`` is about how much text one task reads at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("training", F.lit(False)).alias("training"))
    n_tokens, distinct, n_bytes = corpus_size(docs)
    blocks = n_bytes // block_bytes + 1
    everything = float(n_tokens + distinct + 1)
    # Hashes have 24 bits more than it takes to number every byte, so one n-gram in 16 million meets another.
    bits = min(64, 24 + n_bytes.bit_length()) if n_bytes > 256 else 32
    texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text"), F.substring("text", 1, 40)), F.lit(blocks)))

    def ask(size: int, texts: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        """The n-grams that the block needs and its own counts of them, one row for each range of hashes."""
        rows = []
        if len(texts):
            reader, number = Reader(texts, bits), texts["block"][0].as_py()
            for known in range(1, size):
                reader.lengthen()
                reader.learn(_answers(answers, known))
            reader.lengthen()
            hashes, counts = reader.hashes[reader.asked], reader.local[reader.asked]
            for part, at in _parts(hashes, bits, blocks):
                rows.append((part, number, size, _to_bytes(np.diff(hashes[at], prepend=np.uint64(0))), _to_bytes(counts[at])))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "asker", "size", "hashes", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        """Answers for a range of hashes, in the order in which each block asked."""
        hashes = [np.cumsum(_from_bytes(h), dtype=np.uint64) for h in table.column("hashes").to_pylist()]
        counts = np.concatenate([_from_bytes(c) for c in table.column("counts").to_pylist()])
        _, at, askers = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        totals = (2 * np.bincount(at, counts).astype(np.int64) + (askers > 1))[at]
        ends = np.cumsum([len(h) for h in hashes])
        answers = [_to_bytes(totals[end - len(h) : end]) for h, end in zip(hashes, ends, strict=True)]
        table = table.select(["asker", "part", "size"]).rename_columns(["block", "part", "size"])
        return table.append_column("totals", pa.array(answers, pa.binary()))

    def read(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Read the block's texts with its part of the automaton."""
        reader = Reader(texts, bits)
        for size in range(1, order + 1):
            history = np.roll(reader.counts, 1) if size > 1 else None
            reader.lengthen()
            reader.learn(_answers(answers, size))
            if size == 1:
                known, share = reader.counts > 0, (reader.counts + 1) / everything
                base = np.log10(share)
            else:
                # Where training never saw the history, this leaves the share of the shorter one.
                longer = (reader.counts + pseudo_count * share) / (history + pseudo_count)
                share = np.where(reader.whole, longer, share)
        sums = [np.add.reduceat(x, reader.first) for x in (known.astype(np.int64), base, np.log10(share))]
        columns = [texts.column("doc_id"), pa.array(reader.lengths), pa.array(sums[0]), pa.array(np.full(len(texts), n_tokens)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    question = "part long, asker long, size int, hashes binary, counts binary"
    dealt, answers = texts.groupBy("block"), None
    for size in range(1, order + 1):
        if answers is None:
            asked = dealt.applyInArrow(lambda t: ask(1, t), question)
        else:
            asked = dealt.cogroup(answers.groupBy("block")).applyInArrow(partial(ask, size), question)
        answered = asked.groupBy("part").applyInArrow(add_up, _ANSWER)
        answers = answered if answers is None else answers.union(answered)
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(read, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``. Those whose CRC-32 of ``doc_id`` leaves remainder 2 when divided by 7
    are held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents").withColumn("training", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case code points with every run of other characters folded into one gap, so
that only letters count. Each n-gram inside a word, its borders included, is hashed into a fixed
number of buckets. The model is a matrix of log-probabilities, one row per bucket and one column per
language, small enough to send to every task, where numpy scores a batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

UNDETERMINED = "und"
_BYTES_AT_ONCE = 1 << 20
_LANGUAGES_AT_ONCE = 256
_LAST_LETTER = 0x323B0


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """The lower-case letter of each code point, 0 where it is no letter."""

    def letter(char: str) -> int:
        low = char.lower() if char.isalpha() else "\0"
        return ord(low if len(low) == 1 else char)

    return np.array([letter(chr(i)) for i in range(_LAST_LETTER + 1)], np.uint32)


def letters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' letters with one 0 around and between words, and for each the number of its text."""
    joined = b"\n" + b"\n\0".join(t.replace(b"\0", b" ") for t in texts) + b"\n"
    chars = np.frombuffer(joined.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    low = _letter_table()[np.minimum(chars, _LAST_LETTER)]
    starts = chars == 0
    starts[0] = True
    keep = (low != 0) | starts
    keep[1:] |= low[:-1] != 0
    return low[keep], np.cumsum(starts)[keep] - 1


def ngram_buckets(texts: list[bytes], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every character n-gram (of 2 or more) and the number of its text. A text
    without letters has none."""
    low, text = letters(texts)
    found, owner = [np.array([], np.uint32)], [np.array([], np.int64)]
    for size in sizes:
        n = max(0, len(low) - size + 1)
        code = np.full(n, size, np.uint32)
        inside = text[:n] == text[len(low) - n :] if n else np.array([], bool)
        for i in range(size):
            part = low[i : i + n]
            code = (code ^ part) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
            if 0 < i < size - 1:
                inside = inside & (part != 0)
        if size == 2:
            inside = inside & ((low[:n] | low[1 : n + 1]) != 0)
        found.append(code[inside] % np.uint32(buckets))
        owner.append(text[:n][inside])
    return np.concatenate(found), np.concatenate(owner)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` is the log-probability of a bucket in a language and ``prior``
    that of the language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray
    sizes: tuple[int, ...]

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Most probable language of each text and its probability; a text without letters, or any
        text if nothing was learned, is undetermined with probability 0."""
        bucket, owner = ngram_buckets(texts, self.sizes, len(self.weights))
        known = np.bincount(owner, minlength=len(texts)) > 0
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        total = np.tile(self.prior, (len(texts), 1))
        for i in range(len(self.languages)):
            total[:, i] += np.bincount(owner, self.weights[:, i][bucket], minlength=len(texts))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [(self.languages[b], float(s)) if k else (UNDETERMINED, 0.0) for b, s, k in zip(best, score, known, strict=True)]


def _parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts in parts of bounded size; a longer text is a part of its own."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        if part and size + len(text) > _BYTES_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def train(
    labelled: DataFrame,
    sizes: tuple[int, ...] = (2, 3),
    buckets: int = 1 << 15,
    texts_per_language: int = 20_000,
) -> LanguageModel:
    """Fit the model on texts with a language (columns ``doc_id``, ``text`` and ``lang``).

    Of a language with more than ``texts_per_language`` texts, about so many are used, chosen by a
    hash of ``doc_id``. Every language is learned, however rare it is. N-grams are counted within the
    tasks.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    known = known.select(F.col("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string"))
    rows = known.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()
    if not rows:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0), sizes)
    column = {r.lang: i for i, r in enumerate(rows)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                at = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), lang, np.int32)), pa.array(at.astype(np.int32)), pa.array(own[at])], ["lang", "bucket", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                if column[lang] not in counts and len(counts) == _LANGUAGES_AT_ONCE:
                    yield from flush()
                own = counts.setdefault(column[lang], np.zeros(buckets, np.int64))
                own += np.bincount(ngram_buckets([text], sizes, buckets)[0], minlength=buckets)
        yield from flush()

    share = F.create_map(*[F.lit(x) for r in rows for x in (r.lang, texts_per_language / r.n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.element_at(share, F.col("lang"))
    counts = known.where(drawn).select("lang", "text").mapInArrow(run, "lang int, bucket int, n long")
    totals = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    seen = np.ones((buckets, len(rows)), np.float32, order="F")
    seen[totals["bucket"].to_numpy(), totals["lang"].to_numpy()] += totals["n"].to_numpy()
    weights = np.log(seen / seen.sum(axis=0, dtype=float).astype(np.float32))
    prior = np.array([r.n for r in rows], float)
    return LanguageModel(list(column), weights, np.log(prior / prior.sum()), sizes)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    Only ``text`` decides. Null texts and texts without letters are ``und`` with score 0; repeated
    rows get the same answer; of equally probable languages the first by name is taken.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = [x for part in _parts(texts) for x in model.predict(part)]
            columns = [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``. Those whose CRC-32 of ``doc_id`` leaves remainder 2
    when divided by 4 are held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~F.coalesce(held_out, F.lit(False))))
    return identify(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")

"""Quality rules: a text is kept if it is long enough, not repetitive, and its characters and common
words are distributed as in ordinary text of some language.

The references are learned from the corpus itself: per language, how often each class of characters
occurs, and how often each of the language's most common words. A text is compared with every
reference by Jensen-Shannon distance (0 for equal distributions, 1 for disjoint ones) and judged by
the closest. Short texts give unreliable histograms, so each comparison has a minimum length, below
which it doesn't count against the text. Nor does it where no reference is of the text's own kind: for
characters, one written in its alphabet; for common words, one that uses its letters as often. So texts in
a language without reference aren't held against the words of another.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol", "other letter")
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_FLUSH_AT = 500_000
# Alphabets by the first bytes of their characters in UTF-8. Bytes that mostly begin signs are in none.
_ALPHABETS = {
    "Latin": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0xC3, 0xCC)),
    "Greek": b"\xcd\xce\xcf",
    "Cyrillic": b"\xd0\xd1\xd2\xd3",
    "Armenian": b"\xd4\xd5",
    "Hebrew": b"\xd6\xd7",
    "Arabic": b"\xd8\xd9\xda\xdb",
    "Indic and Thai": b"\xe0",
    "Georgian, Ethiopic and Khmer": b"\xe1",
    "Chinese and Japanese": bytes(range(0xE3, 0xEA)),
    "Korean": b"\xea\xeb\xec\xed",
}
_LEAST_IN_ALPHABET = 0.1


def _class_table() -> np.ndarray:
    """For each byte of UTF-8 text a row with a 1 at its character's class; bytes that continue a
    character have none."""
    table = np.zeros((256, len(CLASSES)), np.int64)
    for byte in range(256):
        char = chr(byte)
        if byte >= 0x80:
            kind = None if byte < 0xC0 else "other letter"
        elif byte in _SPACES:
            kind = "space"
        elif char.isalpha():
            kind = "lower" if char.islower() else "upper"
        elif char.isdigit():
            kind = "digit"
        else:
            kind = "punctuation" if char in ".,;:!?'\"()-" else "symbol"
        if kind:
            table[byte, CLASSES.index(kind)] = 1
    return table


_CLASS_OF = _class_table()
_STARTS = _CLASS_OF.sum(axis=1)
_ALPHABET_OF = np.array([[byte in own for own in _ALPHABETS.values()] for byte in range(256)], np.int64)


def _bytes_in(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def _letters(seen: np.ndarray) -> np.ndarray:
    """The distribution of letters in texts with these bytes: A to Z whatever their case, and the bytes of
    all other characters."""
    seen = np.asarray(seen, float)
    found = np.concatenate([seen[..., 65:91] + seen[..., 97:123], seen[..., 128:]], axis=-1)
    return found / np.maximum(found.sum(axis=-1, keepdims=True), 1)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. Distances are those to the closest language; ``max_both`` is the limit of
    their sum, for texts that are somewhat odd in both. Only languages whose letters are at most
    ``max_letter_distance`` from the text's are compared by common words."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.25
    min_chars_for_classes: int = 200
    max_word_distance: float = 0.45
    max_letter_distance: float = 0.2
    max_both: float = 0.55
    min_words_for_common: int = 100


@dataclass(frozen=True)
class References:
    """Per language: shares of the character classes (rows of ``classes``) and letters (rows of
    ``letters``), whether it is written in each alphabet (rows of ``alphabets``), the numbers in ``words`` of its own common words (rows of
    ``common``), and their shares plus that of all other words (rows of ``shares``)."""

    languages: list[str]
    classes: np.ndarray
    letters: np.ndarray
    alphabets: np.ndarray
    words: dict[bytes, int]
    common: np.ndarray
    shares: np.ndarray

    def fit(self, seen: np.ndarray) -> bool:
        """Whether any language is written in the main alphabet of a text with these bytes."""
        letters = seen @ _ALPHABET_OF
        return bool(self.languages) and (not letters.any() or bool(self.alphabets[:, letters.argmax()].any()))


def learn_references(docs: DataFrame, common_words: int = 100) -> References:
    """Learn the references from all texts with a language.

    Counts cover every word of every text; they are summed within each task before the shuffle. Every
    language gets a reference, however rare it is; only its ``common_words`` words reach the driver.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(256, np.int64))

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in words.items():
                keys = [*counts, b"", *(str(i).encode() for i in range(256))]
                n = np.r_[np.fromiter(counts.values(), np.int64, len(counts)), counts.total(), classes[lang]]
                kinds = np.repeat(["word", "total", "class"], [len(counts), 1, 256])
                columns = [pa.array(np.repeat(lang, len(n)), pa.string()), pa.array(kinds, pa.string()), pa.array(keys, pa.binary()).cast(pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "kind", "key", "n"])
            words.clear()
            classes.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                words[lang].update(text.lower().split())
                classes[lang] += _bytes_in(text)
                if len(words[lang]) > _FLUSH_AT:
                    yield from flush()
        yield from flush()

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = known.mapInArrow(run, "lang string, kind string, key string, n long").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    words = counts.where((F.col("kind") == "word") & F.col("key").rlike(r"^\p{L}+$")).withColumn("place", place)
    top = words.where(F.col("place") <= common_words).drop("place").union(counts.where(F.col("kind") != "word"))
    per_lang = top.groupBy("lang").agg(
        F.max(F.when(F.col("kind") == "total", F.col("n"))).alias("total"),
        F.collect_list(F.struct("kind", "key", "n")).alias("counts"),
    )
    rows = per_lang.where("total > 0").orderBy("lang").collect()
    column = {w: i for i, w in enumerate(sorted({c.key.encode() for r in rows for c in r.counts if c.kind == "word"}))}
    counted, shares = np.zeros((len(rows), 256)), np.zeros((len(rows), common_words + 1))
    common = np.full((len(rows), common_words), len(column))  # the number after the last word stands for none
    for i, row in enumerate(rows):
        own = [c for c in row.counts if c.kind == "word"]
        common[i, : len(own)] = [column[c.key.encode()] for c in own]
        shares[i, : len(own)] = [c.n / row.total for c in own]
        for c in row.counts:
            if c.kind == "class":
                counted[i, int(c.key)] = c.n
    shares[:, -1] = 1 - shares.sum(axis=1)
    classes, written = counted @ _CLASS_OF, counted @ _ALPHABET_OF
    classes = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
    alphabets = (written > 0) & (written >= _LEAST_IN_ALPHABET * written.sum(axis=1, keepdims=True))
    return References([r.lang for r in rows], classes, _letters(counted), alphabets, column, common, shares)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between distribution ``p``, or each row of it, and each row of ``q``."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    again = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= again
    return int(covered.sum())


def judge(text: bytes, refs: References, rules: Rules) -> tuple:
    """The measures and verdicts of one text, as listed in ``quality_report``."""
    words, seen = text.split(), _bytes_in(text)
    n_words, n_chars = len(words), int(seen @ _STARTS)
    word_chars = n_chars - int(seen[list(_SPACES)].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat = repeated_words(words)
    base_failed = n_words < rules.min_words or 100 * n_repeat > rules.max_repeated_percent * n_words
    class_distance = word_distance = None
    fit = refs.fit(seen)
    if fit and n_chars >= max(1, rules.min_chars_for_classes):
        class_distance = float(jensen_shannon(seen @ _CLASS_OF / n_chars, refs.classes).min())
    alike = np.array([], bool)
    if fit and n_words >= max(1, rules.min_words_for_common):
        alike = jensen_shannon(_letters(seen), refs.letters) <= rules.max_letter_distance
    if alike.any():
        common = Counter(filter(refs.words.__contains__, text.lower().split()))
        share = np.zeros(len(refs.words) + 1)
        for word, n in common.items():
            share[refs.words[word]] = n / n_words
        own = share[refs.common[alike]]
        word_distance = float(jensen_shannon(np.c_[own, np.clip(1 - own.sum(axis=1), 0, 1)], refs.shares[alike]).min())
    odd = (class_distance or 0) > rules.max_class_distance or (word_distance or 0) > rules.max_word_distance
    if class_distance is not None and word_distance is not None:
        odd = odd or class_distance + word_distance > rules.max_both
    return (n_words, word_chars, int(seen[list(_SYMBOLS)].sum()), len(lines) - len(set(lines)), n_repeat,
            base_failed, not base_failed and not odd, class_distance, word_distance)


_REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, class_distance double, word_distance double")


def quality_report(docs: DataFrame, refs: References, rules: Rules = Rules()) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (columns ``doc_id`` and ``text``).

    Counts of words, of code points in words, of symbols, of lines equal to an earlier line and of
    words in repeated three-word windows; ``base_failed`` if the text is too short or too
    repetitive; the distances to the closest language, null where the text is too short for them
    or no reference is of its kind; ``kept``, the verdict. A null or empty text has no words and isn't kept; repeated rows are
    judged alike; without references the distances are null.
    """
    names = [c.split()[0] for c in _REPORT.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t or b"", refs, rules) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [list(c) for c in zip(*rows, strict=True)] or [[] for _ in names]
            types = [{"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[c.split()[1]] for c in _REPORT.split(", ")]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *names])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, f"doc_id long, {_REPORT}")


def keep_good(docs: DataFrame, refs: References, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([judge(t or b"", refs, rules)[6] for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report on all ``documents``, with references learned from them."""
    docs = read_table(spark, folder, "documents")
    return quality_report(docs, learn_references(docs))

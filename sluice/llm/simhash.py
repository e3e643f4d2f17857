"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; texts with almost the same word sequences differ in few of them. To find
all fingerprints within a small distance without comparing every pair, each is stored in several
tables under a masked copy of itself. The masks come from a linear code over the bits ("covering"
masks, Pagh, "Locality-sensitive Hashing without False Negatives"), which guarantees that any two
fingerprints within the distance agree under some mask.

A masked value may be shared by very many fingerprints, so pairs inside a table's entry are not
enumerated. Each member is expanded to the points half-way to its possible partners instead: two
fingerprints differ in at most two bits exactly if flipping at most one bit of each gives the same
point. At most 65 fingerprints meet in a point, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.components import connected_components
from sluice.session import stored
from sluice.sources.tables import read_table

BITS = 64
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is set in over half the hashes of the
    text's word shingles, repeats included. A text of fewer words is one shingle; a text without
    words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start : start + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``text_hash`` and ``fingerprint`` (a long with the 64 bits); null texts count as
    empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found)], ["doc_id", "text_hash", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash(docs).alias("text_hash"))
    return docs.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def covering_masks(distance: int) -> list[int]:
    """Masks such that any two 64-bit values that differ in at most ``distance`` bits agree under
    one of them.

    Every bit position gets a non-zero vector of ``distance + 1`` bits, and every non-zero vector
    of that length gives a mask: the positions whose vector has an odd product with it. So few
    vectors always leave a direction orthogonal to all of them, and its mask omits their bits.
    """
    vectors = range(1, 2 ** (distance + 1))
    label = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (label[i] & v).bit_count() % 2) for v in vectors]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def links(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``fingerprint`` that differ in at most
    ``distance`` bits (1 or 2). Not every such pair is listed, but every such pair is connected
    through listed ones."""
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    masks = [_signed(m) for m in covering_masks(distance)]
    entries = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "masked")
    )
    shared = entries.groupBy("table", "masked").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(shared, "shared-buckets")
    free = F.element_at(F.array(*[F.lit(~m) for m in masks]), F.col("table") + 1)
    # The bits in which a partner from any shared table entry may differ.
    met = entries.join(shared, ["table", "masked"]).groupBy("fingerprint").agg(F.bit_or(free).alias("free"))
    flips = F.array(*[F.lit(_signed(1 << i)) for i in range(BITS)])
    flips = F.filter(flips, lambda bit: F.col("free").bitwiseAND(bit) != 0)
    value = F.col("fingerprint")
    if distance == 2:
        points = F.concat(F.array(F.struct(F.lit(0).cast("long").alias("bit"), value.alias("point"))),
                          F.transform(flips, lambda bit: F.struct(F.lit(0).cast("long").alias("bit"), value.bitwiseXOR(bit).alias("point"))))
    else:
        points = F.transform(flips, lambda bit: F.struct(bit.alias("bit"), value.bitwiseAND(F.bitwise_not(bit)).alias("point")))
    meeting = met.select("fingerprint", F.inline(points)).groupBy("bit", "point")
    meeting = meeting.agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
    return meeting.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns one row per row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored):
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group.

    Null and empty texts have fingerprint zero and are grouped like others. Repeated rows stay and
    share a group. A row without ``doc_id`` links others but never names a group; if a group has no
    ``doc_id`` at all, its ``component_id`` is null. An empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``fingerprints`` with the ``component`` (a fingerprint) and ``component_id`` of each."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    group_of = connected_components(links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(group_of, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    linked = stored(linked, "fingerprint-groups")
    names = stored(linked.groupBy("component").agg(F.min("first_id").alias("component_id")), "group-names")
    named = stored(linked.join(names, "component").select("fingerprint", "component", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: of its rows with the smallest ``doc_id`` one with
    the smallest hash of its text, so rows of different groups may share a ``doc_id``. All columns stay.
    Rows without ``doc_id`` can't be told apart and all stay. An empty table stays empty."""
    members = _grouped(docs, shingle_words, distance).where("doc_id IS NOT NULL")
    first = members.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    first = stored(first.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_text")), "group-firsts")
    kept = docs.join(first, (docs["doc_id"] == first["kept_id"]) & (_text_hash(docs) == first["kept_text"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

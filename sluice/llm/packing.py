"""Pack tokenized texts into as few training sequences of fixed capacity as possible.

Only texts longer than a sequence are cut. Pieces are dealt at random into groups of bounded size,
and each group is packed by itself: best fit first, then a local search that moves pieces, or swaps
one for one or two for one, from the emptiest sequences into fuller ones. Every such step raises the
sum of squared fills, and a sequence that runs empty is saved. A group of thousands of sequences
wastes less than one of them, so packing groups apart costs next to nothing.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tokens import word_encoder
from sluice.session import stored
from sluice.sources.tables import read_table

_PIECE = "doc_id long, piece int, start long, length long, ids binary"
_ROWS_AT_ONCE = 2000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (ids of the text before it),
    ``length`` and ``ids`` (unsigned 32-bit little-endian numbers). A null or empty text is a piece
    that holds only the end. ``tokenizer`` is the JSON of a tokenizer that ``WordEncoder`` takes.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 5
            rows.clear()
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in _PIECE.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                ids = encoder.encode(text or b"") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, part))
                if len(rows) >= _ROWS_AT_ONCE:
                    yield out()
        yield out()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, b = room.pop(at)
            bins[b].append(i)
        else:
            free, b = capacity, len(bins)
            bins.append([i])
        if free > length:
            insort(room, (free - length, b))
    return bins


def _exchange(a: int, source: int, where: np.ndarray, fill: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, list[int]] | None:
    """The step that takes most from sequence ``source`` by giving piece ``a`` to a sequence at
    least as full: (that sequence, the pieces it gives back: none, one or two)."""
    size = lengths[a]
    open_bins = (fill >= fill[source]) & (fill < capacity)
    open_bins[source] = False
    roomy = np.flatnonzero(open_bins & (fill + size <= capacity))
    if len(roomy):
        return int(roomy[np.argmax(fill[roomy])]), []
    missing = fill + size - capacity  # what a sequence must give back at least
    fits = np.flatnonzero(open_bins[where] & (lengths >= missing[where]) & (lengths < size))
    if len(fits):
        b = int(fits[np.argmin(lengths[fits])])
        return int(where[b]), [b]
    members = np.flatnonzero(open_bins[where] & (lengths < size))
    members = members[np.lexsort((lengths[members], where[members]))]
    for target, own in zip(*_runs(where[members], members), strict=True):
        small, i, j = lengths[own], 0, len(own) - 1
        while i < j:  # the smallest pair is wanted that gives enough back
            if small[i] + small[j] >= size:
                j -= 1
            elif small[i] + small[j] < missing[target]:
                i += 1
            else:
                return int(target), [int(own[i]), int(own[j])]
    return None


def _improve(source: int, where: np.ndarray, fill: np.ndarray, lengths: np.ndarray, capacity: int) -> bool:
    """Make the exchange of the longest piece in ``source`` that allows one; False if none does."""
    own = np.flatnonzero(where == source)
    for a in own[np.argsort(-lengths[own], kind="stable")].tolist():
        if step := _exchange(a, source, where, fill, lengths, capacity):
            target, back = step
            moved = lengths[a] - lengths[back].sum()
            where[a], where[back] = target, source
            fill[target] += moved
            fill[source] -= moved
            return True
    return False


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[list, list]:
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    return keys[starts].tolist(), np.split(values, starts[1:]) if len(keys) else []


def local_search(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty the least filled sequences. From the emptiest on, each gives pieces away until no exchange
    improves it; this is repeated as long as it saves a sequence and there can still be fewer. Each exchange
    raises the sum of squared fills, so the search comes to an end. The result holds every piece."""
    least = -(-int(lengths.sum()) // capacity)
    where = np.empty(len(lengths), np.int64)
    for b, own in enumerate(bins):
        where[own] = b
    fill = np.bincount(where, lengths, minlength=len(bins)).astype(np.int64)
    before, left = len(bins) + 1, len(bins)
    while least < left < before:
        before = left
        for source in np.argsort(fill, kind="stable").tolist():
            while left > least and fill[source] and _improve(source, where, fill, lengths, capacity):
                left -= fill[source] == 0
    order = np.argsort(where, kind="stable")
    return [own.tolist() for own in _runs(where[order], order)[1]]


def pack(pieces: DataFrame, capacity: int = 4096, group_tokens: int = 1 << 23) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence, without gaps from 0) to pieces
    of ``length`` 1 to ``capacity``. All other columns stay, repeated rows too.

    ``group_tokens`` is about how many tokens one task packs together. ``pieces`` should be a stored
    table: it is read twice.
    """
    tokens = pieces.agg(F.sum("length")).scalar()
    groups = F.greatest(F.lit(1), F.ceil(F.coalesce(tokens, F.lit(0)) / group_tokens))
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), groups).cast("long"))

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        first = table.column("packing_group")[0].as_py() << 32
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for b, own in enumerate(bins):
            sequence[own] = first + b
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        table = table.drop_columns(["packing_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return dealt.groupBy("packing_group").applyInArrow(run, f"{schema}, sequence_id long, offset long")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON of a tokenizer file on Spark's driver; ``folder`` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 4,096 tokens; ids are given by their CRC-32."""
    pieces = token_pieces(read_table(spark, folder, "documents"), read_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "pieces"))

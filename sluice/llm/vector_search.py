"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to integers. An index block holds, for each component and each of its upper
bits, a bitmap over the block's rows. A query multiplies components by its own integers: that is a
sum of shifted slices, which full adders on whole bitmaps compute for 64 rows at a time. The top rows
of the sum are selected from its most significant slice downward. The lower bits, which the index
leaves out, can change a score by a known amount at most, so every row within that amount of the
last place is resolved exactly.

Rows and queries are both dealt into bounded blocks. A task indexes one block of rows once, lets a block
of queries pass by and returns k rows for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table


def signed_digits(value: int) -> list[tuple[int, int]]:
    """``value`` as a sum of few signed powers of two: (exponent, 1 or -1), no two neighbours."""
    digits, exponent = [], 0
    while value:
        if value & 1:
            digit = 2 - (value & 3)
            digits.append((exponent, digit))
            value -= digit
        value >>= 1
        exponent += 1
    return digits


def add_slices(columns: dict[int, np.ndarray]) -> np.ndarray:
    """Add numbers given as bitmaps: ``columns[p]`` has a row for every bitmap of weight ``2**p``.
    Returns the slices of the sums, least significant first."""
    width = next(iter(columns.values())).shape[1]
    result, p = [], 0
    while columns:
        own = columns.pop(p, np.zeros((0, width), np.uint64))
        carries = [columns.pop(p + 1)] if p + 1 in columns else []
        while len(own) > 2:  # full adders: three bitmaps become a sum and a carry
            n = len(own) // 3
            a, b, c = own[:n], own[n : 2 * n], own[2 * n : 3 * n]
            either = a ^ b
            carries.append((a & b) | (c & either))
            own = np.concatenate([either ^ c, own[3 * n :]])
        if len(own) == 2:
            carries.append((own[0] & own[1])[None])
            own = (own[0] ^ own[1])[None]
        if carries:
            columns[p + 1] = np.concatenate(carries)
        result.append(own[0] if len(own) else np.zeros(width, np.uint64))
        p += 1
    return np.stack(result)


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def last_place(slices: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among ``rows`` (a bitmap with at least k bits set)."""
    above, value = 0, 0
    for p in range(len(slices) - 1, -1, -1):
        ones = rows & slices[p]
        n = _count(ones)
        if above + n >= k:
            rows, value = ones, value | 1 << p
        else:
            rows, above = rows & ~slices[p], above + n
    return value


def at_least(slices: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``value`` or more."""
    if value <= 0:
        return rows
    more, equal = np.zeros_like(rows), rows
    for p in range(max(len(slices), value.bit_length()) - 1, -1, -1):
        ones = slices[p] if p < len(slices) else np.zeros_like(rows)
        if value >> p & 1:
            equal = equal & ones
        else:
            more, equal = more | (equal & ones), equal & ~ones
    return more | equal


@dataclass
class BitSlicedIndex:
    """Slices of integer ``values`` (rows by components); ``dropped`` low bits are left out."""

    ids: np.ndarray
    values: np.ndarray
    low: int
    dropped: int
    slices: np.ndarray  # component, bit, 64-row word
    everything: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, values: np.ndarray, kept_bits: int = 6) -> BitSlicedIndex:
        low = int(values.min())
        lifted = (values - low).astype(np.uint64)
        n_bits = max(1, int(lifted.max()).bit_length())
        dropped = max(0, n_bits - kept_bits)
        padded = -(-len(ids) // 64) * 64

        def bitmap(bits: np.ndarray) -> np.ndarray:
            full = np.zeros((padded, *bits.shape[1:]), bool)
            full[: len(ids)] = bits
            return np.ascontiguousarray(np.packbits(full.T, axis=-1, bitorder="little")).view(np.uint64)

        slices = np.stack([bitmap(lifted >> np.uint64(b) & np.uint64(1) == 1) for b in range(dropped, n_bits)], axis=1)
        return cls(ids, values, low, dropped, slices, bitmap(np.ones(len(ids), bool)))

    def search(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows (ties to smaller ids), leaving out the id ``without``."""
        rows = self.everything.copy()
        for own in np.flatnonzero(self.ids == without):
            rows[own >> 6] &= ~(np.uint64(1) << np.uint64(own & 63))
        if _count(rows) > k:
            rows = self._candidates(query, k, rows)
        at = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = self.values[at] @ query
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]

    def _candidates(self, query: np.ndarray, k: int, rows: np.ndarray) -> np.ndarray:
        """All rows that can be among the k best."""
        columns: dict[int, list[np.ndarray]] = {}
        steps = 0
        for component, weight in enumerate(query.tolist()):
            for exponent, digit in signed_digits(weight):
                steps += 1 << exponent
                for bit, bitmap in enumerate(self.slices[component]):
                    # A negative digit adds the complement: the sum only shifts by a constant.
                    columns.setdefault(exponent + bit, []).append(bitmap if digit > 0 else ~bitmap)
        if not columns:
            return rows
        sums = add_slices({p: np.stack(c) for p, c in columns.items()})
        error = -(-steps * ((1 << self.dropped) - 1) // (1 << self.dropped))
        return at_least(sums, rows, last_place(sums, rows, k) - error)


def _matrix(batch: pa.RecordBatch | pa.Table, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, filled up with zeros or cut to ``width`` (the longest vector's, if not given)."""
    lists = [c for c in pa.chunked_array(batch.column("v")).chunks if len(c)]
    lengths = np.concatenate([np.diff(c.offsets.to_numpy()) for c in lists])
    values = np.zeros((len(lengths), max(int(lengths.max()), width or 0)), np.int64)
    values[np.arange(values.shape[1]) < lengths[:, None]] = np.concatenate([c.flatten().to_numpy() for c in lists])
    return np.asarray(batch.column("vec_id")), np.ascontiguousarray(values[:, :width])


def search_block(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer queries from one block. Its rows come first and are indexed once; the queries behind them
    (``asks``) then pass by in batches."""
    rows, index = [], None
    for batch in batches:
        n_rows = len(batch) - batch.column("asks").true_count
        if n_rows:
            rows.append(batch.slice(0, n_rows))
        probes = batch.slice(n_rows)
        if not len(probes) or not (rows or index):
            continue
        if index is None:
            index = BitSlicedIndex.build(*_matrix(pa.Table.from_batches(rows)))
            rows.clear()
        found = []
        for query_id, query in zip(*_matrix(probes, index.values.shape[1]), strict=True):
            ids, scores = index.search(query, k, query_id)
            found.append((np.full(len(ids), query_id), ids, scores))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, rows_per_block: int = 1 << 16, queries_per_block: int = 1 << 18) -> DataFrame:
    """The k rows with the highest integer inner product for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x becomes ``floor(scale * x)``.
    Candidates are all rows but the query's own. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``, and there are fewer rows if there are fewer
    candidates. Rows without id, and vectors that are null, empty or hold a null or non-finite
    component, take no part. Repeated rows of an id count once, with the greatest vector. Shorter
    vectors are filled up with zeros.

    ``rows_per_block`` bounds a task's memory and ``queries_per_block`` its time, so that little is repeated
    when an executor is lost. All rows are sent once for each block of queries.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = whole.select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("v"), is_query.alias("q"))
    whole = whole.groupBy("vec_id").agg(F.max("v").alias("v"), F.max("q").alias("q"))
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    # Small tables are dealt to all cores, in blocks that are still worth an index.
    spread = min(vectors.sparkSession.sparkContext.defaultParallelism, rows // 4096 + 1)
    row_blocks, query_blocks = max(rows // rows_per_block + 1, spread), queries // queries_per_block + 1
    # Each row meets each block of queries and each query each block of rows; a pair of blocks is a partition.
    row_block = F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int")

    def copies(n: int, pair: Callable[[Column], Column], asks: bool) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(pair(i).alias("pair"), F.lit(asks).alias("asks")))

    indexed = copies(query_blocks, lambda i: row_block * query_blocks + i, False)
    asking = copies(row_blocks, lambda i: i * query_blocks + query_block, True)
    dealt = whole.select("vec_id", "v", F.inline(F.when(F.col("q"), F.concat(indexed, asking)).otherwise(indexed)))
    dealt = dealt.repartitionById(row_blocks * query_blocks, "pair").sortWithinPartitions("asks")
    best = dealt.select("vec_id", "v", "asks").mapInArrow(partial(search_block, k=k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all ``embeddings`` for those whose ``vec_id`` is divisible by 50."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)

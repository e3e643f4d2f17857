"""Mix sources to target weights by weighted fair queueing.

Each source's texts are shuffled and queue up, if need be more than once. A text's virtual finish
time is the number of words its source has then delivered, divided by the source's target. Sorted by
finish time, all sources deliver in proportion to their targets at every moment; the mix is that
order, cut where the words reach the budget.

Running sums over a source or over the whole queue would put all rows into one task. They are taken
in two steps instead: over many buckets of the order, and within each bucket. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import stored
from sluice.sources.tables import read_table

BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Target words per source, from a table of ``source`` and ``source_size``.

    Sources in code point order, null last, have the ``weights`` in turn. They divide ``share`` times
    all words by weight; none gets more than ``max_repeats`` times its size, and the others divide
    what is left in the same way. Adds ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * float(max_repeats)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("limit", limit).withColumn("full_at", limit / F.col("weight"))
    # With sources sorted by the level at which they are full, the level of the others follows from
    # what the sources before them leave. The right level is the highest that fills no later source.
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", left / weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everyone)
    target = F.least("limit", F.coalesce(F.col("weight") * level, F.col("limit")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix(docs: DataFrame, size: str = "size", seed: int = 7, share: float = 1.5, max_repeats: int = 2, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Decide how often each row of ``docs`` is in the mix.

    ``docs`` has ``doc_id``, ``source`` and the words per row in column ``size``; all columns stay.
    Adds ``source_size``, ``target`` (see ``source_targets``) and ``finish_times``: an array with the
    virtual finish time of each of the row's copies in the mix, empty if it has none, at most
    ``max_repeats`` long. Earlier columns of these names are replaced. The same input gives the same mix.

    Rows without source form a source of their own. Rows without words have no copies. Repeated rows
    queue up one by one. An empty table gives an empty mix.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    queued = docs.select("doc_id", "source", F.col(size).alias("size"), F.struct(*docs.columns).alias("row"), order.alias("mix_order"), F.pmod(order, F.lit(BUCKETS)).alias("mix_bucket"))
    per_bucket = stored(queued.groupBy("source", "mix_bucket").agg(F.sum("size").alias("bucket_size")), "mix-sizes")
    targets = source_targets(per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.withColumn("words_before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    plan = _join_by_source(before.drop("bucket_size"), targets).withColumnRenamed("source", "plan_source")
    plan = stored(plan.withColumnRenamed("mix_bucket", "plan_bucket"), "mix-plan")
    same = F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("mix_bucket") == F.col("plan_bucket"))
    placed = queued.join(plan, same)
    within = Window.partitionBy("source", "mix_bucket").orderBy("mix_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    delivered = F.col("words_before") + F.sum("size").over(within)
    times = F.array(*[(delivered + i * F.col("source_size")) / F.nullif("target", F.lit(0.0)) for i in range(max_repeats)])
    timed = placed.withColumn("finish_times", F.when(F.col("size") > 0, times).otherwise(F.array().cast("array<double>")))
    last = _last_finish(timed.select("size", F.explode("finish_times").alias("finish")), share * _total(per_bucket))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("source_size", "target", "finish_times")]
    return timed.select(*kept, "source_size", "target", F.filter("finish_times", lambda t: t <= last).alias("finish_times"))


def _join_by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("right_source"))).drop("right_source")


def _total(per_bucket: DataFrame) -> int:
    return per_bucket.agg(F.sum("bucket_size")).first()[0] or 0


def _last_finish(queue: DataFrame, budget: float) -> float:
    """The finish time at which the queue (``size``, ``finish``) has delivered the budget. Copies that
    finish together are in or out together."""
    bucket = F.least(F.floor(F.col("finish") * BUCKETS), F.lit(2 * BUCKETS)).alias("bucket")
    totals = sorted(tuple(r) for r in queue.groupBy(bucket).agg(F.sum("size")).collect() if r[0] is not None)
    delivered = 0
    for number, words in totals:  # one row for each of at most 2 * BUCKETS + 1 buckets
        if delivered + words > budget:
            running = F.sum("size").over(Window.orderBy("finish"))
            crossing = queue.where(bucket == number).groupBy("finish").agg(F.sum("size").alias("size"))
            found = crossing.withColumn("running", running).where(F.col("running") <= budget - delivered).agg(F.max("finish")).first()[0]
            return float(found) if found is not None else _just_below(number / BUCKETS)
        delivered += words
    return float("inf")


def _just_below(value: float) -> float:
    return value - 1e-12 * max(1.0, value)


def mixed_copies(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, sorted by finish time. All columns
    stay as they are, whatever their names; texts without words aren't in the mix."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("own"))
    copies = mix(sized, **options).select("own", F.explode("finish_times").alias("finish_time"))
    return copies.orderBy("finish_time").select(*[F.col(f"own.`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all ``documents`` takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = (F.col("size") * F.size("finish_times")).cast("long").alias("taken")
    return mix(stored(docs, "document-sizes")).select("doc_id", "size", "source_size", "target", taken)

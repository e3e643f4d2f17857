"""A Merkle manifest: one digest for a whole dataset, and for every record a short proof that it belongs.

The records of a group are the leaves of a tree; every two neighbouring nodes are hashed into the one
above them, up to the group's own root, and the groups' roots are hashed into the dataset's in the same
way. A record's proof is the list of neighbours on its way up: whoever holds it and the root can check
the record alone, without the other records.

Keeping all nodes would more than double the digests on storage. Only every few levels are written. A
stored node and the stored nodes below it span an aligned subtree of bounded size, whatever the size of
the group. Building a level hashes each subtree once; making proofs goes back down, hashes the missing
nodes of each subtree again, takes the neighbours from them and drops them.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored

_PROOF = pa.list_(pa.struct([("digest", pa.string()), ("before", pa.bool_())]))
_PROOF_TYPE = "array<struct<digest:string,before:boolean>>"
_NODE = "tree string, position long, height int, digest string"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record in hexadecimal digits. Each field is written as its length in UTF-8 bytes, a
    colon and its text, or as a dash if it is null, so no two records read the same."""

    def written(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root to which a record's digest and its ``proof`` lead."""

    def up(node: Column, step: Column) -> Column:
        after = F.concat(node, F.coalesce(step["digest"], F.lit("")))
        return F.sha2(F.when(step["before"], F.concat(step["digest"], node)).otherwise(after), 256)

    return F.aggregate(proof, leaf, up)


def _above(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _leaves(records: DataFrame) -> tuple[DataFrame, int]:
    """Number the rows of each ``tree`` from 0 by ``key`` in column ``position`` and add the ``height`` of
    the tree. Also returns the greatest height.

    A tree may hold most rows, so none is sorted in one task: rows are sorted by ranges of all keys, and a
    range's rows of a tree are numbered from the count of those in earlier ranges.
    """
    order = ["tree", "key", "digest"]
    ranges = records.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    by_tree = Window.partitionBy("tree")
    earlier = by_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("n").over(by_tree)
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    runs = stored(runs.select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), height.alias("height")), "merkle-ranges")
    leaves = placed.join(runs, ["tree", "range"]).withColumn("position", F.col("place") + F.col("shift"))
    return leaves.drop("place", "range", "shift", "key"), runs.agg(F.max("height")).first()[0] or 0


def _build(leaves: DataFrame, height: int, levels: int) -> list[DataFrame]:
    """``leaves``, then the stored nodes ``levels`` higher, and so on to the single node of each tree."""

    def run(subtree: pa.Table) -> pa.Table:
        digests = subtree.sort_by("position")["digest"].to_pylist()
        left = subtree["height"][0].as_py()
        for _ in range(min(left, levels)):
            digests = _above(digests)
        position = subtree["position"][0].as_py() >> levels
        node = {"tree": subtree["tree"][0].as_py(), "position": position, "height": max(0, left - levels), "digest": digests[0]}
        return pa.Table.from_pylist([node], pa.schema([("tree", pa.string()), ("position", pa.int64()), ("height", pa.int32()), ("digest", pa.string())]))

    stages = [leaves]
    for _ in range(max(1, -(-height // levels))):
        nodes = stages[-1].select("tree", "position", "height", "digest").groupBy("tree", F.shiftright("position", levels))
        stages.append(stored(nodes.applyInArrow(run, _NODE), "merkle-nodes"))
    return stages


def _prove(stages: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Add ``subroot`` and ``proof`` to the leaves, from those of the trees' top nodes in ``tops``."""

    def run(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        above = parent["proof"][0].as_py()
        pool = nodes["digest"].to_pylist()
        place = np.arange(len(nodes))
        siblings, before, level, start = [], [], pool, 0
        for _ in range(min(nodes["height"][0].as_py(), levels)):
            beside = place ^ 1
            siblings.append(np.where(beside < len(level), start + beside, -1))
            before.append(place & 1 == 1)
            start, level, place = start + len(level), _above(level), place >> 1
            pool = pool + level
        for i, step in enumerate(above):
            siblings.append(np.full(len(nodes), -1 if step["digest"] is None else len(pool) + i))
            before.append(np.full(len(nodes), step["before"]))
        flat = np.stack(siblings, axis=1).ravel() if siblings else np.array([], int)
        digests = pa.array(pool + [s["digest"] for s in above], pa.string()).take(pa.array(flat, mask=flat < 0))
        steps = pa.StructArray.from_arrays([digests, pa.array(np.stack(before, axis=1).ravel() if before else [], pa.bool_())], fields=list(_PROOF.value_type))
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * len(siblings), pa.int32()), steps)
        nodes = nodes.append_column("subroot", pa.array([parent["subroot"][0].as_py()] * len(nodes), pa.string()))
        return nodes.append_column("proof", proofs)

    for nodes in reversed(stages[:-1]):
        schema = ", ".join(f"`{n}` {t}" for n, t in nodes.dtypes) + f", subroot string, proof {_PROOF_TYPE}"
        below = nodes.groupBy("tree", F.shiftright("position", levels))
        tops = below.cogroup(tops.groupBy("tree", "position")).applyInArrow(run, schema)
    return tops


def prove(records: DataFrame, group: str, key: str, leaf: str, levels: int = 8) -> DataFrame:
    """Add to ``records`` the ``subroot`` of their group, the ``root`` of all, and a ``proof``: the
    neighbours on the way from the record's digest in column ``leaf`` to the root, for ``fold``. Where
    a node has no neighbour, it is hashed alone and ``digest`` is null.

    Groups are ordered by their name as text, null first, and a group's records by ``key``, null first,
    then by digest. All other columns stay; earlier ones named ``subroot``, ``root`` or ``proof`` are
    replaced. Repeated rows are leaves of their own. An empty table has no root and gives no rows.
    ``levels`` is the distance between stored levels; a task works on up to ``2 ** levels`` nodes at once.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [F.col(f"row.`{c}`") for c in records.columns if c not in ("subroot", "root", "proof")]
    rows = records.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*records.columns).alias("row"))
    # Sorting by ranges reads its input twice; stored, the records are hashed only once.
    leaves, height = _leaves(stored(rows, "merkle-records"))
    groups = _build(leaves, height, levels)
    names = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("tree").alias("name"))
    upper_leaves, upper_height = _leaves(names)
    upper = _build(upper_leaves, upper_height, levels)
    top = upper[-1].withColumns({"subroot": F.lit(""), "proof": F.array().cast(_PROOF_TYPE)})
    tops = _prove(upper, top, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof")
    root = upper[-1].first()
    proven = _prove(groups, stored(tops, "merkle-roots"), levels)
    return proven.select(*kept, "subroot", F.lit(root and root.digest).cast("string").alias("root"), "proof")


def audit(docs: DataFrame) -> DataFrame:
    """Check documents as somebody presents them against the manifest of the documents as they are.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, and in the struct ``claimed``
    the same fields as presented; other columns are left out. Groups are languages. Returns ``doc_id``,
    ``leaf`` (the document's digest), ``subroot``, ``root``, ``proof_sha256`` (a digest of the proof's
    neighbours), ``folded_root``, to which the presented document leads, and ``verified``: whether it is
    the root. Nulls and empty texts are values like others; repeated rows are checked one by one; an
    empty table gives no rows.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    own = record_digest(*map(F.col, fields))
    claimed = [F.col(f"claimed.{f}") for f in fields]
    same = F.lit(True)
    for field, claim in zip(fields, claimed, strict=True):
        same = same & F.col(field).eqNullSafe(claim)
    hashed = docs.select("doc_id", "lang", own.alias("leaf"), F.when(~same, record_digest(*claimed)).alias("claimed_leaf"))
    proven = prove(hashed, "lang", "doc_id", "leaf")
    folded = proven.withColumn("folded_root", fold(F.coalesce("claimed_leaf", "leaf"), F.col("proof")))
    neighbours = F.array_join("proof.digest", "")
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(neighbours, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

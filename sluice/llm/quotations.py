"""Rebuild conversations from messages that quote each other.

Mail and forum archives often lack reply headers, but replies quote what they answer, with one more
``>`` at each level. The text at a reply's first level is thus the parent's own text, and that at its
second level what the parent quotes. Both are normalised and hashed, and joined to the hashes of the
messages' own texts. A reply that quotes only parts is joined by its quoted paragraphs instead, the
longest first. Following the parents leads to the first message of each conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)*)(.*)", re.DOTALL)


def marked_lines(text: str) -> list[tuple[int, str]]:
    """The quote level of each line, and the line without its marks."""
    found = []
    for line in text.split("\n"):
        marks, rest = _MARKS.fullmatch(line).groups()
        found.append((marks.count(">"), rest if ">" in marks else line))
    return found


def quote_levels(lines: list[tuple[int, str]]) -> list[str]:
    """The text at each quote level, lines joined; level 0 is the message's own text."""
    levels: list[list[str]] = [[]]
    for level, line in lines:
        levels.extend([] for _ in range(level + 1 - len(levels)))
        levels[level].append(line)
    return ["\n".join(own).strip() for own in levels]


def paragraphs(lines: list[tuple[int, str]], level: int) -> list[str]:
    """The different paragraphs at one quote level, the longest first. Empty lines, the dashes above a
    signature and lines of other levels end a paragraph."""
    found: list[list[str]] = [[]]
    for at, line in lines:
        if at == level and line.strip() not in ("", "--"):
            found[-1].append(line)
        elif found[-1]:
            found.append([])
    return sorted({"\n".join(own) for own in found if own}, key=lambda p: (-len(p), p))


def passage_hash(*passages: str) -> int:
    """Signed 64-bit hash of passages, blind to case and white space."""
    plain = "\0".join(" ".join(p.lower().split()) for p in passages)
    return xxhash.xxh3_64_intdigest(plain.encode()) - (1 << 63)


def _parse(messages: DataFrame) -> DataFrame:
    """Per message its own text, the hashes under which replies find it (``known_by``: with what it
    quotes, alone, and by paragraph), and those of the message it answers (``wanted``), the surest
    first."""

    def hashes(lines: list[tuple[int, str]]) -> tuple[str, list[int], list[int]]:
        own, first, second = (*quote_levels(lines), "", "")[:3]
        # Two empty passages tell a paragraph from a whole text.
        parts = [[passage_hash(p, "", "") for p in paragraphs(lines, level)] for level in (0, 1)]
        known_by = [passage_hash(own, first), passage_hash(own), *parts[0]] if own else []
        return own, known_by, [passage_hash(first, second), passage_hash(first), *parts[1]] if first else []

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [hashes(marked_lines(t or "")) for t in batch.column("text").to_pylist()]
            own, *links = list(zip(*rows, strict=True)) or [()] * 3
            columns = [batch.column("message_id"), pa.array(own, pa.string()), *(pa.array(c, pa.list_(pa.int64())) for c in links)]
            yield pa.RecordBatch.from_arrays(columns, ["message_id", "text", "known_by", "wanted"])

    messages = messages.select(F.col("message_id").cast("long"), F.col("text").cast("string"))
    return messages.mapInArrow(run, "message_id long, text string, known_by array<long>, wanted array<long>")


def _latest_before(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by hash and message, the latest message known by the hash (``choice`` -1) before
    each one that wants it. Where that may lie in an earlier partition, ``parent_id`` is null. A last row
    without ``message_id`` hands the partition's last known message on to later ones."""
    names = ["hash", "message_id", "choice", "parent_id"]
    begins_with = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, message, choice = (batch.column(n).to_numpy() for n in names[:3])
        begins_with = key[0] if begins_with is None else begins_with
        at = np.maximum.accumulate(np.where(choice < 0, np.arange(len(key)), -1))
        same, parent = (at >= 0) & (key[at] == key), message[at]
        if last:
            carried = (at < 0) & (key == last[0])
            same, parent = same | carried, np.where(carried, last[1], parent)
        if at[-1] >= 0:
            last = int(key[at[-1]]), int(message[at[-1]])
        kept = (choice >= 0) & (same | (key == begins_with))
        columns = [pa.array(c[kept]) for c in (key, message, choice)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(parent[kept], mask=~same[kept])], names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((last[0], None, None, last[1]), (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)], names)


def link_replies(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that answers an earlier one: the latest before
    it that is known by the first of its ``wanted`` hashes that any earlier message has.

    Hashes are dealt out in ranges of hash and message, so one that very many messages share is spread
    over several tasks."""
    parsed = parsed.where("message_id IS NOT NULL")
    known = parsed.select(F.explode("known_by").alias("hash"), "message_id", F.lit(-1).alias("choice"))
    wanted = parsed.select(F.posexplode("wanted").alias("choice", "hash"), "message_id")
    ordered = known.unionByName(wanted).repartitionByRange("hash", "message_id").sortWithinPartitions("hash", "message_id", F.desc("choice"))
    found = stored(ordered.mapInArrow(_latest_before, "hash long, message_id long, choice int, parent_id long"), "quotations")
    until = F.lead("parent_id").over(Window.partitionBy("hash").orderBy("parent_id"))
    handed_on = found.where("message_id IS NULL").select("hash", F.col("parent_id").alias("latest"), until.alias("until"))
    waiting = found.where("message_id IS NOT NULL AND parent_id IS NULL").drop("parent_id").join(F.broadcast(handed_on), "hash")
    waiting = waiting.where("latest < message_id AND (until IS NULL OR message_id <= until)").withColumnRenamed("latest", "parent_id")
    links = found.where("message_id IS NOT NULL AND parent_id IS NOT NULL").unionByName(waiting.drop("until"))
    return links.groupBy("message_id").agg(F.min(F.struct("choice", "parent_id"))["parent_id"].alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotations.

    ``messages`` has ``message_id``, which grows with time, and ``text``. Returns one row per message,
    sorted by ``conversation_id`` (the id of its first message), ``depth`` (replies between them) and
    ``message_id``, with ``parent_id`` (null for first messages) and the message's own ``text``.

    A message that quotes nothing known begins a conversation; null and empty texts do too. Of
    messages with the same text and the same quotations, the latest before a reply is the one it
    answers. Repeated rows stay.
    """
    parsed = stored(_parse(messages), "messages")
    parents = stored(link_replies(parsed), "replies")
    # Each message knows an ancestor; asking it for its own ancestor doubles the distance every time.
    # Only those go on asking whose ancestor may not be the first message yet.
    paths = parents.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("depth"), F.lit(True).alias("open"))
    paths = stored(paths, "ancestors")
    while not paths.where("open").isEmpty():
        onward = paths.select(
            F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"), F.col("open").alias("on")
        )
        further = paths.where("open").join(onward, "ancestor", "left").select(
            "message_id", F.coalesce("next", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("on", F.lit(False)).alias("open"),
        )
        paths = stored(paths.where("NOT open").unionByName(further), "ancestors")
    linked = parsed.select("message_id", "text").join(parents, "message_id", "left").join(paths.drop("open"), "message_id", "left")
    result = linked.select(F.coalesce("ancestor", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "message_id", "parent_id", "text")
    return result.orderBy("conversation_id", "depth", "message_id")

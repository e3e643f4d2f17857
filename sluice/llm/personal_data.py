"""Find personal data in texts, and replace it.

Regular expressions propose spans. Checks confirm them: digit counts, ranges, the Luhn checksum of
payment cards, the mod-97 checksum of bank account numbers. For forms that ordinary numbers may also
have, words just before the span raise the score, and only spans that reach the threshold are taken.
Everything runs as Spark SQL expressions.

The patterns match the same text as their plain forms in the table below, but can't backtrack: a
match may only begin where a run of its characters begins (or the last match ended), and repeated
groups never give characters back. So very long texts take linear time and no deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    place = F.sequence(F.lit(0), F.length(digits) - 1)

    def part(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(place, F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number of letters and digits, first four characters moved to the end and
    letters read as 10 to 35, leaves remainder 1 when divided by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """``hint`` is a cheap test that every text with a match passes. ``score`` is that of a confirmed
    span; ``context`` are words that raise it by ``CONTEXT_BONUS`` when one stands just before."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


CONTEXT_BONUS = 0.4
CONTEXT_CHARS = 40
THRESHOLD = 0.7

BASE_KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: F.contains(t, F.lit("@")), lambda hit: F.lit(True)),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), each part at most 255
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda t: t.rlike(r"[0-9]\.[0-9]"),
         lambda hit: F.forall(F.split(hit, r"\."), lambda p: p.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))),
    # [0-9]([\x20-]?[0-9])+ with 13 to 19 digits
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", lambda t: t.rlike("[0-9][0-9 -]{11}"),
         lambda hit: luhn(_digits(hit))),
    # \+[0-9][\x20().0-9-]+[0-9] with 9 to 15 digits
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: F.contains(t, F.lit("+")), lambda hit: F.length(_digits(hit)).between(9, 15)),
)

# Characters of an account number by country: those registered, then those in use without registration.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
UNREGISTERED_IBAN_LENGTHS = {25: "AO CV GW MZ", 26: "DZ IR", 27: "CF CG CM GA GQ KM MG TD", 28: "BF BJ CI MA ML NE SN TG"}
_IBANS = "|".join(
    f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+"
    for lengths in (IBAN_LENGTHS, UNREGISTERED_IBAN_LENGTHS) for length, codes in lengths.items()
)

ADDED_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBANS})(?![A-Za-z0-9])", lambda t: t.rlike("[A-Z]{2}[0-9]{2}"),
         lambda hit: mod_97(F.replace(hit, F.lit(" "), F.lit("")))),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda t: t.rlike("[0-9]{3}-[0-9]{2}-"),
         lambda hit: F.lit(True), 0.5, "ssn|social security|national id|tax id|id number"),
    Kind("local_phone", r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", lambda t: t.rlike("[0-9]{3}[ .-][0-9]{4}"),
         lambda hit: F.lit(True), 0.4, "phone|tel|call|mobile|cell|fax|whatsapp"),
)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, from the lengths of the matches and of what lies between."""
    pattern = F.lit(kind.pattern)
    hits, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, kind.pattern, -1)
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("found"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    placed = F.filter(F.aggregate(pairs, begun, step)["found"], lambda s: kind.valid(s["hit"]))

    def scored(s: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            before = F.lower(F.substring(text, first + 1, s["start"] - first))
            score = score + F.when(before.rlike(rf"\b(?:{kind.context})\b"), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    found = F.filter(F.transform(placed, scored), lambda s: s["score"] >= THRESHOLD)
    return F.when(kind.hint(text), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_spans(text: Column, kinds: tuple[Kind, ...] = BASE_KINDS + ADDED_KINDS) -> Column:
    """Array of ``kind``, ``start``, ``end`` (code points from 0, end exclusive) and ``score``: all
    spans by kind as listed, then by start. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans(text, k) for k in kinds])


def without_overlaps(base: Column, added: Column) -> Column:
    """``base`` spans, then those of ``added`` that share no character with one of them."""
    free = F.filter(added, lambda a: ~F.exists(base, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    return F.concat(base, free)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (all, added kinds included) to ``docs``. Columns of these names
    are replaced; repeated rows, null and empty texts stay, the latter two without spans."""
    found = docs.withColumn("base_spans", personal_spans(F.col("text"), BASE_KINDS))
    return found.withColumn("spans", without_overlaps(F.col("base_spans"), personal_spans(F.col("text"), ADDED_KINDS)))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts
    and the others' remainder goes with it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], kept, mark).alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, begun, step, rest)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced. Other columns stay as they are, whatever their
    names; null and empty texts stay too."""
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    clean = redact(F.col("text"), F.col("spans")).alias("text")
    return found.select(*[clean if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in all ``documents``."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_count(F.col("base_spans"), k.name).alias(f"n_{k.name}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))

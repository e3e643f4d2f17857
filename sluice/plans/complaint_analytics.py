"""Analytic queries over the raw complaint rankings.

All of them aggregate before any shuffle (partial aggregation happens map-side), so an
institution holding a large share of all records costs one pre-aggregated row per task, not
one task holding its records. Windows only ever run over already-aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import null_tokens_to_null, strip_whitespace
from sluice.plans.complaint_facts import COMPLAINT_RECORDS_SQL as _RECS
from sluice.plans.complaint_facts import KEYED_QUARTERS_SQL as _KQ
from sluice.plans.complaint_facts import REGISTRY_KEYS_SQL as _REG
from sluice.plans.complaint_facts import TOKENS_SQL
from sluice.plans.complaint_facts import WS_CLASS_SQL as _WS
from sluice.plans.complaint_facts import complaint_records, keyed_quarters, registry_keys
from sluice.plans.complaint_facts import strip_sql as _strip


def _year_quarter(qidx):
    return [F.floor(qidx / 4).cast("int").alias("year"), (qidx % 4 + 1).cast("int").alias("quarter")]


def complaints_per_bank_quarter(lines: DataFrame) -> DataFrame:
    """Complaint counts per institution and calendar quarter, each record counted once."""
    recs = keyed_quarters(lines, ["upheld", "regulated_other", "unregulated", "total"])
    return recs.groupBy("key", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("upheld").alias("upheld"),
        F.sum("regulated_other").alias("regulated_other"),
        F.sum("unregulated").alias("unregulated"),
        F.sum("total").alias("total"),
    )


def quarterly_bank_ranking(lines: DataFrame) -> DataFrame:
    """Dense rank of institutions within (year, quarter, category) by upheld complaints per
    million customers, highest first."""
    recs = keyed_quarters(lines, ["upheld", "customers"]).where(F.col("categoria").isNotNull())
    groups = recs.groupBy("year", "quarter", "categoria", "key").agg(
        F.sum("upheld").alias("upheld"), F.sum("customers").alias("customers")
    )
    usable = groups.where(F.col("upheld").isNotNull() & (F.col("customers") > 0))
    scored = usable.withColumn("idx", F.col("upheld") / F.col("customers") * F.lit(1000000.0))
    order = Window.partitionBy("year", "quarter", "categoria").orderBy(F.col("idx").desc())
    return scored.withColumn("rank", F.dense_rank().over(order).cast("int")).select(
        "year", "quarter", "categoria", "key", "upheld", "customers", "idx", "rank"
    )


def quarter_totals(lines: DataFrame) -> DataFrame:
    """(key, year, quarter, qidx, total) for groups whose total is not NULL."""
    recs = keyed_quarters(lines, ["total"])
    return (
        recs.groupBy("key", "year", "quarter", "qidx")
        .agg(F.sum("total").alias("total"))
        .where(F.col("total").isNotNull())
    )


def top_banks_by_complaints(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` institutions with the most complaints per quarter (ties by key)."""
    order = Window.partitionBy("year", "quarter").orderBy(F.col("total").desc(), F.col("key").asc())
    ranked = quarter_totals(lines).withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= n).select("year", "quarter", "position", "key", "total")


def quarter_over_quarter_change(lines: DataFrame) -> DataFrame:
    """Each institution's quarter total against its previous *calendar* quarter."""
    totals = quarter_totals(lines)
    previous = Window.partitionBy("key").orderBy("qidx").rangeBetween(-1, -1)
    with_prev = totals.withColumn("previous_total", F.max("total").over(previous))
    change = F.col("total") - F.col("previous_total")
    pct = F.when(F.col("previous_total") != 0, F.try_divide(change, F.col("previous_total")) * 100.0)
    return with_prev.select(
        "key", "year", "quarter", "total", "previous_total", change.alias("change"), pct.cast("double").alias("pct_change")
    )


def rolling_four_quarter_complaints(lines: DataFrame) -> DataFrame:
    """Trailing four-calendar-quarter totals per institution (absent quarters count 0)."""
    recs = keyed_quarters(lines, ["total"])
    totals = recs.groupBy("key", "year", "quarter", "qidx").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"))
    frame = Window.partitionBy("key").orderBy("qidx").rangeBetween(-3, 0)
    return totals.select(
        "key",
        "year",
        "quarter",
        F.col("total").cast("long").alias("total"),
        F.sum("total").over(frame).cast("long").alias("rolling_total"),
        F.count(F.lit(1)).over(frame).cast("int").alias("n_quarters"),
    )


def segment_quarter_summary(lines: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Complaints per prudential segment and quarter; a key's segment is the smallest segment
    the registry gives it (NULL when the registry does not know the key)."""
    segments = (
        registry_keys(bank_lines)
        .where(F.col("cnpj_key").isNotNull())
        .groupBy("cnpj_key")
        .agg(F.min(F.nullif(F.col("segmento"), F.lit(""))).alias("segment"))
    )
    per_key = keyed_quarters(lines, ["total"]).groupBy("key", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("total").alias("total")
    )
    joined = per_key.join(segments, per_key["key"] == segments["cnpj_key"], "left")
    return joined.groupBy("segment", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_institutions"),
        F.sum("n_records").alias("n_records"),
        F.sum("total").alias("total"),
    )


def complaint_rollup(lines: DataFrame) -> DataFrame:
    """Totals by year, quarter and category with subtotals at every level and a grand total.
    ``level`` is 0 for full detail, 1 without category, 2 per year and 3 for the grand total."""
    recs = keyed_quarters(lines, ["total"])
    rolled = recs.rollup("year", "quarter", "categoria").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_records"), F.sum("total").alias("total")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select("year", "quarter", "categoria", level.cast("int").alias("level"), "n_records", "total")


def complaints_quarter_pivot(lines: DataFrame) -> DataFrame:
    """One row per institution and year with its quarterly totals as columns."""
    recs = keyed_quarters(lines, ["total"])
    quarters = [F.sum(F.when(F.col("quarter") == q, F.col("total"))).alias(f"q{q}") for q in (1, 2, 3, 4)]
    return recs.groupBy("key", "year").agg(*quarters, F.sum("total").alias("year_total"))


def fold_name(c) -> F.Column:
    """Upper case, white-space runs as one space, trimmed; accents kept."""
    return F.upper(strip_whitespace(F.regexp_replace(c, r"(?U)\s+", " ")))


def institution_name_variants(lines: DataFrame) -> DataFrame:
    """How many names each key is published under, exactly and after folding, and the folded
    name with most records (ties to the smallest)."""
    recs = complaint_records(lines, []).where(F.col("key").isNotNull() & F.col("instituicao_financeira").isNotNull())
    per_exact = recs.groupBy("key", "instituicao_financeira").agg(F.count(F.lit(1)).alias("n"))
    per_exact = per_exact.withColumn("folded", fold_name(F.col("instituicao_financeira")))
    per_folded = per_exact.groupBy("key", "folded").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_exact"))
    return per_folded.groupBy("key").agg(
        F.sum("n_exact").alias("n_exact"),
        F.count(F.lit(1)).alias("n_folded"),
        F.min_by("folded", F.struct((-F.col("n")).alias("neg_n"), F.col("folded"))).alias("top_name"),
    )


def category_share_per_quarter(lines: DataFrame) -> DataFrame:
    """Each category's share of the quarter's complaints (NULL totals count 0)."""
    recs = keyed_quarters(lines, ["total"])
    per_cat = recs.groupBy("year", "quarter", "categoria").agg(F.sum(F.coalesce("total", F.lit(0))).alias("total"))
    quarter_sum = F.sum("total").over(Window.partitionBy("year", "quarter"))
    share = F.when(quarter_sum != 0, F.col("total") / quarter_sum)
    return per_cat.select("year", "quarter", "categoria", F.col("total").cast("long"), share.cast("double").alias("share"))


def institution_activity_span(lines: DataFrame) -> DataFrame:
    """First and last quarter of each institution and the quarters missed in between."""
    recs = keyed_quarters(lines, [])
    per_key = recs.groupBy("key").agg(
        F.min("qidx").alias("first"), F.max("qidx").alias("last"), F.count_distinct("qidx").alias("n_quarters")
    )
    first, last = _year_quarter(F.col("first")), _year_quarter(F.col("last"))
    return per_key.select(
        "key",
        first[0].alias("first_year"),
        first[1].alias("first_quarter"),
        last[0].alias("last_year"),
        last[1].alias("last_quarter"),
        "n_quarters",
        (F.col("last") - F.col("first") + 1 - F.col("n_quarters")).cast("long").alias("n_gaps"),
    )


def approx_distinct_institutions(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct institutions per quarter (mergeable sketches)."""
    recs = keyed_quarters(lines, [])
    return recs.groupBy("year", "quarter").agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_institutions"))


def approx_complaint_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of institutions' quarterly totals."""
    totals = quarter_totals(lines)
    pct = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = totals.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("n_institutions"), pct.alias("p"))
    return agg.select(
        "year", "quarter", "n_institutions", *[F.col("p")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitter_institutions(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys that alone hold at least ``min_share`` of all keyed complaint records."""
    keyed = complaint_records(lines, []).where(F.col("key").isNotNull())
    n_all = keyed.select(F.count(F.lit(1))).scalar()
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"))
    return per_key.where(F.col("n_records") / n_all >= F.lit(min_share)).select(
        "key", "n_records", (F.col("n_records") / n_all).cast("double").alias("share")
    )


def complaint_spike_flags(lines: DataFrame, min_other: int = 4, n_sd: float = 3.0) -> DataFrame:
    """Quarters whose total exceeds the mean of the key's other quarters by ``n_sd``
    population standard deviations (with at least ``min_other`` other quarters)."""
    # Sums of whole numbers stay exact in decimals; in doubles, large squares would cancel.
    exact = F.col("total").cast("decimal(18,0)")
    per_key = Window.partitionBy("key")
    stats = quarter_totals(lines).select(
        "key", "year", "quarter", "total",
        (F.count(F.lit(1)).over(per_key) - 1).alias("n"),
        (F.sum(exact).over(per_key) - exact).alias("s"),
        (F.sum(exact * exact).over(per_key) - exact * exact).alias("q"),
    )
    spread = F.col("n").cast("decimal(10,0)") * F.col("q") - F.col("s") * F.col("s")
    flagged = stats.where(F.col("n") >= min_other).select(
        "key", "year", "quarter", "total",
        (F.col("s").cast("double") / F.col("n")).alias("mean"),
        (F.sqrt(spread.cast("double")) / F.col("n")).alias("sd"),
    )
    return flagged.where(F.col("total") > F.col("mean") + F.lit(n_sd) * F.col("sd"))


def customer_count_consistency(lines: DataFrame) -> DataFrame:
    """Records whose total customers is below the larger of CCS and SCR or above their sum."""
    recs = complaint_records(lines, ["customers", "ccs", "scr"])
    complete = recs.where(F.col("customers").isNotNull() & F.col("ccs").isNotNull() & F.col("scr").isNotNull())
    bad = (F.col("customers") < F.greatest("ccs", "scr")) | (F.col("customers") > F.col("ccs") + F.col("scr"))
    return complete.where(bad).select("file_path", "line_no", "ccs", "scr", F.col("customers").alias("total_customers"))


def complaint_total_mismatch(lines: DataFrame) -> DataFrame:
    """Records whose total differs from the sum of its three parts."""
    recs = complaint_records(lines, ["upheld", "regulated_other", "unregulated", "total"])
    parts = ["upheld", "regulated_other", "unregulated", "total"]
    complete = recs.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in parts]))
    parts_sum = F.col("upheld") + F.col("regulated_other") + F.col("unregulated")
    out = complete.select("file_path", "line_no", "key", parts_sum.alias("parts_sum"), "total")
    return out.where(F.col("total") != F.col("parts_sum")).withColumn("difference", F.col("total") - F.col("parts_sum"))


def indice_mismatch(lines: DataFrame) -> DataFrame:
    """Records whose published index (decimal comma) differs by more than 0.01 from upheld
    complaints per million customers, rounded half up to two decimals."""
    recs = complaint_records(lines, ["upheld", "customers"])
    text = strip_whitespace(F.col("indice"))
    parsed = F.when(text.rlike(r"^[+-]?[0-9]+(,[0-9]+)?\z"), F.replace(text, F.lit(","), F.lit(".")).try_cast("decimal(38,18)"))
    # Hundredths, rounded half up once, in whole numbers: floor(a / b + 1/2) is (2a + b) div 2b.
    hundredths = F.expr("(abs(cast(upheld AS decimal(19,0))) * 200000000 + customers) div (2 * cast(customers AS decimal(19,0)))")
    expected = F.when(F.col("customers") > 0, (hundredths * F.signum("upheld").cast("int")).cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)"))
    out = recs.select("file_path", "line_no", parsed.alias("indice_value"), expected.cast("decimal(20,2)").alias("expected"))
    differs = F.abs(F.col("indice_value") - F.col("expected")) > F.lit(0.01).cast("decimal(2,2)")
    return out.where(differs).withColumn("indice_value", F.col("indice_value").cast("decimal(20,2)"))


def invalid_key_report(lines: DataFrame) -> DataFrame:
    """Join keys that are not exactly eight ASCII digits after the key rule."""
    recs = complaint_records(lines, []).where(F.col("key").isNotNull() & ~F.col("key").rlike(r"^[0-9]{8}\z"))
    return recs.groupBy("key").agg(F.count(F.lit(1)).alias("n_records"), F.min("cnpj_if").alias("min_raw"))


def orphan_complaints(lines: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Complaint keys that the bank registry does not know."""
    known = registry_keys(bank_lines).where(F.col("cnpj_key").isNotNull()).select("cnpj_key").distinct()
    per_key = complaint_records(lines, ["total"]).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("total").alias("total_complaints"),
        F.count_distinct("instituicao_financeira").alias("n_names"),
    )
    return per_key.join(known, per_key["key"] == known["cnpj_key"], "left_anti")


def banks_without_complaints(lines: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Registered bank keys with no complaint record at all."""
    keys = complaint_records(lines, []).where(F.col("key").isNotNull()).select("key").distinct()
    registry = registry_keys(bank_lines).where(F.col("cnpj_key").isNotNull())
    alone = registry.join(keys, registry["cnpj_key"] == keys["key"], "left_anti")
    return alone.groupBy(F.col("cnpj_key").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("n_registry_records"), F.min("nome").alias("min_nome")
    )


def mojibake_names(lines: DataFrame) -> DataFrame:
    """Institution names whose accents were decoded twice, with the repaired text: the name's
    characters taken as Latin-1 bytes and decoded as UTF-8 (NULL when impossible)."""
    names = lines.where(F.col("instituicao_financeira").rlike("Ã[\\x{80}-\\x{BF}]"))
    per_name = names.groupBy(F.col("instituicao_financeira").alias("name")).agg(F.count(F.lit(1)).alias("n_records"))
    latin1 = ~F.col("name").rlike("[^\\x{00}-\\x{FF}]")
    as_utf8 = F.encode(F.col("name"), "ISO-8859-1").cast("string")
    repaired = F.when(latin1, F.when(F.is_valid_utf8(as_utf8), as_utf8))
    return per_name.select("name", "n_records", repaired.alias("repaired"))


def institution_name(c) -> F.Column:
    """A folded name without a closing '(CONGLOMERADO)'; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(fold_name(c), r" ?\(CONGLOMERADO\)\z", ""), F.lit(""))


def keyless_complaint_resolution(lines: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """For every complaint without a key, the institution that goes by its name, if only one does.

    Names are those of complaints that have a key and those of the bank registry."""
    named = complaint_records(lines, []).withColumn("name", institution_name(null_tokens_to_null("instituicao_financeira")))
    banks = registry_keys(bank_lines).where("cnpj_key IS NOT NULL").select(F.col("cnpj_key").alias("key"), institution_name(F.col("nome")).alias("name"))
    known = named.where("key IS NOT NULL").select("key", "name").union(banks).where("name IS NOT NULL").distinct()
    candidates = known.groupBy("name").agg(F.count("*").alias("n"), F.min("key").alias("only_key"))
    candidates = candidates.withColumn("resolved_key", F.when(F.col("n") == 1, F.col("only_key")))
    registered = banks.select(F.col("key").alias("resolved_key"), F.lit(True).alias("known")).distinct()
    found = named.where("key IS NULL").join(candidates.join(registered, "resolved_key", "left"), "name", "left")
    return found.select(
        "file_path", "line_no", "name", F.coalesce("n", F.lit(0)).alias("n_candidates"), "resolved_key", F.coalesce("known", F.lit(False)).alias("registered")
    )


def report_quarter_freshness(files: DataFrame, bank_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """For each UTC date on which files landed: all files so far, the latest quarter that a report
    built at its end includes, and how many files hold complaints of that quarter.

    A complaint enters the report when both its file and the first one naming its bank have landed."""
    day = F.expr("date_from_unix_date(cast(unix_micros(landed_at) div 86400000000 AS int))")
    landed = files.groupBy("file_path").agg(F.min(day).alias("day"))
    banks = registry_keys(bank_lines).join(landed, "file_path").groupBy(F.col("cnpj_key").alias("key")).agg(F.min("day").alias("known"))
    seen = keyed_quarters(lines, []).select("file_path", "key", "qidx").distinct().join(banks, "key").join(landed, "file_path")
    seen = seen.groupBy("file_path", "qidx").agg(F.min(F.greatest("day", "known")).alias("day"))
    counts = seen.groupBy("qidx", "day").agg(F.count("*").alias("n"))
    n_so_far = F.sum("n").over(Window.partitionBy("qidx").orderBy("day"))
    latest = counts.select("day", F.struct("qidx", n_so_far.alias("n_files")).alias("latest")).groupBy("day").agg(F.max("latest").alias("latest"))
    # One row a date from here on, so a single task can take them all.
    so_far = Window.orderBy("day")
    builds = landed.groupBy("day").agg(F.count("*").alias("n")).join(latest, "day", "left").select(
        F.col("day").alias("build_date"), F.sum("n").over(so_far).alias("n_files"), F.max("latest").over(so_far).alias("latest")
    )
    return builds.select("build_date", "n_files", *_year_quarter(F.col("latest.qidx")), F.coalesce("latest.n_files", F.lit(0)).alias("n_quarter_files"))


# --- reference SQL (DuckDB, over the record tables registered as views) ---------------------

_QUARTER_TOTALS = f"(SELECT key, year, quarter, qidx, sum(total) AS total FROM {_KQ} GROUP BY ALL HAVING sum(total) IS NOT NULL)"

COMPLAINTS_PER_BANK_QUARTER_SQL = f"""
SELECT key, year, quarter, count(*) AS n_records, sum(upheld) AS upheld, sum(regulated_other) AS regulated_other,
       sum(unregulated) AS unregulated, sum(total) AS total
FROM {_KQ} GROUP BY key, year, quarter"""

QUARTERLY_BANK_RANKING_SQL = f"""
WITH g AS (SELECT year, quarter, categoria, key, sum(upheld) AS upheld, sum(customers) AS customers
           FROM {_KQ} WHERE categoria IS NOT NULL GROUP BY ALL),
s AS (SELECT *, upheld / customers * 1000000.0 AS idx FROM g WHERE upheld IS NOT NULL AND customers > 0)
SELECT year, quarter, categoria, key, upheld, customers, idx,
       CAST(dense_rank() OVER (PARTITION BY year, quarter, categoria ORDER BY idx DESC) AS INTEGER) AS rank
FROM s"""

TOP_BANKS_BY_COMPLAINTS_SQL = f"""
SELECT year, quarter, position, key, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY total DESC, key ASC) AS INTEGER) AS position
  FROM {_QUARTER_TOTALS}) WHERE position <= 10"""

QUARTER_OVER_QUARTER_CHANGE_SQL = f"""
SELECT a.key, a.year, a.quarter, a.total, b.total AS previous_total, a.total - b.total AS change,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) / b.total * 100.0 END AS pct_change
FROM {_QUARTER_TOTALS} a LEFT JOIN {_QUARTER_TOTALS} b ON a.key = b.key AND b.qidx = a.qidx - 1"""

ROLLING_FOUR_QUARTER_COMPLAINTS_SQL = f"""
WITH t AS (SELECT key, year, quarter, qidx, coalesce(sum(total), 0) AS total FROM {_KQ} GROUP BY ALL)
SELECT a.key, a.year, a.quarter, CAST(a.total AS BIGINT) AS total, CAST(sum(b.total) AS BIGINT) AS rolling_total,
       CAST(count(*) AS INTEGER) AS n_quarters
FROM t a JOIN t b ON a.key = b.key AND b.qidx BETWEEN a.qidx - 3 AND a.qidx
GROUP BY a.key, a.year, a.quarter, a.total"""

SEGMENT_QUARTER_SUMMARY_SQL = f"""
WITH seg AS (SELECT cnpj_key, min(NULLIF(segmento, '')) AS segment FROM {_REG} WHERE cnpj_key IS NOT NULL GROUP BY cnpj_key)
SELECT seg.segment, r.year, r.quarter, count(DISTINCT r.key) AS n_institutions, count(*) AS n_records, sum(r.total) AS total
FROM {_KQ} r LEFT JOIN seg ON r.key = seg.cnpj_key GROUP BY seg.segment, r.year, r.quarter"""

COMPLAINT_ROLLUP_SQL = f"""
SELECT year, quarter, categoria,
       CAST(CASE grouping(year, quarter, categoria) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(*) AS n_records, sum(total) AS total
FROM {_KQ} GROUP BY ROLLUP (year, quarter, categoria)"""

COMPLAINTS_QUARTER_PIVOT_SQL = f"""
SELECT key, year, sum(CASE WHEN quarter = 1 THEN total END) AS q1, sum(CASE WHEN quarter = 2 THEN total END) AS q2,
       sum(CASE WHEN quarter = 3 THEN total END) AS q3, sum(CASE WHEN quarter = 4 THEN total END) AS q4,
       sum(total) AS year_total
FROM {_KQ} GROUP BY key, year"""

_SPACED = f"regexp_replace(instituicao_financeira, '{_WS}+', ' ', 'g')"
_FOLDED = f"upper({_strip(_SPACED)})"

INSTITUTION_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT key, instituicao_financeira, {_FOLDED} AS folded FROM {_RECS}
           WHERE key IS NOT NULL AND instituicao_financeira IS NOT NULL),
f AS (SELECT key, folded, count(*) AS n FROM r GROUP BY key, folded),
top AS (SELECT key, folded AS top_name FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY n DESC, folded ASC) AS rn FROM f) WHERE rn = 1)
SELECT r.key, count(DISTINCT r.instituicao_financeira) AS n_exact, count(DISTINCT r.folded) AS n_folded, any_value(top.top_name) AS top_name
FROM r JOIN top ON r.key = top.key GROUP BY r.key"""

CATEGORY_SHARE_PER_QUARTER_SQL = f"""
WITH c AS (SELECT year, quarter, categoria, CAST(sum(coalesce(total, 0)) AS BIGINT) AS total FROM {_KQ} GROUP BY ALL)
SELECT year, quarter, categoria, total,
       CASE WHEN sum(total) OVER (PARTITION BY year, quarter) <> 0 THEN total / sum(total) OVER (PARTITION BY year, quarter) END AS share
FROM c"""

INSTITUTION_ACTIVITY_SPAN_SQL = f"""
WITH k AS (SELECT key, min(qidx) AS f, max(qidx) AS l, count(DISTINCT qidx) AS n FROM {_KQ} GROUP BY key)
SELECT key, CAST(f // 4 AS INTEGER) AS first_year, CAST(f % 4 + 1 AS INTEGER) AS first_quarter,
       CAST(l // 4 AS INTEGER) AS last_year, CAST(l % 4 + 1 AS INTEGER) AS last_quarter,
       n AS n_quarters, CAST(l - f + 1 - n AS BIGINT) AS n_gaps
FROM k"""

HEAVY_HITTER_INSTITUTIONS_SQL = f"""
WITH r AS (SELECT key FROM {_RECS} WHERE key IS NOT NULL),
k AS (SELECT key, count(*) AS n_records FROM r GROUP BY key)
SELECT key, n_records, n_records / (SELECT count(*) FROM r) AS share FROM k
WHERE n_records >= 0.01 * (SELECT count(*) FROM r)"""

COMPLAINT_SPIKE_FLAGS_SQL = f"""
WITH t AS {_QUARTER_TOTALS},
o AS (SELECT a.key, a.year, a.quarter, a.total, count(b.total) AS n_other, avg(b.total) AS mean, stddev_pop(b.total) AS sd
      FROM t a JOIN t b ON a.key = b.key AND b.qidx <> a.qidx GROUP BY a.key, a.year, a.quarter, a.total)
SELECT key, year, quarter, total, mean, sd FROM o WHERE n_other >= 4 AND total > mean + 3 * sd"""

CUSTOMER_COUNT_CONSISTENCY_SQL = f"""
SELECT file_path, line_no, ccs, scr, customers AS total_customers FROM {_RECS}
WHERE customers IS NOT NULL AND ccs IS NOT NULL AND scr IS NOT NULL
  AND (customers < greatest(ccs, scr) OR customers > ccs + scr)"""

COMPLAINT_TOTAL_MISMATCH_SQL = f"""
SELECT file_path, line_no, key, upheld + regulated_other + unregulated AS parts_sum, total,
       total - (upheld + regulated_other + unregulated) AS difference
FROM {_RECS}
WHERE upheld IS NOT NULL AND regulated_other IS NOT NULL AND unregulated IS NOT NULL AND total IS NOT NULL
  AND total <> upheld + regulated_other + unregulated"""

_INDICE = _strip("indice")
INDICE_MISMATCH_SQL = f"""
WITH r AS (SELECT file_path, line_no,
    CASE WHEN regexp_full_match({_INDICE}, '[+-]?[0-9]+(,[0-9]+)?') THEN CAST(replace({_INDICE}, ',', '.') AS DECIMAL(38,18)) END AS indice,
    CASE WHEN customers > 0 THEN CAST(sign(upheld) * ((abs(CAST(upheld AS HUGEINT)) * 200000000 + customers) // (2 * CAST(customers AS HUGEINT))) AS DECIMAL(20,0))
      * CAST(0.01 AS DECIMAL(2,2)) END AS expected
  FROM {_RECS})
SELECT file_path, line_no, CAST(indice AS DECIMAL(20,2)) AS indice_value, CAST(expected AS DECIMAL(20,2)) AS expected
FROM r WHERE abs(indice - expected) > 0.01"""

INVALID_KEY_REPORT_SQL = f"""
SELECT key, count(*) AS n_records, min(cnpj_if) AS min_raw FROM {_RECS}
WHERE key IS NOT NULL AND NOT regexp_full_match(key, '[0-9]{{8}}') GROUP BY key"""

ORPHAN_COMPLAINTS_SQL = f"""
SELECT key, count(*) AS n_records, sum(total) AS total_complaints, count(DISTINCT instituicao_financeira) AS n_names
FROM {_RECS} WHERE key IS NOT NULL AND key NOT IN (SELECT cnpj_key FROM {_REG} WHERE cnpj_key IS NOT NULL)
GROUP BY key"""

BANKS_WITHOUT_COMPLAINTS_SQL = f"""
SELECT cnpj_key AS cnpj, count(*) AS n_registry_records, min(nome) AS min_nome FROM {_REG}
WHERE cnpj_key IS NOT NULL AND cnpj_key NOT IN (SELECT key FROM {_RECS} WHERE key IS NOT NULL)
GROUP BY cnpj_key"""

APPROX_DISTINCT_INSTITUTIONS_SQL = f"""
SELECT year, quarter, CAST(count(DISTINCT key) AS DOUBLE) AS est_institutions FROM {_KQ} GROUP BY year, quarter"""


def _institution_name_sql(x: str) -> str:
    folded = "upper(" + _strip(f"regexp_replace({x}, '{_WS}+', ' ', 'g')") + ")"
    return f"NULLIF(regexp_replace({folded}, ' ?\\(CONGLOMERADO\\)$', ''), '')"


_KNOWN_NAME = f"CASE WHEN instituicao_financeira NOT IN {TOKENS_SQL} THEN instituicao_financeira END"
KEYLESS_COMPLAINT_RESOLUTION_SQL = f"""
WITH c AS (SELECT file_path, line_no, key, {_institution_name_sql(_KNOWN_NAME)} AS name FROM {_RECS}),
b AS (SELECT cnpj_key AS key, {_institution_name_sql('nome')} AS name FROM {_REG} WHERE cnpj_key IS NOT NULL),
n AS (SELECT name, count(DISTINCT key) AS n, min(key) AS key FROM (SELECT key, name FROM c UNION ALL SELECT key, name FROM b)
      WHERE key IS NOT NULL AND name IS NOT NULL GROUP BY name)
SELECT file_path, line_no, c.name, coalesce(n, 0) AS n_candidates, CASE WHEN n = 1 THEN n.key END AS resolved_key,
       coalesce(n = 1 AND n.key IN (SELECT key FROM b), false) AS registered
FROM c LEFT JOIN n ON c.name = n.name WHERE c.key IS NULL"""

REPORT_QUARTER_FRESHNESS_SQL = f"""
WITH f AS (SELECT file_path, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM source_files),
b AS (SELECT cnpj_key, min(day) AS known FROM {_REG} JOIN f USING (file_path) WHERE cnpj_key IS NOT NULL GROUP BY cnpj_key),
q AS (SELECT DISTINCT file_path, qidx, greatest(day, known) AS since FROM {_KQ} JOIN b ON key = cnpj_key JOIN f USING (file_path)),
l AS (SELECT d.day, max(qidx) AS latest FROM (SELECT DISTINCT day FROM f) d LEFT JOIN q ON since <= d.day GROUP BY d.day)
SELECT l.day AS build_date, (SELECT count(*) FROM f WHERE f.day <= l.day) AS n_files, latest // 4 AS year, latest % 4 + 1 AS quarter,
       (SELECT count(DISTINCT file_path) FROM q WHERE qidx = latest AND since <= l.day) AS n_quarter_files
FROM l"""

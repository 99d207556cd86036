"""Operational reports over the stored history and the landed feeds.

* ``indicator_history``: how each indicator moved through the stored runs.
* ``severity_drift``: per feed and run, the severity mix and mean score
  against the feed's previous run, to catch feed or scoring drift.
* ``feed_freshness``: per feed, how recent the landed pages and the
  indicators in them are, and how many indicator times could not be read.
* ``watchlist_coverage``: per watchlist type, how many watched entries the
  verdict lookups answered.
* ``corroborated_indicators``: indicators that several feeds report, and how
  far the feeds agree on their severity.
* ``vendor_exposure``: per vendor, its current vulnerabilities and products.

All are aggregations with partial (map-side) combine; the per-run window in
``severity_drift`` runs over the already aggregated (feed, run) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ioclake.functions.scores import SEVERITIES, no_nan, round_half_even
from ioclake.functions.text import comparable
from ioclake.functions.times import parse_iso_utc
from ioclake.operators.flatten import nvd_label, nvd_metric, nvd_score, vulnerable_products, watchlist_pairs
from ioclake.operators.normalize import NORMALIZE_NVD_SQL, UNION_FEEDS_SQL, nvd_severity


def indicator_history(history: DataFrame) -> DataFrame:
    """Per (source, indicator_value): first and last run, runs seen, rows, top score, severities."""
    return history.groupBy("source", "indicator_value").agg(
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
        F.count_distinct("run_id").alias("runs_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.max(no_nan(F.col("severity_score"))).alias("max_score"),
        F.count_distinct("severity").alias("severities"),
    )


def severity_drift(history: DataFrame) -> DataFrame:
    """Per (source, run_id): rows, critical and high shares, mean score, and their change since the previous run."""
    per_run = history.groupBy("source", "run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("severity") == "critical") / F.count(F.lit(1))).alias("critical_share"),
        (F.count_if(F.col("severity") == "high") / F.count(F.lit(1))).alias("high_share"),
        F.avg(no_nan(F.col("severity_score"))).alias("mean_score"),
    )
    previous = Window.partitionBy("source").orderBy("run_id")
    return per_run.select(
        "source", "run_id", "rows",
        round_half_even(F.col("critical_share"), 4).alias("critical_share"),
        round_half_even(F.col("high_share"), 4).alias("high_share"),
        round_half_even(F.col("mean_score"), 4).alias("mean_score"),
        round_half_even(F.col("critical_share") - F.lag("critical_share").over(previous), 4)
        .alias("critical_share_change"),
        round_half_even(F.col("mean_score") - F.lag("mean_score").over(previous), 4)
        .alias("mean_score_change"),
    )


def feed_freshness(unified: DataFrame, landed: DataFrame) -> DataFrame:
    """Per feed: landed pages and newest landing, indicator rows, newest indicator time, unread times.

    ``landed`` holds (source, fetched_at) of every landed row.
    """
    pages = landed.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("newest_landing")
    )
    rows = unified.groupBy("source").agg(
        F.count(F.lit(1)).alias("indicator_rows"),
        F.max("last_seen").alias("newest_seen"),
        F.count_if(F.col("last_seen").isNull()).alias("unread_times"),
    )
    return pages.join(rows, "source", "left").select(
        "source", "pages", "newest_landing",
        F.coalesce("indicator_rows", F.lit(0)).alias("indicator_rows"),
        "newest_seen",
        F.coalesce("unread_times", F.lit(0)).alias("unread_times"),
    )


def watchlist_coverage(lookups: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist type: distinct entries, entries answered by a lookup, entries missed, answers."""
    answers = lookups.filter(F.col("data").isNotNull()).groupBy(F.col("data.id").alias("indicator")).agg(
        F.count(F.lit(1)).alias("answers")
    )
    entries = watchlist_pairs(watchlist).join(answers, "indicator", "left")
    return entries.groupBy("indicator_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("answers").alias("answered"),
        F.count_if(F.col("answers").isNull()).alias("missed"),
        F.coalesce(F.sum("answers"), F.lit(0)).alias("answers"),
    )


def corroborated_indicators(history: DataFrame) -> DataFrame:
    """Indicators that two or more feeds report: feeds, runs, top score and range of severities.

    Values are compared without white space at their edges and, but for URLs,
    without regard to ASCII case.
    """
    indicator = comparable(F.col("indicator_value"), F.col("indicator_type") == "url")
    levels = F.array(*map(F.lit, SEVERITIES))
    level = F.nullif(F.array_position(levels, F.col("severity")), F.lit(0)).cast("int")
    found = (
        history.withColumn("indicator", indicator).filter(F.col("indicator") != "")
        .groupBy("indicator").agg(
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.count_distinct("run_id").alias("runs"),
            F.max(no_nan(F.col("severity_score"))).alias("max_score"),
            F.min(level).alias("lowest"), F.max(level).alias("highest"),
            F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
        )
    )
    return found.filter(F.size("sources") > 1).select(
        "indicator", "sources", "runs", "max_score",
        F.get(levels, F.col("lowest") - 1).alias("lowest_severity"),
        F.get(levels, F.col("highest") - 1).alias("highest_severity"), "first_run", "last_run",
    )


def latest_vulnerabilities(items: DataFrame, cve_id: Column) -> DataFrame:
    """The latest landed record of each vulnerability: ``cve_id, cve``, its severity and score."""
    newest = Window.partitionBy("cve_id").orderBy(
        F.desc_nulls_last(parse_iso_utc(F.col("cve.lastModified"))), F.desc("ingest_seq")
    )
    metric = nvd_metric(F.col("cve"))
    score = round_half_even(no_nan(nvd_score(F.col("metric")).cast("double")), 2)
    return (
        items.withColumn("cve_id", cve_id).filter(F.col("cve_id").isNotNull())
        .withColumn("version", F.row_number().over(newest)).filter("version = 1")
        .select("cve_id", "cve", metric.alias("metric"))
        .select("cve_id", "cve", nvd_severity(nvd_label(F.col("metric")), score).alias("severity"), score.alias("score"))
    )


def affected_products(cve: Column) -> Column:
    """The distinct (vendor, product) pairs of a record's vulnerable products.

    They are the fourth and fifth field of a product criterion; both must be named.
    """
    criteria = F.filter(vulnerable_products(cve), lambda c: c.startswith("cpe:2.3:"))
    fields = F.transform(criteria, lambda c: F.split(c, r"(?<!\\):"))
    products = F.array_distinct(F.transform(
        fields, lambda f: F.struct(F.get(f, F.lit(3)).alias("vendor"), F.get(f, F.lit(4)).alias("product"))
    ))
    return F.filter(products, lambda p: (p.vendor != "") & (p["product"] != ""))


def vendor_exposure(items: DataFrame) -> DataFrame:
    """Per vendor: affected products, current vulnerabilities, critical and high ones, top score.

    The latest landed version of each vulnerability counts.
    """
    affected = (
        latest_vulnerabilities(items, F.col("cve.id"))
        .select("severity", "score", affected_products(F.col("cve")).alias("products"))
        .select("severity", "score", "products", F.posexplode("products").alias("place", "affected"))
    )
    # A vulnerability counts once for a vendor: with the first of its products.
    first = F.array_position("products.vendor", F.col("affected.vendor")) == F.col("place") + 1
    return affected.withColumn("first", first).groupBy(F.col("affected.vendor").alias("vendor")).agg(
        F.count_distinct("affected.product").alias("products"),
        F.count_if("first").alias("cves"),
        F.count_if(F.col("first") & (F.col("severity") == "critical")).alias("critical"),
        F.count_if(F.col("first") & (F.col("severity") == "high")).alias("high"),
        F.max("score").alias("max_score"),
    )


# ------------------------------------------------------------ reference SQL
# The reports stated in SQL (DuckDB dialect), used by the tests as an
# independent statement of each result.

_SCORE = "CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END"

INDICATOR_HISTORY_SQL = f"""
SELECT source, indicator_value, min(run_id) AS first_run, max(run_id) AS last_run,
       count(DISTINCT run_id) AS runs_seen, count(*) AS rows, max({_SCORE}) AS max_score,
       count(DISTINCT severity) AS severities
FROM threat_history GROUP BY source, indicator_value
"""

SEVERITY_DRIFT_SQL = f"""
WITH r AS (
  SELECT source, run_id, count(*) AS rows,
         count(*) FILTER (WHERE severity = 'critical') / count(*) AS critical_share,
         count(*) FILTER (WHERE severity = 'high') / count(*) AS high_share,
         avg({_SCORE}) AS mean_score
  FROM threat_history GROUP BY source, run_id)
SELECT source, run_id, rows, round_even(critical_share, 4) AS critical_share,
       round_even(high_share, 4) AS high_share, round_even(mean_score, 4) AS mean_score,
       round_even(critical_share - lag(critical_share) OVER w, 4) AS critical_share_change,
       round_even(mean_score - lag(mean_score) OVER w, 4) AS mean_score_change
FROM r WINDOW w AS (PARTITION BY source ORDER BY run_id)
"""

FEED_FRESHNESS_SQL = f"""
WITH landed AS (
  SELECT 'abuseipdb' AS source, fetched_at FROM abuse_pages
  UNION ALL SELECT 'otx', fetched_at FROM otx_pages
  UNION ALL SELECT 'virustotal', fetched_at FROM vt_lookups
  UNION ALL SELECT 'nvd', fetched_at FROM cve_items),
pages AS (SELECT source, count(*) AS pages, timezone('UTC', max(fetched_at)) AS newest_landing
          FROM landed GROUP BY source),
u AS (SELECT source, count(*) AS indicator_rows, max(last_seen) AS newest_seen,
             count(*) FILTER (WHERE last_seen IS NULL) AS unread_times
      FROM ({UNION_FEEDS_SQL}) GROUP BY source)
SELECT p.source, p.pages, p.newest_landing, coalesce(u.indicator_rows, 0) AS indicator_rows,
       u.newest_seen, coalesce(u.unread_times, 0) AS unread_times
FROM pages p LEFT JOIN u ON p.source = u.source
"""

WATCHLIST_COVERAGE_SQL = """
WITH answers AS (SELECT data.id AS indicator, count(*) AS answers FROM vt_lookups
                 WHERE data IS NOT NULL GROUP BY 1),
entries AS (SELECT DISTINCT indicator, indicator_type FROM watchlist)
SELECT e.indicator_type, count(*) AS entries, count(a.answers) AS answered,
       count(*) FILTER (WHERE a.answers IS NULL) AS missed, coalesce(sum(a.answers), 0) AS answers
FROM entries e LEFT JOIN answers a ON e.indicator = a.indicator GROUP BY e.indicator_type
"""

_EDGES_SQL = r"regexp_replace({}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

CORROBORATED_INDICATORS_SQL = f"""
WITH h AS (
  SELECT *, CASE WHEN indicator_type = 'url' THEN {_EDGES_SQL.format('indicator_value')}
                 ELSE {_LOWER_SQL.format(_EDGES_SQL.format('indicator_value'))} END AS indicator,
         nullif(list_position(['info', 'low', 'medium', 'high', 'critical'], severity), 0) AS level
  FROM threat_history)
SELECT indicator, list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)) AS sources,
       count(DISTINCT run_id) AS runs, max({_SCORE}) AS max_score,
       ['info', 'low', 'medium', 'high', 'critical'][min(level)] AS lowest_severity,
       ['info', 'low', 'medium', 'high', 'critical'][max(level)] AS highest_severity,
       min(run_id) AS first_run, max(run_id) AS last_run
FROM h WHERE indicator <> '' GROUP BY indicator HAVING count(DISTINCT source) > 1
"""

VENDOR_EXPOSURE_SQL = rf"""
WITH latest AS (
  SELECT ingest_seq, severity, severity_score FROM ({NORMALIZE_NVD_SQL}) WHERE indicator_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator_value ORDER BY last_seen DESC NULLS LAST, ingest_seq DESC) = 1),
configs AS (SELECT ingest_seq, cve.id AS id, unnest(cve.configurations) AS c FROM cve_items),
nodes AS (SELECT ingest_seq, id, unnest(c.nodes) AS n FROM configs),
matches AS (SELECT ingest_seq, id, unnest(n.cpeMatch) AS m FROM nodes),
fields AS (
  SELECT ingest_seq, id, string_split(replace(m.criteria, '\:', chr(1)), ':') AS f
  FROM matches WHERE m.vulnerable AND starts_with(m.criteria, 'cpe:2.3:')),
affected AS (SELECT id, f[4] AS vendor, f[5] AS product, severity, severity_score AS score
             FROM fields JOIN latest USING (ingest_seq) WHERE f[4] <> '' AND f[5] <> '')
SELECT replace(vendor, chr(1), '\:') AS vendor, count(DISTINCT product) AS products, count(DISTINCT id) AS cves,
       count(DISTINCT id) FILTER (WHERE severity = 'critical') AS critical,
       count(DISTINCT id) FILTER (WHERE severity = 'high') AS high, max(score) AS max_score
FROM affected GROUP BY 1
"""

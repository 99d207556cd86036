"""Flatten landed feed responses into flat per-feed rows.

Each landed page (or lookup, or vulnerability record) is one row holding the
feed's nested response. Flattening is narrow: ``posexplode`` and struct access
run inside the scan's tasks, with no shuffle, and array positions become the
arrival order later steps rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.functions.scores import no_nan
from ioclake.functions.text import join_tags
from ioclake.functions.times import parse_iso_utc

# Pulse indicator types the threat-report feed keeps; the match is case-sensitive.
OTX_TYPES = ["IPv4", "domain", "URL", "FileHash-MD5", "FileHash-SHA256"]

# Text given to a vulnerability with no English description.
NO_DESCRIPTION = "No description available"
DESCRIPTION_CHARS = 300
PRODUCTS_KEPT = 3

OTX_COLUMNS = [
    "ingest_seq", "pulse_pos", "indicator_pos", "indicator", "indicator_type", "pulse_name",
    "pulse_id", "tags", "pulse_modified", "description",
]
VT_COLUMNS = [
    "ingest_seq", "indicator", "malicious_count", "suspicious_count", "harmless_count",
    "undetected_count", "reputation", "country", "as_owner", "tags", "last_analysis_date",
]


# ------------------------------------------------------------ IP reputation

def flatten_abuse(pages: DataFrame) -> DataFrame:
    """One row per reported IP of each page, API names mapped to snake case."""
    item = F.col("item")
    return pages.select("ingest_seq", F.posexplode("data").alias("item_pos", "item")).select(
        "ingest_seq",
        F.col("item_pos").cast("int").alias("item_pos"),
        item.ipAddress.alias("ip_address"),
        item.abuseConfidenceScore.alias("confidence_score"),
        item.countryCode.alias("country_code"),
        item.usageType.alias("usage_type"),
        item.isp.alias("isp"),
        item.domain.alias("domain"),
        item.totalReports.alias("total_reports"),
        item.lastReportedAt.alias("last_reported_at"),
        item.numDistinctUsers.alias("distinct_reporters"),
    )


def select_abuse(flat: DataFrame, min_confidence: int = 90, limit: int | None = None) -> DataFrame:
    """Reports with confidence at least ``min_confidence``; optionally the first ``limit``."""
    kept = flat.filter(F.col("confidence_score") >= min_confidence)
    if limit is not None:
        kept = kept.orderBy("ingest_seq", "item_pos").limit(limit)
    return kept


# ------------------------------------------------------------ pulse reports

def flatten_otx(pages: DataFrame) -> DataFrame:
    """One row per pulse indicator of a kept type.

    Besides the flat columns, ``page_pos`` is the indicator's position among
    all indicators of the page (pulses in order, every type counted), which is
    the arrival order within a page.
    """
    sizes = F.transform(
        F.col("results"),
        lambda p: F.when(p.indicators.isNull(), F.lit(0)).otherwise(F.size(p.indicators)),
    )
    pulses = pages.select(
        "ingest_seq",
        sizes.alias("sizes"),
        F.posexplode("results").alias("pulse_pos", "pulse"),
    ).withColumn(
        "first_pos",
        F.aggregate(F.slice("sizes", 1, F.col("pulse_pos")), F.lit(0), lambda acc, x: acc + x),
    )
    pulse = F.col("pulse")
    rows = pulses.select(
        "ingest_seq",
        "pulse_pos",
        "first_pos",
        pulse.id.alias("pulse_id"),
        pulse["name"].alias("pulse_name"),
        pulse.tags.alias("pulse_tags"),
        pulse.modified.alias("pulse_modified"),
        F.posexplode(pulse.indicators).alias("indicator_pos", "ind"),
    ).filter(F.col("ind.type").isin(*OTX_TYPES))
    return rows.select(
        "ingest_seq",
        F.col("pulse_pos").cast("int").alias("pulse_pos"),
        F.col("indicator_pos").cast("int").alias("indicator_pos"),
        F.coalesce(F.col("ind.indicator"), F.lit("")).alias("indicator"),
        F.col("ind.type").alias("indicator_type"),
        F.coalesce(F.col("pulse_name"), F.lit("unknown")).alias("pulse_name"),
        F.coalesce(F.col("pulse_id"), F.lit("")).alias("pulse_id"),
        join_tags(F.col("pulse_tags")).alias("tags"),
        F.coalesce(F.col("pulse_modified"), F.lit("")).alias("pulse_modified"),
        F.coalesce(F.col("ind.description"), F.lit("")).alias("description"),
        (F.col("first_pos") + F.col("indicator_pos")).cast("int").alias("page_pos"),
    )


# ---------------------------------------------------------- verdict lookups

def flatten_vt(lookups: DataFrame) -> DataFrame:
    """One row per answered lookup; missing counts are 0 and missing text is ""."""
    attrs = F.col("data.attributes")
    stats = attrs.last_analysis_stats

    def count(name: str) -> Column:
        return F.coalesce(stats[name], F.lit(0)).alias(f"{name}_count")

    return lookups.filter(F.col("data").isNotNull()).select(
        "ingest_seq",
        F.col("data.id").alias("indicator"),
        count("malicious"),
        count("suspicious"),
        count("harmless"),
        count("undetected"),
        F.coalesce(attrs.reputation, F.lit(0)).alias("reputation"),
        F.coalesce(attrs.country, F.lit("")).alias("country"),
        F.coalesce(attrs.as_owner, F.lit("")).alias("as_owner"),
        join_tags(attrs.tags).alias("tags"),
        F.coalesce(attrs.last_analysis_date, F.lit("")).alias("last_analysis_date"),
    )


def watchlist_pairs(watchlist: DataFrame) -> DataFrame:
    """Distinct (indicator, indicator_type) entries of the watchlist."""
    return watchlist.select("indicator", "indicator_type").distinct()


def attach_watchlist(vt_flat: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Answered lookups of watched indicators, typed by the watchlist.

    Exact, case-sensitive match; an indicator listed with two types gives two
    rows. The watchlist is joined after de-duplication, so Spark can broadcast
    it when adaptive execution measures it small and shuffle otherwise.
    """
    pairs = watchlist_pairs(watchlist)
    return vt_flat.join(pairs, "indicator", "inner").select(*VT_COLUMNS, "indicator_type")


def watchlist_misses(lookups: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist entries that no answered lookup covers.

    Answered indicators are made distinct first (a partial aggregation), so an
    indicator looked up very often reaches the anti join once per task.
    """
    answered = lookups.filter(F.col("data").isNotNull()).select(
        F.col("data.id").alias("indicator")
    ).distinct()
    return watchlist_pairs(watchlist).join(answered, "indicator", "left_anti")


# --------------------------------------------------------- vulnerabilities

def nvd_description(cve: Column) -> Column:
    """First English description with a value, cut to 300 characters."""
    english = F.filter(cve.descriptions, lambda d: (d.lang == "en") & d.value.isNotNull())
    return F.coalesce(
        F.substring(F.get(english, 0).value, 1, DESCRIPTION_CHARS), F.lit(NO_DESCRIPTION)
    )


def nvd_metric(cve: Column) -> Column:
    """First entry of the newest non-empty metric list (v3.1, then v3.0, then v2)."""
    metrics = cve.metrics
    return (
        F.when(F.size(metrics.cvssMetricV31) > 0, F.get(metrics.cvssMetricV31, 0))
        .when(F.size(metrics.cvssMetricV30) > 0, F.get(metrics.cvssMetricV30, 0))
        .when(F.size(metrics.cvssMetricV2) > 0, F.get(metrics.cvssMetricV2, 0))
    )


def nvd_score(metric: Column) -> Column:
    return no_nan(metric.cvssData.baseScore)


def nvd_label(metric: Column) -> Column:
    own = metric.baseSeverity
    return F.when(own.isNotNull() & (own != ""), own).otherwise(metric.cvssData.baseSeverity)


def nvd_cwe(cve: Column) -> Column:
    """Every weakness value joined with ", ", repeats kept."""
    values = F.flatten(
        F.transform(
            F.coalesce(cve.weaknesses, F.array()),
            lambda w: F.transform(F.coalesce(w.description, F.array()), lambda d: d.value),
        )
    )
    return F.coalesce(F.array_join(values, ", "), F.lit(""))


def vulnerable_products(cve: Column) -> Column:
    """The criteria of all vulnerable products of a record, in order."""
    matches = F.flatten(
        F.transform(
            F.coalesce(cve.configurations, F.array()),
            lambda c: F.flatten(
                F.transform(F.coalesce(c.nodes, F.array()), lambda n: F.coalesce(n.cpeMatch, F.array()))
            ),
        )
    )
    vulnerable = F.filter(matches, lambda m: (m.vulnerable == F.lit(True)) & m.criteria.isNotNull())
    return F.transform(vulnerable, lambda m: m.criteria)


def nvd_products(cve: Column) -> Column:
    """The first three vulnerable product criteria joined with " | "."""
    first = F.slice(vulnerable_products(cve), 1, PRODUCTS_KEPT)
    return F.coalesce(F.array_join(first, " | "), F.lit(""))


def flatten_nvd(items: DataFrame) -> DataFrame:
    """One row per landed vulnerability record."""
    cve = F.col("cve")
    metric = F.col("metric")
    return items.select("ingest_seq", "cve", nvd_metric(cve).alias("metric")).select(
        "ingest_seq",
        cve.id.alias("cve_id"),
        cve.published.alias("published"),
        cve.lastModified.alias("last_modified"),
        cve.vulnStatus.alias("status"),
        nvd_description(cve).alias("description"),
        nvd_score(metric).alias("cvss_score"),
        nvd_label(metric).alias("cvss_severity"),
        nvd_cwe(cve).alias("cwe"),
        nvd_products(cve).alias("affected_products"),
    )


def recent_nvd(flat: DataFrame, as_of: Column, days: int = 7, limit: int | None = None) -> DataFrame:
    """Records modified in the ``days`` days up to ``as_of``, both ends included."""
    modified = parse_iso_utc(F.col("last_modified"))
    kept = flat.filter(
        modified.between(as_of - F.make_interval(days=F.lit(days)), as_of)
    )
    if limit is not None:
        kept = kept.orderBy("ingest_seq").limit(limit)
    return kept


# ------------------------------------------------------------ reference SQL
# The same flattening stated in SQL (DuckDB dialect) over the landed tables,
# used by the tests as an independent statement of each result.

# Run time of a batch over the tables: the newest landing time of any feed.
AS_OF_SQL = """
SELECT timezone('UTC', max(fetched_at)) AS as_of FROM (
  SELECT fetched_at FROM abuse_pages UNION ALL SELECT fetched_at FROM otx_pages
  UNION ALL SELECT fetched_at FROM vt_lookups UNION ALL SELECT fetched_at FROM cve_items)
"""

ABUSE_FLATTEN_SQL = """
SELECT ingest_seq, CAST(item_pos AS INTEGER) AS item_pos,
       item.ipAddress AS ip_address, item.abuseConfidenceScore AS confidence_score,
       item.countryCode AS country_code, item.usageType AS usage_type, item.isp AS isp,
       item.domain AS domain, item.totalReports AS total_reports,
       item.lastReportedAt AS last_reported_at, item.numDistinctUsers AS distinct_reporters
FROM (SELECT ingest_seq, unnest(range(len(data))) AS item_pos, unnest(data) AS item
      FROM abuse_pages WHERE len(data) > 0)
"""

ABUSE_SELECT_SQL = f"SELECT * FROM ({ABUSE_FLATTEN_SQL}) WHERE confidence_score >= 90"

OTX_FLATTEN_WITH_PAGE_POS_SQL = """
WITH pulses AS (
  SELECT ingest_seq, pulse_pos, pulse,
         coalesce(sum(coalesce(len(pulse.indicators), 0)) OVER (
           PARTITION BY ingest_seq ORDER BY pulse_pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_pos
  FROM (SELECT ingest_seq, unnest(range(len(results))) AS pulse_pos, unnest(results) AS pulse
        FROM otx_pages WHERE len(results) > 0)
), inds AS (
  SELECT ingest_seq, pulse_pos, first_pos, pulse, indicator_pos, ind
  FROM (SELECT ingest_seq, pulse_pos, first_pos, pulse,
               unnest(range(len(pulse.indicators))) AS indicator_pos,
               unnest(pulse.indicators) AS ind
        FROM pulses WHERE len(pulse.indicators) > 0)
)
SELECT ingest_seq, CAST(pulse_pos AS INTEGER) AS pulse_pos,
       CAST(indicator_pos AS INTEGER) AS indicator_pos,
       coalesce(ind.indicator, '') AS indicator, ind.type AS indicator_type,
       coalesce(pulse.name, 'unknown') AS pulse_name, coalesce(pulse.id, '') AS pulse_id,
       coalesce(list_aggregate(pulse.tags, 'string_agg', ', '), '') AS tags,
       coalesce(pulse.modified, '') AS pulse_modified,
       coalesce(ind.description, '') AS description,
       CAST(first_pos + indicator_pos AS INTEGER) AS page_pos
FROM inds
WHERE ind.type IN ('IPv4', 'domain', 'URL', 'FileHash-MD5', 'FileHash-SHA256')
"""

OTX_FLATTEN_SQL = f"""
SELECT ingest_seq, pulse_pos, indicator_pos, indicator, indicator_type, pulse_name, pulse_id,
       tags, pulse_modified, description
FROM ({OTX_FLATTEN_WITH_PAGE_POS_SQL})
"""

VT_FLATTEN_SQL = """
SELECT ingest_seq, data.id AS indicator,
       coalesce(data.attributes.last_analysis_stats.malicious, 0) AS malicious_count,
       coalesce(data.attributes.last_analysis_stats.suspicious, 0) AS suspicious_count,
       coalesce(data.attributes.last_analysis_stats.harmless, 0) AS harmless_count,
       coalesce(data.attributes.last_analysis_stats.undetected, 0) AS undetected_count,
       coalesce(data.attributes.reputation, 0) AS reputation,
       coalesce(data.attributes.country, '') AS country,
       coalesce(data.attributes.as_owner, '') AS as_owner,
       coalesce(list_aggregate(data.attributes.tags, 'string_agg', ', '), '') AS tags,
       coalesce(data.attributes.last_analysis_date, '') AS last_analysis_date
FROM vt_lookups WHERE data IS NOT NULL
"""

VT_WATCHLIST_SQL = f"""
SELECT v.*, w.indicator_type
FROM ({VT_FLATTEN_SQL}) v
JOIN (SELECT DISTINCT indicator, indicator_type FROM watchlist) w ON v.indicator = w.indicator
"""

WATCHLIST_MISSES_SQL = """
SELECT DISTINCT indicator, indicator_type FROM watchlist w
WHERE NOT EXISTS (SELECT 1 FROM vt_lookups v WHERE v.data IS NOT NULL AND v.data.id = w.indicator)
"""

NVD_METRIC_SQL = """
CASE WHEN len(cve.metrics.cvssMetricV31) > 0 THEN cve.metrics.cvssMetricV31[1]
     WHEN len(cve.metrics.cvssMetricV30) > 0 THEN cve.metrics.cvssMetricV30[1]
     WHEN len(cve.metrics.cvssMetricV2) > 0 THEN cve.metrics.cvssMetricV2[1] END
"""

NVD_PARTS_SQL = f"""
SELECT ingest_seq, cve, {NVD_METRIC_SQL} AS metric,
  coalesce(substring(list_filter(cve.descriptions, lambda d: d.lang = 'en' AND d.value IS NOT NULL)[1].value, 1, 300),
           'No description available') AS description,
  coalesce(list_aggregate(flatten(list_transform(coalesce(cve.weaknesses, []),
           lambda w: list_transform(coalesce(w.description, []), lambda d: d.value))), 'string_agg', ', '), '') AS cwe,
  coalesce(list_aggregate(list_transform(list_filter(flatten(list_transform(coalesce(cve.configurations, []),
           lambda c: flatten(list_transform(coalesce(c.nodes, []), lambda n: coalesce(n.cpeMatch, []))))),
           lambda m: m.vulnerable AND m.criteria IS NOT NULL)[1:3], lambda m: m.criteria), 'string_agg', ' | '), '')
           AS affected_products
FROM cve_items
"""

NVD_FLATTEN_SQL = f"""
SELECT ingest_seq, cve.id AS cve_id, cve.published AS published,
       cve.lastModified AS last_modified, cve.vulnStatus AS status, description,
       CASE WHEN isnan(metric.cvssData.baseScore) THEN NULL ELSE metric.cvssData.baseScore END
         AS cvss_score,
       CASE WHEN metric.baseSeverity IS NOT NULL AND metric.baseSeverity <> ''
            THEN metric.baseSeverity ELSE metric.cvssData.baseSeverity END AS cvss_severity,
       cwe, affected_products
FROM ({NVD_PARTS_SQL})
"""

NVD_DESCRIPTION_SQL = f"SELECT ingest_seq, cve_id, description FROM ({NVD_FLATTEN_SQL})"
NVD_CVSS_SQL = f"SELECT ingest_seq, cve_id, cvss_score, cvss_severity FROM ({NVD_FLATTEN_SQL})"
NVD_CWE_SQL = f"SELECT ingest_seq, cve_id, cwe FROM ({NVD_FLATTEN_SQL})"
NVD_PRODUCTS_SQL = f"SELECT ingest_seq, cve_id, affected_products FROM ({NVD_FLATTEN_SQL})"

_ISO_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
_MODIFIED_SQL = f"""(CASE WHEN regexp_full_match(last_modified, '{_ISO_SQL}')
  THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(last_modified, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                                THEN last_modified ELSE last_modified || 'Z' END AS TIMESTAMPTZ)) END)"""

NVD_RECENT_SQL = f"""
SELECT f.* FROM ({NVD_FLATTEN_SQL}) f, ({AS_OF_SQL}) r
WHERE {_MODIFIED_SQL} BETWEEN r.as_of - INTERVAL 7 DAY AND r.as_of
"""

"""Feed jobs over a tables folder: flatten, select, normalise, stack, deduplicate.

Each function takes a SparkSession and the folder holding the landed tables
and returns a DataFrame; nothing is collected except single aggregate values.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.jobs.common import landed_as_of
from ioclake.operators import context, dedup, flatten, insights, normalize, reports
from ioclake.sources import feeds
from ioclake.session import read_table, stored

log = logging.getLogger(__name__)


def abuse_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per reported IP of the landed IP-reputation pages."""
    return flatten.flatten_abuse(read_table(spark, tables_dir, "abuse_pages"))


def abuse_select(spark: SparkSession, tables_dir: str, min_confidence: int = 90,
                 limit: int | None = None) -> DataFrame:
    """The high-confidence IP reports the feed request asks for."""
    return flatten.select_abuse(abuse_flatten(spark, tables_dir), min_confidence, limit)


def otx_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per kept pulse indicator of the landed pulse pages."""
    flat = flatten.flatten_otx(read_table(spark, tables_dir, "otx_pages"))
    return flat.select(*flatten.OTX_COLUMNS)


def vt_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per answered verdict lookup."""
    return flatten.flatten_vt(read_table(spark, tables_dir, "vt_lookups"))


def vt_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered lookups of watched indicators, typed by the watchlist."""
    return flatten.attach_watchlist(
        vt_flatten(spark, tables_dir), read_table(spark, tables_dir, "watchlist")
    )


def watchlist_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist entries no verdict lookup answered."""
    return flatten.watchlist_misses(
        read_table(spark, tables_dir, "vt_lookups"), read_table(spark, tables_dir, "watchlist")
    )


def nvd_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per landed vulnerability record."""
    return flatten.flatten_nvd(read_table(spark, tables_dir, "cve_items"))


def nvd_recent(spark: SparkSession, tables_dir: str, as_of=None, limit: int | None = None) -> DataFrame:
    """Vulnerability records modified in the seven days up to the run time."""
    as_of = as_of if as_of is not None else landed_as_of(spark, tables_dir)
    return flatten.recent_nvd(nvd_flatten(spark, tables_dir), normalize.as_of_column(as_of), limit=limit)


def _cve_part(spark: SparkSession, tables_dir: str, column, name: str) -> DataFrame:
    items = read_table(spark, tables_dir, "cve_items")
    return items.select("ingest_seq", F.col("cve.id").alias("cve_id"), column.alias(name))


def nvd_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vulnerability's English description, cut to 300 characters."""
    return _cve_part(spark, tables_dir, flatten.nvd_description(F.col("cve")), "description")


def nvd_cvss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vulnerability's CVSS score and label from the newest non-empty metric list."""
    items = read_table(spark, tables_dir, "cve_items")
    metric = F.col("metric")
    return items.select(
        "ingest_seq", F.col("cve.id").alias("cve_id"), flatten.nvd_metric(F.col("cve")).alias("metric")
    ).select(
        "ingest_seq", "cve_id",
        flatten.nvd_score(metric).alias("cvss_score"),
        flatten.nvd_label(metric).alias("cvss_severity"),
    )


def nvd_cwe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weakness identifier of each vulnerability, joined."""
    return _cve_part(spark, tables_dir, flatten.nvd_cwe(F.col("cve")), "cwe")


def nvd_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three vulnerable product identifiers of each vulnerability."""
    return _cve_part(spark, tables_dir, flatten.nvd_products(F.col("cve")), "affected_products")


def feed_scan(spark: SparkSession, tables_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Per requested feed: loaded or not, landed rows and flat rows."""
    return feeds.feed_scan(spark, tables_dir, sources)


# ------------------------------------------------------------- normalisation

def _normalized(spark, tables_dir, source, as_of) -> DataFrame:
    feed = feeds.read_feed(spark, tables_dir, source)
    return normalize.normalize(source, feed.flat(), as_of)


def normalize_abuseipdb(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unified rows of the IP-reputation feed."""
    return _normalized(spark, tables_dir, "abuseipdb", as_of or landed_as_of(spark, tables_dir))


def normalize_otx(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unified rows of the pulse feed."""
    return _normalized(spark, tables_dir, "otx", as_of or landed_as_of(spark, tables_dir))


def normalize_virustotal(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unified rows of the verdict feed."""
    return _normalized(spark, tables_dir, "virustotal", as_of or landed_as_of(spark, tables_dir))


def normalize_nvd(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unified rows of the vulnerability feed."""
    return _normalized(spark, tables_dir, "nvd", as_of or landed_as_of(spark, tables_dir))


def unified_feeds(spark: SparkSession, tables_dir: str, sources: list[str] | None = None,
                  as_of=None) -> tuple[DataFrame, dict[str, str]]:
    """Normalised, stacked rows of the requested feeds, and the errors of failed feeds.

    Unknown names contribute nothing, nor do feeds of which any part can't be
    read: each feed's rows are written out whole before they are stacked.
    """
    as_of = as_of or landed_as_of(spark, tables_dir)
    names = [s for s in dict.fromkeys(sources if sources is not None else feeds.ALL_FEEDS) if s in feeds.FEED_TABLES]

    def landed(source: str) -> DataFrame | Exception:
        try:
            flat = feeds.read_feed(spark, tables_dir, source, check=False).flat()
            return stored(normalize.normalize(source, flat, as_of), f"feed-{source}")
        except Exception as error:  # whatever fails, fails this feed alone
            return error

    with ThreadPoolExecutor(max_workers=len(feeds.ALL_FEEDS)) as pool:
        found = dict(zip(names, pool.map(landed, names)))
    errors = {source: f"{type(e).__name__}: {str(e)[:300]}" for source, e in found.items() if isinstance(e, Exception)}
    return normalize.union_unified(spark, [rows for source, rows in found.items() if source not in errors]), errors


def union_feeds(spark: SparkSession, tables_dir: str, sources: list[str] | None = None,
                as_of=None) -> DataFrame:
    """Unified rows of all requested feeds, nothing removed."""
    return unified_feeds(spark, tables_dir, sources, as_of)[0]


def dedup_indicators(spark: SparkSession, tables_dir: str, sources: list[str] | None = None,
                     as_of=None) -> DataFrame:
    """The first row per feed and indicator value, in arrival order; logs how many rows that removes."""
    once, removed = dedup.dedup_counted(union_feeds(spark, tables_dir, sources, as_of))
    once = stored(once, "indicators")
    log.info("%s repeated rows removed", removed())
    return once


def rank_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated threats numbered by score, highest first."""
    return dedup.rank_by_score(dedup_indicators(spark, tables_dir))


def feed_severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct indicators and mean score per feed and severity."""
    return reports.feed_severity_summary(dedup_indicators(spark, tables_dir))


def threat_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of one batch run in long form."""
    return reports.threat_stats(dedup_indicators(spark, tables_dir))


# ------------------------------------------------------------- feed health

def feed_freshness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per feed: landed pages, newest landing, indicator rows, newest indicator time, unread times."""
    landed = None
    for source, tables in feeds.FEED_TABLES.items():
        try:
            frame = read_table(spark, tables_dir, tables[0]).select(
                F.lit(source).alias("source"), "fetched_at"
            )
        except Exception:  # a missing feed has no landed pages
            continue
        landed = frame if landed is None else landed.unionByName(frame)
    if landed is None:
        return spark.createDataFrame(
            [], "source string, pages bigint, newest_landing timestamp, indicator_rows bigint, "
            "newest_seen timestamp, unread_times bigint",
        )
    return insights.feed_freshness(union_feeds(spark, tables_dir, as_of=as_of), landed)


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist type: entries, entries answered, entries missed, answers."""
    return insights.watchlist_coverage(
        read_table(spark, tables_dir, "vt_lookups"), read_table(spark, tables_dir, "watchlist")
    )


def vendor_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: affected products and current vulnerabilities, to decide what to patch first."""
    return insights.vendor_exposure(read_table(spark, tables_dir, "cve_items"))


def threat_campaigns(spark: SparkSession, tables_dir: str, max_pulses: int = 5) -> DataFrame:
    """Pulses grouped into campaigns by the rare indicators that they share."""
    return context.threat_campaigns(read_table(spark, tables_dir, "otx_pages"), max_pulses)


def targeted_vulnerabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vulnerabilities that pulses name, with severity and vendors, to patch them first."""
    return context.targeted_vulnerabilities(read_table(spark, tables_dir, "otx_pages"), read_table(spark, tables_dir, "cve_items"))

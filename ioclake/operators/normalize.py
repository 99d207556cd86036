"""Turn each feed's flat rows into unified threat rows, and stack the feeds.

Every normaliser is one projection (``select``) over its flat rows, so it fuses
into the scan's whole-stage code and runs identically in batch and streaming:
``*_columns`` give the 13 unified columns as expressions over a feed's flat
columns, and the batch functions add the arrival-order columns.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.scores import band, no_nan, round_half_even
from ioclake.functions.text import text_or, threat_from_tags
from ioclake.functions.times import parse_feed_time, parse_iso_utc
from ioclake.operators.flatten import (
    ABUSE_FLATTEN_SQL, AS_OF_SQL, NVD_FLATTEN_SQL, OTX_FLATTEN_WITH_PAGE_POS_SQL, VT_WATCHLIST_SQL,
)

# Pulse indicator type -> unified indicator type; anything else is "unknown".
OTX_TYPE_MAP = {
    "IPv4": "ip",
    "domain": "domain",
    "URL": "url",
    "FileHash-MD5": "file_hash",
    "FileHash-SHA256": "file_hash",
}
# Vulnerability labels taken as the severity (upper-cased); NONE means info.
NVD_LABELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
MALWARE_ENGINES_ABOVE = 5
OTX_SCORE = 5.0
ABUSE_TAGS = "malicious-ip"


def as_of_column(as_of) -> Column:
    """A run time as a timestamp column: a Column, an aware datetime or ISO text (UTC if bare)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=timezone.utc)
        as_of = as_of.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return parse_iso_utc(F.lit(str(as_of)))


def _unified(**cols: Column) -> list[Column]:
    return [cols[name].cast(dtype).alias(name) for name, dtype in schemas.UNIFIED_FIELDS]


def abuseipdb_columns(as_of: Column) -> list[Column]:
    score = F.coalesce(F.col("confidence_score"), F.lit(0)).cast("double") / 10.0
    return _unified(
        record_id=F.concat(F.lit("abuse_"), F.coalesce(F.col("ip_address"), F.lit(""))),
        source=F.lit("abuseipdb"),
        indicator_type=F.lit("ip"),
        indicator_value=F.col("ip_address"),
        threat_type=F.lit("suspicious"),
        severity=band(score),
        severity_score=score,
        country=F.coalesce(F.col("country_code"), F.lit("")),
        tags=F.lit(ABUSE_TAGS),
        description=F.concat(
            F.lit("Reported "), text_or(F.col("total_reports"), "N/A"),
            F.lit(" times. ISP: "), text_or(F.col("isp"), "N/A"),
        ),
        first_seen=F.lit(None),
        last_seen=parse_feed_time(F.col("last_reported_at")),
        pipeline_timestamp=as_of,
    )


def otx_indicator_type(raw_type: Column) -> Column:
    mapping = F.create_map(*[x for k, v in OTX_TYPE_MAP.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, raw_type), F.lit("unknown"))


def otx_columns(as_of: Column) -> list[Column]:
    indicator = F.coalesce(F.col("indicator"), F.lit(""))
    tags = F.coalesce(F.col("tags"), F.lit(""))
    return _unified(
        record_id=F.concat(
            F.lit("otx_"), F.coalesce(F.col("pulse_id"), F.lit("")), F.lit("_"),
            F.substring(indicator, 1, 20),
        ),
        source=F.lit("otx"),
        indicator_type=otx_indicator_type(F.col("indicator_type")),
        indicator_value=indicator,
        threat_type=threat_from_tags(tags),
        severity=F.lit("medium"),
        severity_score=F.lit(OTX_SCORE),
        country=F.lit(""),
        tags=tags,
        description=F.concat(F.lit("Pulse: "), F.coalesce(F.col("pulse_name"), F.lit("unknown"))),
        first_seen=F.lit(None),
        last_seen=parse_feed_time(F.col("pulse_modified")),
        pipeline_timestamp=as_of,
    )


def virustotal_columns(as_of: Column) -> list[Column]:
    m = F.coalesce(F.col("malicious_count"), F.lit(0))
    s = F.coalesce(F.col("suspicious_count"), F.lit(0))
    h = F.coalesce(F.col("harmless_count"), F.lit(0))
    u = F.coalesce(F.col("undetected_count"), F.lit(0))
    total = m.cast("long") + s + h + u
    score = F.when(total == 0, F.lit(0.0)).otherwise(
        round_half_even(F.try_divide(m.cast("double"), total.cast("double")) * 10.0, 2)
    )
    return _unified(
        record_id=F.concat(F.lit("vt_"), F.coalesce(F.col("indicator"), F.lit(""))),
        source=F.lit("virustotal"),
        indicator_type=F.coalesce(F.col("indicator_type"), F.lit("unknown")),
        indicator_value=F.col("indicator"),
        threat_type=F.when(m > MALWARE_ENGINES_ABOVE, F.lit("malware")).otherwise(F.lit("suspicious")),
        severity=band(score),
        severity_score=score,
        country=F.coalesce(F.col("country"), F.lit("")),
        tags=F.coalesce(F.col("tags"), F.lit("")),
        description=F.concat(
            F.lit("Flagged by "), m.cast("string"), F.lit(" engines as malicious, "),
            s.cast("string"), F.lit(" suspicious."),
        ),
        first_seen=F.lit(None),
        last_seen=parse_feed_time(F.col("last_analysis_date")),
        pipeline_timestamp=as_of,
    )


def nvd_severity(label: Column, score: Column) -> Column:
    """The feed's label beats the score; NONE or no label is info; other text uses the band."""
    upper = F.upper(label)
    return (
        F.when(upper.isin(*NVD_LABELS), F.lower(upper))
        .when(label.isNull() | (upper == "NONE"), F.lit("info"))
        .otherwise(band(score))
    )


def nvd_columns(as_of: Column) -> list[Column]:
    score = round_half_even(no_nan(F.col("cvss_score").cast("double")), 2)
    return _unified(
        record_id=F.concat(F.lit("nvd_"), F.coalesce(F.col("cve_id"), F.lit(""))),
        source=F.lit("nvd"),
        indicator_type=F.lit("cve"),
        indicator_value=F.col("cve_id"),
        threat_type=F.lit("vulnerability"),
        severity=nvd_severity(F.col("cvss_severity"), score),
        severity_score=score,
        country=F.lit(""),
        tags=F.col("cwe"),
        description=F.col("description"),
        first_seen=parse_feed_time(F.col("published")),
        last_seen=parse_feed_time(F.col("last_modified")),
        pipeline_timestamp=as_of,
    )


UNIFIED_COLUMNS_OF = {
    "abuseipdb": abuseipdb_columns,
    "otx": otx_columns,
    "virustotal": virustotal_columns,
    "nvd": nvd_columns,
}

# Flat column holding each feed's position within a landed row.
INGEST_POS_OF = {"abuseipdb": "item_pos", "otx": "page_pos", "virustotal": None, "nvd": None}


def normalize(source: str, flat: DataFrame, as_of) -> DataFrame:
    """Unified rows of one feed's flat rows, with ingest_seq and ingest_pos."""
    ts = as_of_column(as_of)
    return flat.select(
        *UNIFIED_COLUMNS_OF[source](ts),
        F.col("ingest_seq").cast("long").alias("ingest_seq"),
        (F.col(INGEST_POS_OF[source]) if INGEST_POS_OF[source] else F.lit(0))
        .cast("int").alias("ingest_pos"),
    )


def normalize_abuseipdb(flat: DataFrame, as_of) -> DataFrame:
    return normalize("abuseipdb", flat, as_of)


def normalize_otx(flat: DataFrame, as_of) -> DataFrame:
    return normalize("otx", flat, as_of)


def normalize_virustotal(flat: DataFrame, as_of) -> DataFrame:
    return normalize("virustotal", flat, as_of)


def normalize_nvd(flat: DataFrame, as_of) -> DataFrame:
    return normalize("nvd", flat, as_of)


def empty_unified(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.BATCH_UNIFIED)


def union_unified(spark: SparkSession, frames: list[DataFrame]) -> DataFrame:
    """Multiset union of unified frames; no frames give the empty table with its schema."""
    if not frames:
        return empty_unified(spark)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# ------------------------------------------------------------ reference SQL
# The normalisers stated in SQL (DuckDB dialect) over the landed tables, used
# by the tests as an independent statement of each result. Text times become
# naive UTC timestamps.



def feed_time_sql(col: str) -> str:
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    return f"""(CASE WHEN regexp_full_match({col}, '[0-9]+')
      THEN CASE WHEN TRY_CAST({col} AS BIGINT) <= 253402300799 THEN timezone('UTC', to_timestamp(TRY_CAST({col} AS BIGINT))) END
      WHEN regexp_full_match({col}, '{iso}')
      THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                                    THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ)) END)"""


def band_sql(score: str) -> str:
    return f"""(CASE WHEN {score} >= 9 THEN 'critical' WHEN {score} >= 7 THEN 'high'
      WHEN {score} >= 4 THEN 'medium' WHEN {score} > 0 THEN 'low' ELSE 'info' END)"""


NORMALIZE_ABUSEIPDB_SQL = f"""
SELECT 'abuse_' || coalesce(ip_address, '') AS record_id, 'abuseipdb' AS source,
       'ip' AS indicator_type, ip_address AS indicator_value, 'suspicious' AS threat_type,
       {band_sql('sc')} AS severity, sc AS severity_score, coalesce(country_code, '') AS country,
       'malicious-ip' AS tags,
       'Reported ' || coalesce(CAST(total_reports AS VARCHAR), 'N/A') || ' times. ISP: '
         || coalesce(isp, 'N/A') AS description,
       CAST(NULL AS TIMESTAMP) AS first_seen, {feed_time_sql('last_reported_at')} AS last_seen,
       as_of AS pipeline_timestamp, ingest_seq, item_pos AS ingest_pos
FROM (SELECT *, CAST(coalesce(confidence_score, 0) AS DOUBLE) / 10 AS sc FROM ({ABUSE_FLATTEN_SQL})),
     ({AS_OF_SQL})
"""

NORMALIZE_OTX_SQL = f"""
SELECT 'otx_' || pulse_id || '_' || substring(indicator, 1, 20) AS record_id, 'otx' AS source,
       CASE indicator_type WHEN 'IPv4' THEN 'ip' WHEN 'domain' THEN 'domain' WHEN 'URL' THEN 'url'
         WHEN 'FileHash-MD5' THEN 'file_hash' WHEN 'FileHash-SHA256' THEN 'file_hash'
         ELSE 'unknown' END AS indicator_type,
       indicator AS indicator_value,
       CASE WHEN contains(lower(tags), 'malware') THEN 'malware'
            WHEN contains(lower(tags), 'phish') THEN 'phishing'
            WHEN contains(lower(tags), 'botnet') THEN 'botnet'
            WHEN contains(lower(tags), 'ransomware') THEN 'malware'
            WHEN contains(lower(tags), 'apt') THEN 'apt' ELSE 'suspicious' END AS threat_type,
       'medium' AS severity, 5.0::DOUBLE AS severity_score, '' AS country, tags,
       'Pulse: ' || pulse_name AS description, CAST(NULL AS TIMESTAMP) AS first_seen,
       {feed_time_sql('pulse_modified')} AS last_seen, as_of AS pipeline_timestamp,
       ingest_seq, page_pos AS ingest_pos
FROM ({OTX_FLATTEN_WITH_PAGE_POS_SQL}), ({AS_OF_SQL})
"""

NORMALIZE_VIRUSTOTAL_SQL = f"""
SELECT 'vt_' || indicator AS record_id, 'virustotal' AS source,
       coalesce(indicator_type, 'unknown') AS indicator_type, indicator AS indicator_value,
       CASE WHEN malicious_count > 5 THEN 'malware' ELSE 'suspicious' END AS threat_type,
       {band_sql('sc')} AS severity, sc AS severity_score, country, tags,
       'Flagged by ' || malicious_count || ' engines as malicious, ' || suspicious_count
         || ' suspicious.' AS description,
       CAST(NULL AS TIMESTAMP) AS first_seen, {feed_time_sql('last_analysis_date')} AS last_seen,
       as_of AS pipeline_timestamp, ingest_seq, 0 AS ingest_pos
FROM (SELECT *, CASE WHEN t = 0 THEN 0.0::DOUBLE
                     ELSE round_even(CAST(malicious_count AS DOUBLE) / t * 10, 2) END AS sc
      FROM (SELECT *, CAST(malicious_count AS BIGINT) + suspicious_count + harmless_count
                      + undetected_count AS t FROM ({VT_WATCHLIST_SQL}))),
     ({AS_OF_SQL})
"""

NORMALIZE_NVD_SQL = f"""
SELECT 'nvd_' || coalesce(cve_id, '') AS record_id, 'nvd' AS source, 'cve' AS indicator_type,
       cve_id AS indicator_value, 'vulnerability' AS threat_type,
       CASE WHEN upper(cvss_severity) IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')
              THEN lower(upper(cvss_severity))
            WHEN cvss_severity IS NULL OR upper(cvss_severity) = 'NONE' THEN 'info'
            ELSE {band_sql('sc')} END AS severity,
       sc AS severity_score, '' AS country, cwe AS tags, description,
       {feed_time_sql('published')} AS first_seen, {feed_time_sql('last_modified')} AS last_seen,
       as_of AS pipeline_timestamp, ingest_seq, 0 AS ingest_pos
FROM (SELECT *, round_even(cvss_score, 2) AS sc FROM ({NVD_FLATTEN_SQL})), ({AS_OF_SQL})
"""

UNION_FEEDS_SQL = f"""
{NORMALIZE_ABUSEIPDB_SQL} UNION ALL {NORMALIZE_OTX_SQL}
UNION ALL {NORMALIZE_VIRUSTOTAL_SQL} UNION ALL {NORMALIZE_NVD_SQL}
"""

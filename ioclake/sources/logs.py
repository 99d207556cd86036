"""Append logs and block-list files held as numbered lines.

A log is the set of ``log_lines`` rows of one file; ``log_seq`` is the line
order. Tails are bounded top-k reads (``TakeOrderedAndProject``), so only ``n``
lines per task ever move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake.functions.jsonlines import decode_object
from ioclake.functions.ordering import number_top
from ioclake.functions.text import indicator_kind, same_case
from ioclake.functions.times import parse_iso_utc

ALERT_LOG = "alerts.jsonl"
APPLY_LOG = "firewall_apply.jsonl"
IP_LIST = "block_ips.txt"
DOMAIN_LIST = "block_domains.txt"

ALERT_FIELDS = T.StructType([
    T.StructField("severity", T.StringType()),
    T.StructField("indicator_type", T.StringType()),
    T.StructField("indicator_value", T.StringType()),
    T.StructField("severity_score", T.StringType()),
    T.StructField("alert_timestamp", T.StringType()),
])
APPLY_FIELDS = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("ips", T.StringType()),
    T.StructField("domains", T.StringType()),
    T.StructField("applied_at", T.StringType()),
    T.StructField("backend", T.StringType()),
])


def log_tail(lines: DataFrame, file: str, n: int = 100, fields: T.StructType | None = None) -> DataFrame:
    """The last ``n`` lines of a file, then only those that parse as one JSON object.

    With ``fields`` the decoded object is kept in column ``doc``.
    """
    tail = (
        lines.filter(F.col("file") == file)
        .orderBy(F.desc("log_seq"))
        .limit(n)
        .select("log_seq", "line")
    )
    decoded = tail.withColumn("doc", decode_object(F.col("line"), fields or T.StructType([])))
    kept = decoded.filter(F.col("doc").isNotNull())
    return kept if fields is not None else kept.drop("doc")


def recent_alerts(lines: DataFrame, tail_lines: int = 50, shown: int = 20) -> DataFrame:
    """The newest valid alerts of the alert log's tail, numbered newest first."""
    alerts = log_tail(lines, ALERT_LOG, tail_lines, ALERT_FIELDS)
    newest = alerts.orderBy(F.desc("log_seq")).limit(shown).select(
        "log_seq",
        F.col("doc.severity").alias("severity"),
        F.col("doc.indicator_type").alias("indicator_type"),
        F.col("doc.indicator_value").alias("indicator_value"),
        F.col("doc.severity_score").try_cast("double").alias("severity_score"),
        parse_iso_utc(F.col("doc.alert_timestamp")).alias("alert_timestamp"),
    )
    numbered = number_top(
        newest, [F.desc_nulls_last("alert_timestamp"), F.desc("log_seq")], "line", shown
    )
    return numbered.select(
        "log_seq", F.col("line").cast("int").alias("line"), "severity", "indicator_type",
        "indicator_value", "severity_score", "alert_timestamp",
    )


def alert_severity_counts(lines: DataFrame, tail_lines: int = 20) -> DataFrame:
    """Alerts per severity among the alert log's last lines; no severity counts as unknown."""
    alerts = log_tail(lines, ALERT_LOG, tail_lines, ALERT_FIELDS)
    return (
        alerts.select(F.coalesce(F.col("doc.severity"), F.lit("unknown")).alias("severity"))
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("count"))
    )


ALERT_RATE_FIELDS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("alert_timestamp", T.StringType()),
])


def alert_rate(lines: DataFrame) -> DataFrame:
    """Alerts per feed and UTC hour over the whole alert log (valid lines only).

    Alerts whose time cannot be read are counted under a null hour.
    """
    decoded = lines.filter(F.col("file") == ALERT_LOG).select(
        decode_object(F.col("line"), ALERT_RATE_FIELDS).alias("doc")
    ).filter(F.col("doc").isNotNull())
    at = parse_iso_utc(F.col("doc.alert_timestamp"))
    # Whole UTC hours from epoch seconds, independent of the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(at) / 3600) * 3600)
    return decoded.groupBy(F.col("doc.source").alias("source"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("doc.severity") == "critical").alias("critical"),
    )


def blocklist_entries(lines: DataFrame, file: str = IP_LIST) -> DataFrame:
    """Entries of a block-list file: lines that are not empty and not comments."""
    return lines.filter(
        (F.col("file") == file) & (F.col("line") != "") & ~F.col("line").startswith("#")
    ).select("log_seq", F.col("line").alias("value"))


def unblocked_alerts(lines: DataFrame) -> DataFrame:
    """IPs and domains with alerts in the whole log that stand on neither block list.

    Values are compared without white space at their edges and without regard to
    ASCII case. Gives their alerts, the critical ones, and the first and last time.
    """
    alerts = lines.filter(F.col("file") == ALERT_LOG).select(
        decode_object(F.col("line"), ALERT_FIELDS).alias("doc")
    ).filter(F.col("doc").isNotNull())
    indicator = same_case(F.col("doc.indicator_value"))
    at = parse_iso_utc(F.col("doc.alert_timestamp"))
    raised = (
        alerts.select(indicator.alias("indicator"), indicator_kind(indicator).alias("kind"), "doc", at.alias("at"))
        .filter(F.col("kind").isin("ip", "domain"))
        .groupBy("indicator", "kind").agg(
            F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("doc.severity") == "critical").alias("critical"),
            F.min("at").alias("first_alert"), F.max("at").alias("last_alert"),
        )
    )
    blocked = blocklist_entries(lines, IP_LIST).unionByName(blocklist_entries(lines, DOMAIN_LIST))
    return raised.join(blocked.select(same_case(F.col("value")).alias("indicator")), "indicator", "left_anti")


# ------------------------------------------------------------ reference SQL
# The log reads stated in SQL (DuckDB dialect), used by the tests as an
# independent statement of each result.


def json_object_sql(col: str) -> str:
    return f"(json_valid({col}) AND (CASE WHEN json_valid({col}) THEN json_type({col}) END) = 'OBJECT')"


def log_tail_sql(file: str, n: int) -> str:
    return f"""
SELECT log_seq, line FROM (
  SELECT log_seq, line FROM log_lines WHERE file = '{file}' ORDER BY log_seq DESC LIMIT {n})
WHERE {json_object_sql('line')}
"""


def _iso_sql(col: str) -> str:
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
    return f"""(CASE WHEN regexp_full_match({col}, '{iso}')
      THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
                                    THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ)) END)"""


LOG_TAIL_SQL = log_tail_sql(ALERT_LOG, 100)

RECENT_ALERTS_SQL = f"""
WITH newest AS (SELECT * FROM ({log_tail_sql(ALERT_LOG, 50)}) ORDER BY log_seq DESC LIMIT 20),
fields AS (
  SELECT log_seq, line->>'severity' AS severity, line->>'indicator_type' AS indicator_type,
         line->>'indicator_value' AS indicator_value,
         TRY_CAST(line->>'severity_score' AS DOUBLE) AS severity_score,
         {_iso_sql("(line->>'alert_timestamp')")} AS alert_timestamp
  FROM newest)
SELECT log_seq,
       CAST(row_number() OVER (ORDER BY alert_timestamp DESC NULLS LAST, log_seq DESC) AS INTEGER)
         AS line,
       severity, indicator_type, indicator_value, severity_score, alert_timestamp
FROM fields
"""

ALERT_SEVERITY_COUNTS_SQL = f"""
SELECT coalesce(line->>'severity', 'unknown') AS severity, count(*) AS count
FROM ({log_tail_sql(ALERT_LOG, 20)}) GROUP BY 1
"""

BLOCKLIST_SCAN_SQL = f"""
SELECT log_seq, line AS value FROM log_lines
WHERE file = '{IP_LIST}' AND line <> '' AND NOT starts_with(line, '#')
"""

ALERT_RATE_SQL = f"""
SELECT line->>'source' AS source,
       date_trunc('hour', {_iso_sql("(line->>'alert_timestamp')")}) AS hour,
       count(*) AS alerts, count(*) FILTER (WHERE line->>'severity' = 'critical') AS critical
FROM log_lines WHERE file = '{ALERT_LOG}' AND {json_object_sql('line')}
GROUP BY 1, 2
"""

_SAME_CASE_SQL = (
    r"translate(regexp_replace({}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),"
    " 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

UNBLOCKED_ALERTS_SQL = rf"""
WITH a AS (
  SELECT {_SAME_CASE_SQL.format("(line->>'indicator_value')")} AS indicator, line->>'severity' AS severity,
         {_iso_sql("(line->>'alert_timestamp')")} AS raised_at
  FROM log_lines WHERE file = '{ALERT_LOG}' AND {json_object_sql('line')}),
k AS (SELECT *, CASE WHEN regexp_full_match(indicator, '([0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}') THEN 'ip'
                     WHEN regexp_full_match(indicator, '([a-z0-9-]+\.)+[a-z]{{2,}}') THEN 'domain' END AS kind FROM a)
SELECT indicator, kind, count(*) AS alerts, count(*) FILTER (WHERE severity = 'critical') AS critical,
       min(raised_at) AS first_alert, max(raised_at) AS last_alert
FROM k WHERE kind IS NOT NULL AND indicator NOT IN (
  SELECT {_SAME_CASE_SQL.format('line')} FROM log_lines
  WHERE file IN ('{IP_LIST}', '{DOMAIN_LIST}') AND line <> '' AND NOT starts_with(line, '#'))
GROUP BY 1, 2
"""

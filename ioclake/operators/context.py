"""Reports that tie one feed's threats to what else is known of them.

* ``alert_context``: what the stored history knew of an indicator when it raised an alert.
* ``threat_campaigns``: pulses grouped by the indicators that they share.
* ``targeted_vulnerabilities``: vulnerabilities that pulses name, with their severity and vendors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ioclake.functions.components import connected_components
from ioclake.functions.jsonlines import decode_object
from ioclake.functions.scores import SEVERITIES
from ioclake.functions.text import comparable, same_upper_case
from ioclake.functions.times import parse_feed_time, parse_iso_utc
from ioclake.operators.flatten import flatten_otx
from ioclake.operators.insights import affected_products, latest_vulnerabilities
from ioclake.operators.normalize import NORMALIZE_NVD_SQL, feed_time_sql
from ioclake.session import stored
from ioclake.sources.logs import ALERT_FIELDS, ALERT_LOG, json_object_sql
from ioclake.sources.store import iso_time_sql


def _indicator(value: Column, kind: Column) -> Column:
    return F.nullif(comparable(value, F.coalesce(kind == "url", F.lit(False))), F.lit(""))


def alert_context(lines: DataFrame, history: DataFrame) -> DataFrame:
    """For each valid line of the alert log, the earlier reports of its indicator in the history.

    Values are compared without white space at their edges and, but for URLs,
    without regard to ASCII case. An alert without a readable time or value has
    no earlier reports.

    All alerts and reports of an indicator are laid on one time line, on which
    running aggregates give what was known at each moment. A report counts once
    per run and time and alerts of one time share a place, so even the most
    common indicator has a short line.
    """
    doc = decode_object(F.col("line"), ALERT_FIELDS)
    alerts = lines.where(F.col("file") == ALERT_LOG).select("log_seq", doc.alias("doc")).where("doc IS NOT NULL").select(
        "log_seq", _indicator(F.col("doc.indicator_value"), F.col("doc.indicator_type")).alias("indicator"),
        parse_iso_utc(F.col("doc.alert_timestamp")).alias("alert_timestamp"),
    )
    levels = F.array(*map(F.lit, SEVERITIES))
    level = F.nullif(F.array_position(levels, F.col("severity")), F.lit(0)).cast("int")
    reports = (
        history.select(_indicator(F.col("indicator_value"), F.col("indicator_type")).alias("indicator"), "run_id",
                       F.col("pipeline_timestamp").alias("at"), "source", level.alias("level"))
        .where("indicator IS NOT NULL AND at IS NOT NULL")
        .groupBy("indicator", "run_id", "at")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"), F.max("level").alias("level"))
    )
    # A run is new to its indicator at the first of its reports.
    run_starts = F.min("at").over(Window.partitionBy("indicator", "run_id")) == F.col("at")
    reports = reports.select("indicator", "at", "sources", "level",
                             (run_starts & F.col("run_id").isNotNull()).cast("int").alias("new_run"), F.col("at").alias("reported"))
    moments = alerts.select("indicator", F.col("alert_timestamp").alias("at")).where("indicator IS NOT NULL AND at IS NOT NULL")
    moments = moments.distinct().withColumn("alert", F.lit(True))
    before = (
        Window.partitionBy("indicator").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    known = reports.unionByName(moments, allowMissingColumns=True).select(
        "indicator", F.col("at").alias("alert_timestamp"), "alert",
        F.sum("new_run").over(before).alias("runs"), F.collect_set("sources").over(before).alias("sources"),
        F.max("level").over(before).alias("level"),
        F.min("reported").over(before).alias("first_report"), F.max("reported").over(before).alias("last_report"),
    ).where("alert")
    return alerts.join(known, ["indicator", "alert_timestamp"], "left").select(
        "log_seq", "indicator", "alert_timestamp",
        F.coalesce("runs", F.lit(0)).cast("long").alias("earlier_runs"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("sources"))), F.array().cast("array<string>")).alias("sources"),
        F.get(levels, F.col("level") - 1).alias("highest_severity"), "first_report", "last_report",
    )


def threat_campaigns(pages: DataFrame, max_pulses: int = 5) -> DataFrame:
    """Each pulse with the campaign it belongs to: all pulses that shared indicators connect.

    An indicator in more than ``max_pulses`` pulses, such as a public resolver,
    connects none. A campaign is named by its smallest pulse id and counts its
    pulses and their distinct indicators.
    """
    value = comparable(F.col("indicator"), F.col("indicator_type") == "URL")
    named = stored(
        flatten_otx(pages).select("pulse_id", value.alias("indicator"))
        .where("pulse_id != '' AND indicator != ''").distinct(),
        "pulse-indicators",
    )
    shared = named.groupBy("indicator").agg(F.count(F.lit(1)).alias("pulses"), F.min("pulse_id").alias("first"))
    rare = shared.where(F.col("pulses").between(2, max_pulses))
    roots = connected_components(named.join(rare, "indicator").select("pulse_id", "first"))
    member = named.join(roots.withColumnRenamed("node", "pulse_id"), "pulse_id", "left").select(
        "pulse_id", "indicator", F.coalesce("root", "pulse_id").alias("campaign")
    )
    # Counted one after the other: each distinct count combines before its shuffle.
    indicators = member.groupBy("campaign").agg(F.count_distinct("indicator").alias("indicators"))
    pulses = member.select("campaign", "pulse_id").distinct()
    sizes = pulses.groupBy("campaign").agg(F.count(F.lit(1)).alias("pulses")).join(indicators, "campaign")
    return pulses.join(sizes, "campaign").select("pulse_id", "campaign", "pulses", "indicators")


def targeted_vulnerabilities(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Each vulnerability that a pulse names: its pulses, the latest of them, severity and vendors.

    Ids are compared without white space at their edges and without regard to
    ASCII case. Severity and vendors come from the latest landed record and are
    null and empty where none has landed.
    """
    pulses = pages.select(F.explode("results").alias("pulse")).select(
        F.col("pulse.id").alias("pulse_id"), parse_feed_time(F.col("pulse.modified")).alias("modified"),
        F.explode("pulse.indicators").alias("named"),
    )
    named = (
        pulses.where("named.type = 'CVE'").withColumn("cve_id", same_upper_case(F.col("named.indicator"))).where("cve_id != ''")
        .groupBy("cve_id").agg(F.count_distinct("pulse_id").alias("pulses"), F.max("modified").alias("last_pulse"))
    )
    vendors = F.array_sort(F.array_distinct(affected_products(F.col("cve"))["vendor"]))
    records = latest_vulnerabilities(items, same_upper_case(F.col("cve.id"))).select(
        "cve_id", "severity", F.col("score").alias("severity_score"), vendors.alias("vendors")
    )
    return named.join(records, "cve_id", "left").select(
        "cve_id", "pulses", "last_pulse", "severity", "severity_score",
        F.coalesce("vendors", F.array().cast("array<string>")).alias("vendors"),
    )


# ------------------------------------------------------------ reference SQL
# The reports stated in SQL (DuckDB dialect), used by the tests as an
# independent statement of each result.

_EDGES_SQL = r"regexp_replace({}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_UPPER_SQL = "translate({}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def _indicator_sql(value: str, kind: str, url: str) -> str:
    edges = _EDGES_SQL.format(value)
    return f"nullif(CASE WHEN {kind} = '{url}' THEN {edges} ELSE {_LOWER_SQL.format(edges)} END, '')"


ALERT_CONTEXT_SQL = f"""
WITH a AS (
  SELECT log_seq, {_indicator_sql("(line->>'indicator_value')", "(line->>'indicator_type')", 'url')} AS indicator,
         {iso_time_sql("(line->>'alert_timestamp')")} AS alert_timestamp
  FROM log_lines WHERE file = '{ALERT_LOG}' AND {json_object_sql('line')}),
h AS (
  SELECT {_indicator_sql('indicator_value', 'indicator_type', 'url')} AS indicator, run_id, source,
         timezone('UTC', pipeline_timestamp) AS reported,
         nullif(list_position(['info', 'low', 'medium', 'high', 'critical'], severity), 0) AS level
  FROM threat_history)
SELECT log_seq, a.indicator, alert_timestamp, count(DISTINCT run_id) AS earlier_runs,
       coalesce(list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)), []) AS sources,
       ['info', 'low', 'medium', 'high', 'critical'][max(level)] AS highest_severity,
       min(reported) AS first_report, max(reported) AS last_report
FROM a LEFT JOIN h ON h.indicator = a.indicator AND reported < alert_timestamp
GROUP BY ALL
"""

TARGETED_VULNERABILITIES_SQL = rf"""
WITH p AS (SELECT unnest(results) AS pulse FROM otx_pages),
i AS (SELECT pulse.id AS pulse_id, {feed_time_sql('pulse.modified')} AS modified, unnest(pulse.indicators) AS named FROM p),
named AS (
  SELECT {_UPPER_SQL.format(_EDGES_SQL.format('named.indicator'))} AS cve_id,
         count(DISTINCT pulse_id) AS pulses, max(modified) AS last_pulse
  FROM i WHERE named.type = 'CVE' GROUP BY 1 HAVING cve_id <> ''),
latest AS (
  SELECT ingest_seq, {_UPPER_SQL.format(_EDGES_SQL.format('indicator_value'))} AS cve_id, severity, severity_score
  FROM ({NORMALIZE_NVD_SQL})
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY last_seen DESC NULLS LAST, ingest_seq DESC) = 1),
configs AS (SELECT ingest_seq, unnest(cve.configurations) AS c FROM cve_items),
nodes AS (SELECT ingest_seq, unnest(c.nodes) AS n FROM configs),
matches AS (SELECT ingest_seq, unnest(n.cpeMatch) AS m FROM nodes),
fields AS (SELECT ingest_seq, string_split(replace(m.criteria, '\:', chr(1)), ':') AS f
           FROM matches WHERE m.vulnerable AND starts_with(m.criteria, 'cpe:2.3:')),
vendors AS (SELECT ingest_seq, list_sort(list(DISTINCT replace(f[4], chr(1), '\:'))) AS vendors
            FROM fields WHERE f[4] <> '' AND f[5] <> '' GROUP BY 1)
SELECT cve_id, pulses, last_pulse, severity, severity_score, coalesce(vendors, []) AS vendors
FROM named LEFT JOIN latest USING (cve_id) LEFT JOIN vendors USING (ingest_seq)
"""

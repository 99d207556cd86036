"""Block lists and firewall rules derived from the scored threat table.

Candidates are flagged rows classed by the shape of their value. Distinct IP
and domain lists are numbered in binary text order without a single-task sort
(see ``number_rows``); script and hosts lines are computed from those numbers,
so every line of every file is a row with its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.ordering import number_rows
from ioclake.functions.text import indicator_kind, strip_edges
from ioclake.functions.times import iso_utc_text

DEFAULT_SET_NAME = "threat_blocklist"
DESCRIPTION_CHARS = 200
PREVIEW = 10


class MissingFlagColumn(ValueError):
    """The scored table has no block_recommended column."""


def block_candidates(scored: DataFrame) -> DataFrame:
    """Flagged rows with ``value`` (edges stripped) and ``kind`` ip, domain or other."""
    if "block_recommended" not in scored.columns:
        raise MissingFlagColumn("scored table has no block_recommended column")
    value = strip_edges(F.col("indicator_value"))
    return scored.filter(F.col("block_recommended")).select(
        "*", value.alias("value"), indicator_kind(value).alias("kind")
    )


def _distinct_values(candidates: DataFrame, kind: str, name: str) -> DataFrame:
    values = candidates.filter(F.col("kind") == kind).select(F.col("value").alias(name)).distinct()
    numbered = number_rows(values, [F.asc(name)], "line")
    return numbered.select(F.col("line").cast("int").alias("line"), name)


def ip_blocklist(candidates: DataFrame) -> DataFrame:
    """Distinct IPs to block, numbered in ascending binary text order."""
    return _distinct_values(candidates, "ip", "ip")


def domain_blocklist(candidates: DataFrame) -> DataFrame:
    """Distinct domains to block (case kept), numbered in ascending binary text order."""
    return _distinct_values(candidates, "domain", "domain")


def ipset_rules(spark: SparkSession, ips: DataFrame, set_name: str = DEFAULT_SET_NAME) -> DataFrame:
    """Command lines of the script that loads the IP list into a set and drops its traffic."""
    head = [
        "set -e",
        f"ipset create {set_name} hash:ip -exist",
        f"ipset flush {set_name}",
    ]
    tail = [
        f"iptables -I INPUT  -m set --match-set {set_name} src -j DROP 2>/dev/null || true",
        f"iptables -I OUTPUT -m set --match-set {set_name} dst -j DROP 2>/dev/null || true",
    ]
    first = spark.createDataFrame([(i + 1, t) for i, t in enumerate(head)], "line int, text string")
    body = ips.select(
        (F.col("line") + len(head)).cast("int").alias("line"),
        F.concat(F.lit(f"ipset add {set_name} "), F.col("ip")).alias("text"),
    )
    count = ips.agg(F.count(F.lit(1)).alias("_n"))
    last = spark.createDataFrame([(i + 1, t) for i, t in enumerate(tail)], "k int, text string").crossJoin(
        count
    ).select((F.col("_n") + len(head) + F.col("k")).cast("int").alias("line"), "text")
    return first.unionByName(body).unionByName(last)


def hosts_rules(domains: DataFrame) -> DataFrame:
    """Two sinkhole lines per domain, bare then www-prefixed, numbered from 1."""
    pairs = domains.select(
        "line", "domain", F.posexplode(F.array(F.lit(""), F.lit("www."))).alias("k", "prefix")
    )
    return pairs.select(
        ((F.col("line") - 1) * 2 + F.col("k") + 1).cast("int").alias("line"),
        F.concat(F.lit("0.0.0.0  "), F.col("prefix"), F.col("domain")).alias("text"),
    )


RULE_COLUMNS = [
    "indicator_value", "indicator_type", "source", "threat_type", "predicted_severity",
    "predicted_score", "confidence", "country", "description", "action", "generated_at",
]


def structured_rules(candidates: DataFrame, as_of) -> DataFrame:
    """One block rule per flagged row, every kind included."""
    return candidates.select(
        "indicator_value", "indicator_type", "source", "threat_type", "predicted_severity",
        "predicted_score", "confidence", "country",
        F.coalesce(F.substring("description", 1, DESCRIPTION_CHARS), F.lit("")).alias("description"),
        F.lit("block").alias("action"),
        as_of.alias("generated_at"),
    )


def rule_totals(candidates: DataFrame, ips: DataFrame, domains: DataFrame) -> DataFrame:
    """One row: total_rules, ips_blocked, domains_blocked."""
    return (
        candidates.agg(F.count(F.lit(1)).alias("total_rules"))
        .crossJoin(ips.agg(F.count(F.lit(1)).alias("ips_blocked")))
        .crossJoin(domains.agg(F.count(F.lit(1)).alias("domains_blocked")))
    )


def _name_counts(df: DataFrame, column: str) -> DataFrame:
    """Sorted (name, count) list of a column's non-null values; one entry per distinct value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.agg(
        F.coalesce(
            F.array_sort(F.collect_list(F.struct("name", "count"))),
            F.array().cast("array<struct<name:string,count:bigint>>"),
        ).alias(column)
    )


REPORT_SCHEMA = (
    "status string, total_blocked bigint, ips_blocked bigint, domains_blocked bigint, "
    "by_severity array<struct<name:string,count:bigint>>, "
    "by_source array<struct<name:string,count:bigint>>"
)


def failed_report(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("failed", 0, 0, 0, [], [])], REPORT_SCHEMA)


def block_report(candidates: DataFrame, ips: DataFrame, domains: DataFrame,
                 dry_run: bool = False) -> DataFrame:
    """What a block-list update covers; status no_action, dry_run or success."""
    totals = rule_totals(candidates, ips, domains)
    by_severity = _name_counts(candidates, "predicted_severity").withColumnRenamed(
        "predicted_severity", "by_severity"
    )
    by_source = _name_counts(candidates, "source").withColumnRenamed("source", "by_source")
    status = (
        F.when(F.col("total_rules") == 0, F.lit("no_action"))
        .when(F.lit(dry_run), F.lit("dry_run"))
        .otherwise(F.lit("success"))
    )
    return totals.crossJoin(by_severity).crossJoin(by_source).select(
        status.alias("status"),
        F.col("total_rules").alias("total_blocked"),
        "ips_blocked",
        "domains_blocked",
        "by_severity",
        "by_source",
    )


def enforcement_plan(rules: DataFrame, as_of) -> DataFrame:
    """Dry run of stored rules: IP and domain action counts (no dedup) and ten-value previews."""
    value = strip_edges(F.col("indicator_value"))
    actions = rules.select(value.alias("value")).withColumn("kind", indicator_kind(F.col("value")))
    counts = actions.agg(
        F.count_if(F.col("kind") == "ip").alias("ips"),
        F.count_if(F.col("kind") == "domain").alias("domains"),
    )

    def preview(kind: str, name: str) -> DataFrame:
        top = actions.filter(F.col("kind") == kind).orderBy("value").limit(PREVIEW)
        return top.agg(F.array_sort(F.collect_list("value")).alias(name))

    return counts.crossJoin(preview("ip", "ip_preview")).crossJoin(
        preview("domain", "domain_preview")
    ).select(
        F.lit("dry_run").alias("status"),
        F.lit("dry_run").alias("backend"),
        "ips",
        "domains",
        "ip_preview",
        "domain_preview",
        as_of.alias("applied_at"),
    )


def blocklist_diff(previous_ips: DataFrame, previous_domains: DataFrame,
                   candidates: DataFrame) -> DataFrame:
    """Entries an update adds to or drops from the IP and domain lists.

    ``previous_*`` hold the current files' entries (column ``value``);
    ``candidates`` are the update's block candidates. Values compare exactly.
    """
    def diff(kind: str, before: DataFrame) -> DataFrame:
        old = before.select("value").distinct().withColumn("_old", F.lit(True))
        new = (
            candidates.filter(F.col("kind") == kind).select("value").distinct()
            .withColumn("_new", F.lit(True))
        )
        both = old.join(new, "value", "full_outer")
        return both.filter(F.col("_old").isNull() | F.col("_new").isNull()).select(
            F.lit(kind).alias("kind"),
            "value",
            F.when(F.col("_old").isNull(), F.lit("added")).otherwise(F.lit("dropped")).alias("change"),
        )

    return diff("ip", previous_ips).unionByName(diff("domain", previous_domains))


def apply_log_line(plan: DataFrame) -> DataFrame:
    """The apply-log JSON line of a plan row: status, ips, domains, applied_at, backend."""
    return plan.select(
        F.to_json(
            F.struct(
                "status", "ips", "domains", iso_utc_text(F.col("applied_at")).alias("applied_at"),
                "backend",
            )
        ).alias("value")
    )


# ------------------------------------------------------------ reference SQL
# The block-list results stated in SQL (DuckDB dialect) over the scored table,
# used by the tests as an independent statement of each result.

_STRIP_SQL = r"regexp_replace(indicator_value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
_IP_SQL = r"'[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'"
_DOMAIN_SQL = r"'([A-Za-z0-9-]+\.)+[A-Za-z]{2,}'"

BLOCK_CANDIDATES_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(value, {_IP_SQL}) THEN 'ip'
               WHEN regexp_full_match(value, {_DOMAIN_SQL}) THEN 'domain'
               ELSE 'other' END AS kind
FROM (SELECT *, {_STRIP_SQL} AS value FROM scored_threats WHERE block_recommended)
"""

IP_BLOCKLIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ip) AS INTEGER) AS line, ip
FROM (SELECT DISTINCT value AS ip FROM ({BLOCK_CANDIDATES_SQL}) WHERE kind = 'ip')
"""

DOMAIN_BLOCKLIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY domain) AS INTEGER) AS line, domain
FROM (SELECT DISTINCT value AS domain FROM ({BLOCK_CANDIDATES_SQL}) WHERE kind = 'domain')
"""

IPSET_RULES_SQL = f"""
WITH ips AS ({IP_BLOCKLIST_SQL}), n AS (SELECT count(*) AS n FROM ips)
SELECT 1 AS line, 'set -e' AS text
UNION ALL SELECT 2, 'ipset create {DEFAULT_SET_NAME} hash:ip -exist'
UNION ALL SELECT 3, 'ipset flush {DEFAULT_SET_NAME}'
UNION ALL SELECT line + 3, 'ipset add {DEFAULT_SET_NAME} ' || ip FROM ips
UNION ALL SELECT n + 4, 'iptables -I INPUT  -m set --match-set {DEFAULT_SET_NAME} src -j DROP 2>/dev/null || true' FROM n
UNION ALL SELECT n + 5, 'iptables -I OUTPUT -m set --match-set {DEFAULT_SET_NAME} dst -j DROP 2>/dev/null || true' FROM n
"""

HOSTS_RULES_SQL = f"""
SELECT CAST(line * 2 - 1 AS INTEGER) AS line, '0.0.0.0  ' || domain AS text FROM ({DOMAIN_BLOCKLIST_SQL})
UNION ALL
SELECT CAST(line * 2 AS INTEGER), '0.0.0.0  www.' || domain FROM ({DOMAIN_BLOCKLIST_SQL})
"""

SCORED_AS_OF_SQL = "(SELECT timezone('UTC', max(pipeline_timestamp)) FROM scored_threats)"

STRUCTURED_RULES_SQL = f"""
SELECT indicator_value, indicator_type, source, threat_type, predicted_severity, predicted_score,
       confidence, country, coalesce(substring(description, 1, 200), '') AS description,
       'block' AS action, {SCORED_AS_OF_SQL} AS generated_at
FROM scored_threats WHERE block_recommended
"""

BLOCK_REPORT_SQL = f"""
WITH c AS ({BLOCK_CANDIDATES_SQL})
SELECT CASE WHEN (SELECT count(*) FROM c) = 0 THEN 'no_action' ELSE 'success' END AS status,
       (SELECT count(*) FROM c) AS total_blocked,
       (SELECT count(DISTINCT value) FROM c WHERE kind = 'ip') AS ips_blocked,
       (SELECT count(DISTINCT value) FROM c WHERE kind = 'domain') AS domains_blocked,
       coalesce((SELECT list({{'name': name, 'count': n}} ORDER BY name)
                 FROM (SELECT predicted_severity AS name, count(*) AS n FROM c
                       WHERE predicted_severity IS NOT NULL GROUP BY 1)), []) AS by_severity,
       coalesce((SELECT list({{'name': name, 'count': n}} ORDER BY name)
                 FROM (SELECT source AS name, count(*) AS n FROM c
                       WHERE source IS NOT NULL GROUP BY 1)), []) AS by_source
"""

ENFORCEMENT_STATUS_SQL = f"""
WITH c AS ({BLOCK_CANDIDATES_SQL}),
alerts AS (
  SELECT line FROM (SELECT line, log_seq FROM log_lines WHERE file = 'alerts.jsonl'
                    ORDER BY log_seq DESC LIMIT 20)
  WHERE json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'),
applies AS (
  SELECT line, log_seq FROM (SELECT line, log_seq FROM log_lines WHERE file = 'firewall_apply.jsonl'
                             ORDER BY log_seq DESC LIMIT 100)
  WHERE json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'),
last_apply AS (SELECT line FROM applies ORDER BY log_seq DESC LIMIT 1)
SELECT
  (SELECT count(*) FROM log_lines WHERE file = 'block_ips.txt' AND line <> ''
     AND NOT starts_with(line, '#')) AS blocked_ips,
  (SELECT count(DISTINCT value) FROM c WHERE kind = 'domain') AS blocked_domains,
  (SELECT count(*) FROM c) AS total_rules,
  CASE WHEN (SELECT count(*) FROM c) > 0
       THEN strftime({SCORED_AS_OF_SQL}, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' ELSE 'never' END
    AS rules_generated,
  (SELECT count(*) FROM alerts) AS recent_alerts,
  coalesce((SELECT list({{'severity': severity, 'count': n}} ORDER BY severity) FROM (
     SELECT coalesce(line->>'severity', 'unknown') AS severity, count(*) AS n FROM alerts GROUP BY 1)), [])
    AS alert_severities,
  coalesce((SELECT line->>'applied_at' FROM last_apply), 'never') AS last_rule_apply,
  coalesce((SELECT line->>'status' FROM last_apply), 'n/a') AS last_apply_status
"""

BLOCKLIST_DIFF_SQL = f"""
WITH c AS ({BLOCK_CANDIDATES_SQL}),
old AS (SELECT DISTINCT CASE file WHEN 'block_ips.txt' THEN 'ip' ELSE 'domain' END AS kind, line AS value
        FROM log_lines WHERE file IN ('block_ips.txt', 'block_domains.txt')
          AND line <> '' AND NOT starts_with(line, '#')),
new AS (SELECT DISTINCT kind, value FROM c WHERE kind IN ('ip', 'domain'))
SELECT kind, value, 'added' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT kind, value, 'dropped' FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""

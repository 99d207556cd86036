"""Report jobs over a tables folder: stored threats, dashboard views, logs, the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.ordering import number_top
from ioclake.functions.times import parse_iso_utc, utc_seconds_text
from ioclake.operators import context, insights, reports
from ioclake.session import read_table, table_path
from ioclake.sources import logs, store


def stored_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored threat history as written; a missing table reads as empty."""
    return store.read_stored(spark, table_path(tables_dir, "threat_history"))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored threats of the newest run only."""
    return store.latest_snapshot(stored_scan(spark, tables_dir))


def filter_threats(spark: SparkSession, tables_dir: str, severities: list[str] | None = None,
                   sources: list[str] | None = None) -> DataFrame:
    """Latest threats in the chosen severities and sources (default: every value)."""
    return reports.filter_threats(latest_snapshot(spark, tables_dir), severities, sources)


def search_indicators(spark: SparkSession, tables_dir: str, pattern: str | None = None,
                      indicator_type: str | None = None, severities: list[str] | None = None,
                      sources: list[str] | None = None) -> DataFrame:
    """The first 100 filtered threats matching a pattern, with the match count."""
    filtered = filter_threats(spark, tables_dir, severities, sources)
    return reports.search_indicators(filtered, pattern, indicator_type)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most filtered latest threats."""
    return reports.top_countries(filter_threats(spark, tables_dir))


def overview_kpis(spark: SparkSession, tables_dir: str, severities: list[str] | None = None,
                  sources: list[str] | None = None) -> DataFrame:
    """Headline figures of the filtered latest threats."""
    latest = latest_snapshot(spark, tables_dir)
    return reports.overview_kpis(latest, reports.filter_threats(latest, severities, sources))


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered latest threats per severity."""
    return reports.count_by(filter_threats(spark, tables_dir), "severity")


def source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered latest threats per source."""
    return reports.count_by(filter_threats(spark, tables_dir), "source")


def threat_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered latest threats per threat type."""
    return reports.count_by(filter_threats(spark, tables_dir), "threat_type")


def critical_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every critical stored row over all runs, by score."""
    return reports.critical_history(stored_scan(spark, tables_dir))


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, block counts and mean confidence of the scored table."""
    return reports.prediction_summary(read_table(spark, tables_dir, "scored_threats"))


# ---------------------------------------------------------------------- logs

def log_tail(spark: SparkSession, tables_dir: str, file: str = logs.ALERT_LOG, n: int = 100) -> DataFrame:
    """The last n lines of a JSON-lines log that parse as one object."""
    return logs.log_tail(read_table(spark, tables_dir, "log_lines"), file, n)


def recent_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty newest valid alerts of the alert log's tail."""
    return logs.recent_alerts(read_table(spark, tables_dir, "log_lines"))


def alert_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent alerts per severity."""
    return logs.alert_severity_counts(read_table(spark, tables_dir, "log_lines"))


def alert_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per feed and UTC hour over the whole alert log."""
    return logs.alert_rate(read_table(spark, tables_dir, "log_lines"))


def blocklist_scan(spark: SparkSession, tables_dir: str, file: str = logs.IP_LIST) -> DataFrame:
    """Entries of a block-list file."""
    return logs.blocklist_entries(read_table(spark, tables_dir, "log_lines"), file)


# -------------------------------------------------------------------- ledger

def run_ledger_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run ledger as typed rows."""
    return store.ledger_rows(read_table(spark, tables_dir, "run_ledger"))


def recent_runs(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The last ten recorded runs, newest first, with start time to the minute."""
    ledger = read_table(spark, tables_dir, "run_ledger")
    last = ledger.orderBy(F.desc("ledger_seq")).limit(n).select(
        "ledger_seq",
        F.substring(utc_seconds_text(parse_iso_utc(F.col("run_start"))), 1, 16).alias("run_time"),
        "duration_seconds",
        "status",
    )
    numbered = number_top(last, [F.desc_nulls_last("run_time"), F.desc("ledger_seq")], "line", n)
    return numbered.select(
        "ledger_seq", F.col("line").cast("int").alias("line"), "run_time", "duration_seconds", "status"
    )


# ------------------------------------------------------------------ history

def indicator_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each indicator moved through the stored runs."""
    return insights.indicator_history(stored_scan(spark, tables_dir))


def severity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and run: severity mix and mean score, and their change since the previous run."""
    return insights.severity_drift(stored_scan(spark, tables_dir))


def corroborated_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators that two or more feeds report, with their range of severities."""
    return insights.corroborated_indicators(stored_scan(spark, tables_dir))


def unblocked_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs and domains that raised alerts but stand on no current block list."""
    return logs.unblocked_alerts(read_table(spark, tables_dir, "log_lines"))


def alert_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stored history knew of each alert's indicator when the alert was raised."""
    return context.alert_context(read_table(spark, tables_dir, "log_lines"), stored_scan(spark, tables_dir))

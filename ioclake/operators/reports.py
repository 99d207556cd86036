"""Summaries and dashboard reports over unified, stored and scored threat rows.

All counts are exact and computed with partial (map-side) aggregation, so a
hot key costs one partial row per task. Every multi-dimension summary is one
pass: the dimensions are expanded into long form and aggregated together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ioclake.functions.ordering import number_rows, number_top
from ioclake.functions.scores import no_nan, round_half_even
from ioclake.operators.dedup import DEDUP_INDICATORS_SQL

STAT_DIMENSIONS = ["source", "severity", "indicator_type", "threat_type"]


def feed_severity_summary(deduped: DataFrame) -> DataFrame:
    """Distinct indicators per (source, severity), with their mean score."""
    return deduped.groupBy("source", "severity").agg(
        F.count(F.lit(1)).alias("indicators"),
        F.avg("severity_score").alias("mean_score"),
    )


def _long_form(df: DataFrame, dimensions: list[str], carry: list[str]) -> DataFrame:
    """One row per (input row, dimension) plus a "total" row, in one Expand-like pass."""
    entries = [F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    entries += [
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions
    ]
    return df.select(F.inline(F.array(*entries)), *carry)


def threat_stats(deduped: DataFrame) -> DataFrame:
    """Run statistics in long form: total with mean score, and counts per dimension value."""
    long = _long_form(deduped, STAT_DIMENSIONS, ["severity_score"])
    stats = long.filter(
        (F.col("dimension") == "total") | F.col("value").isNotNull()
    ).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(no_nan(F.col("severity_score"))).alias("_mean"),
    )
    return stats.select(
        "dimension",
        "value",
        "count",
        F.when(F.col("dimension") == "total", round_half_even(F.col("_mean"), 2)).alias("avg_score"),
    )


# ------------------------------------------------------------ dashboard view

def filter_threats(latest: DataFrame, severities: list[str] | None = None,
                   sources: list[str] | None = None) -> DataFrame:
    """Rows whose severity and source are in the chosen sets.

    ``None`` means every value present; null never matches and an empty set
    selects nothing.
    """
    def member(column: str, values: list[str] | None) -> Column:
        if values is None:
            return F.col(column).isNotNull()
        return F.col(column).isin(*values) if values else F.lit(False)

    return latest.filter(member("severity", severities) & member("source", sources))


SEARCH_COLUMNS = [
    "source", "indicator_type", "indicator_value", "threat_type", "severity",
    "severity_score", "country", "last_seen",
]
SEARCH_SHOWN = 100


def search_indicators(filtered: DataFrame, pattern: str | None = None,
                      indicator_type: str | None = None, shown: int = SEARCH_SHOWN) -> DataFrame:
    """The first ``shown`` matches by score, numbered, each carrying the total match count."""
    matches = filtered
    if pattern is not None:
        matches = matches.filter(F.col("indicator_value").rlike("(?iu)" + pattern))
    if indicator_type is not None and indicator_type != "all":
        matches = matches.filter(F.col("indicator_type") == indicator_type)
    order = [
        F.desc_nulls_last(no_nan(F.col("severity_score"))),
        *[F.asc_nulls_last(c) for c in
          ["source", "indicator_value", "indicator_type", "threat_type", "severity", "country",
           "last_seen"]],
    ]
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    top = number_top(matches.select(*SEARCH_COLUMNS), order, "line", shown)
    return top.crossJoin(total).select(
        F.col("line").cast("int").alias("line"), *SEARCH_COLUMNS, "total"
    )


TOP_COUNTRIES = 10


def top_countries(filtered: DataFrame, n: int = TOP_COUNTRIES) -> DataFrame:
    """The ``n`` countries with the most rows; empty and null countries left out."""
    counts = (
        filtered.filter(F.col("country").isNotNull() & (F.col("country") != ""))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = number_top(counts, [F.desc("count"), F.asc("country")], "rank", n)
    return ranked.select("country", "count", F.col("rank").cast("int").alias("rank"))


def overview_kpis(latest: DataFrame, filtered: DataFrame) -> DataFrame:
    """Headline figures of the filtered rows, compared with all latest rows."""
    everything = latest.agg(F.count(F.lit(1)).alias("_all"))
    score = no_nan(F.col("severity_score"))
    figures = filtered.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.avg(score).alias("_mean"),
        F.count_distinct("source").alias("active_sources"),
    )
    return figures.crossJoin(everything).select(
        "total",
        (F.col("total") - F.col("_all")).alias("filtered_out"),
        "critical",
        "high",
        F.when(F.col("total") == 0, F.lit(0.0))
        .otherwise(round_half_even(F.col("_mean"), 2))
        .alias("avg_score"),
        "active_sources",
    )


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of one column."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
    )


CRITICAL_ROWS_QUERY = """
SELECT indicator_value, severity, severity_score, country, xxhash64(*) AS _row_hash
FROM {threats}
WHERE severity = 'critical'
"""


def critical_history(history: DataFrame) -> DataFrame:
    """Every critical stored row over all runs, numbered by score, highest first.

    The selection is the saved SQL query over the history, bound to the
    DataFrame (no session-wide view). A hot indicator repeated over many runs
    shares one (score, value, country) key; the hash of the whole stored row
    breaks those ties, so the range partitioning can split them over tasks.
    """
    critical = history.sparkSession.sql(CRITICAL_ROWS_QUERY, threats=history)
    order = [
        F.desc_nulls_last(no_nan(F.col("severity_score"))),
        F.asc_nulls_last("indicator_value"),
        F.asc_nulls_last("country"),
        F.asc("_row_hash"),
    ]
    numbered = number_rows(critical, order, "line")
    return numbered.select("line", "indicator_value", "severity", "severity_score", "country")


# --------------------------------------------------------------- predictions

def prediction_summary(scored: DataFrame) -> DataFrame:
    """Counts and block counts per predicted severity, plus an all-rows summary row."""
    per_class = scored.groupBy("predicted_severity").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("block_recommended")).alias("to_block"),
        F.sum("confidence").alias("_conf_sum"),
        F.count("confidence").alias("_conf_n"),
    )
    # The all-rows row is rolled up from the per-class rows: a handful of rows.
    overall = per_class.agg(
        F.lit(None).cast("string").alias("predicted_severity"),
        F.sum("count").alias("count"),
        F.sum("to_block").alias("to_block"),
        round_half_even(F.sum("_conf_sum") / F.sum("_conf_n"), 3).alias("avg_confidence"),
    ).filter(F.col("count").isNotNull())
    classes = per_class.filter(F.col("predicted_severity").isNotNull()).select(
        "predicted_severity", "count", "to_block",
        F.lit(None).cast("double").alias("avg_confidence"),
    )
    return classes.unionByName(overall)



# ------------------------------------------------------------ reference SQL
# Summaries stated in SQL (DuckDB dialect) over the landed tables, used by the
# tests as an independent statement of each result.

FEED_SEVERITY_SUMMARY_SQL = f"""
SELECT source, severity, count(*) AS indicators, avg(severity_score) AS mean_score
FROM ({DEDUP_INDICATORS_SQL}) GROUP BY source, severity
"""

THREAT_STATS_SQL = f"""
WITH d AS ({DEDUP_INDICATORS_SQL})
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS count,
       round_even(avg(CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END), 2)
         AS avg_score
FROM d HAVING count(*) > 0
UNION ALL SELECT 'source', source, count(*), NULL FROM d WHERE source IS NOT NULL GROUP BY 2
UNION ALL SELECT 'severity', severity, count(*), NULL FROM d WHERE severity IS NOT NULL GROUP BY 2
UNION ALL SELECT 'indicator_type', indicator_type, count(*), NULL FROM d
  WHERE indicator_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'threat_type', threat_type, count(*), NULL FROM d
  WHERE threat_type IS NOT NULL GROUP BY 2
"""

LATEST_SQL = "(SELECT * FROM threat_history WHERE run_id = (SELECT max(run_id) FROM threat_history))"

FILTER_THREATS_SQL = f"SELECT * FROM {LATEST_SQL} WHERE severity IS NOT NULL AND source IS NOT NULL"

SEARCH_INDICATORS_SQL = f"""
WITH m AS (SELECT * FROM ({FILTER_THREATS_SQL})),
n AS (SELECT count(*) AS total FROM m),
ranked AS (
  SELECT *, row_number() OVER (
    ORDER BY CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END DESC NULLS LAST,
             source NULLS LAST, indicator_value NULLS LAST, indicator_type NULLS LAST,
             threat_type NULLS LAST, severity NULLS LAST, country NULLS LAST,
             last_seen NULLS LAST) AS line
  FROM m)
SELECT CAST(line AS INTEGER) AS line, source, indicator_type, indicator_value, threat_type,
       severity, severity_score, country, last_seen, total
FROM ranked, n WHERE line <= 100
"""

TOP_COUNTRIES_SQL = f"""
SELECT country, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, country) AS rank
  FROM ({FILTER_THREATS_SQL}) WHERE country IS NOT NULL AND country <> '' GROUP BY country)
WHERE rank <= 10
"""

OVERVIEW_KPIS_SQL = f"""
WITH f AS ({FILTER_THREATS_SQL})
SELECT count(*) AS total, count(*) - (SELECT count(*) FROM {LATEST_SQL}) AS filtered_out,
       count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'high') AS high,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(avg(
         CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END), 2) END AS avg_score,
       count(DISTINCT source) AS active_sources
FROM f
"""


def count_by_sql(column: str) -> str:
    return f"""
SELECT {column}, count(*) AS count FROM ({FILTER_THREATS_SQL})
WHERE {column} IS NOT NULL GROUP BY {column}
"""


SEVERITY_BREAKDOWN_SQL = count_by_sql("severity")
SOURCE_BREAKDOWN_SQL = count_by_sql("source")
THREAT_TYPE_BREAKDOWN_SQL = count_by_sql("threat_type")

CRITICAL_HISTORY_SQL = """
SELECT row_number() OVER (
         ORDER BY CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END DESC NULLS LAST,
                  indicator_value NULLS LAST, country NULLS LAST) AS line,
       indicator_value, severity, severity_score, country
FROM threat_history WHERE severity = 'critical'
"""

PREDICTION_SUMMARY_SQL = """
SELECT predicted_severity, count(*) AS count, count(*) FILTER (WHERE block_recommended) AS to_block,
       CAST(NULL AS DOUBLE) AS avg_confidence
FROM scored_threats WHERE predicted_severity IS NOT NULL GROUP BY predicted_severity
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE block_recommended), round_even(avg(confidence), 3)
FROM scored_threats HAVING count(*) > 0
"""

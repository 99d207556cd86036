"""Keep-first deduplication of unified rows, and ranking by score.

Deduplication is the one wide step of a batch run. ``row_number() == 1`` over
``(source, indicator_value)`` plans a partial ``WindowGroupLimit`` before the
exchange, so each map task forwards at most one row per key: a hot indicator
that fills a third of a feed still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ioclake.functions.ordering import number_rows
from ioclake.functions.scores import no_nan
from ioclake.operators.normalize import UNION_FEEDS_SQL

DEDUP_KEYS = ["source", "indicator_value"]
# Arrival order within a feed; unique per source, so "first" is well defined.
ARRIVAL_ORDER = ["ingest_seq", "ingest_pos", "indicator_type"]


def dedup_indicators(unified: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The first row per (source, indicator_value) in arrival order, columns unchanged.

    Rows that differ in a column named in ``within`` are kept apart.
    """
    first = Window.partitionBy(*within, *DEDUP_KEYS).orderBy(*ARRIVAL_ORDER)
    return (
        unified.withColumn("_arrival_rank", F.row_number().over(first))
        .filter(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def dedup_counted(unified: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Deduplicated rows, and a function that tells how many rows were removed.

    Both sides are counted while the result is first computed; the function
    waits for that.
    """
    before, after = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    once = dedup_indicators(unified.observe(before, rows)).observe(after, rows)
    return once, lambda: before.get["rows"] - after.get["rows"]


def score_order() -> list:
    """Score descending with null and NaN last, then source and value ascending, nulls last."""
    return [
        F.desc_nulls_last(no_nan(F.col("severity_score"))),
        F.asc_nulls_last("source"),
        F.asc_nulls_last("indicator_value"),
    ]


def rank_by_score(deduped: DataFrame) -> DataFrame:
    """Number the rows 1..n by score, highest first, missing scores last."""
    order = score_order() + [F.asc("ingest_seq"), F.asc("ingest_pos")]
    return number_rows(deduped, order, "rank")


# ------------------------------------------------------------ reference SQL
# Deduplication and ranking stated in SQL (DuckDB dialect) over the landed
# tables, used by the tests as an independent statement of each result.

DEDUP_INDICATORS_SQL = f"""
SELECT * EXCLUDE (arrival_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source, indicator_value
    ORDER BY ingest_seq NULLS FIRST, ingest_pos NULLS FIRST, indicator_type NULLS FIRST
  ) AS arrival_rank
  FROM ({UNION_FEEDS_SQL}))
WHERE arrival_rank = 1
"""

RANK_BY_SCORE_SQL = f"""
SELECT *, row_number() OVER (
  ORDER BY CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END DESC NULLS LAST,
           source NULLS LAST, indicator_value NULLS LAST, ingest_seq, ingest_pos) AS rank
FROM ({DEDUP_INDICATORS_SQL})
"""

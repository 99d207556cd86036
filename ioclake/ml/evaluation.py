"""Classification report over (label, prediction) pairs for all five severity classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ioclake.functions.scores import SEVERITIES, severity_label

REPORT_SCHEMA = "class string, precision double, recall double, f1 double, support bigint"


def _safe(num: float, den: float) -> float:
    return num / den if den else 0.0


def classification_report(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class "0".."4", then accuracy, macro and weighted rows.

    The pairs are reduced to a confusion table on the cluster; at most 25 cells
    (five labels by five predictions) come back to build the eight report rows.
    """
    cells = (
        pairs.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    confusion = {(int(r["label"]), int(r["prediction"])): int(r["n"]) for r in cells}
    total = sum(confusion.values())
    rows = []
    for c in range(len(SEVERITIES)):
        tp = confusion.get((c, c), 0)
        support = sum(n for (label, _), n in confusion.items() if label == c)
        predicted = sum(n for (_, pred), n in confusion.items() if pred == c)
        precision, recall = _safe(tp, predicted), _safe(tp, support)
        f1 = _safe(2 * precision * recall, precision + recall)
        rows.append((str(c), precision, recall, f1, support))
    hits = sum(n for (label, pred), n in confusion.items() if label == pred)
    acc = _safe(hits, total)
    rows.append(("accuracy", acc, acc, acc, total))
    k = len(SEVERITIES)
    rows.append((
        "macro avg",
        sum(r[1] for r in rows[:k]) / k,
        sum(r[2] for r in rows[:k]) / k,
        sum(r[3] for r in rows[:k]) / k,
        total,
    ))
    rows.append((
        "weighted avg",
        _safe(sum(r[1] * r[4] for r in rows[:k]), total),
        _safe(sum(r[2] * r[4] for r in rows[:k]), total),
        _safe(sum(r[3] * r[4] for r in rows[:k]), total),
        total,
    ))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def scored_pairs(scored: DataFrame) -> DataFrame:
    """(label, prediction) pairs of a scored table: feed severity against predicted severity."""
    return scored.select(
        severity_label(F.col("severity")).alias("label"),
        severity_label(F.col("predicted_severity")).alias("prediction"),
    )


# ------------------------------------------------------------ reference SQL
# The report over the scored table stated in SQL (DuckDB dialect), used by the
# tests as an independent statement of the result.

_LABEL_SQL = "coalesce(CASE {c} WHEN 'info' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 " \
             "WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END, 0)"

CLASSIFICATION_REPORT_SQL = f"""
WITH pairs AS (
  SELECT {_LABEL_SQL.format(c='severity')} AS label,
         {_LABEL_SQL.format(c='predicted_severity')} AS prediction
  FROM scored_threats),
classes AS (SELECT unnest(range(5)) AS c),
per AS (
  SELECT c,
    (SELECT count(*) FROM pairs WHERE label = c AND prediction = c) AS tp,
    (SELECT count(*) FROM pairs WHERE label = c) AS support,
    (SELECT count(*) FROM pairs WHERE prediction = c) AS predicted
  FROM classes),
m AS (
  SELECT c, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r
  FROM per),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM m),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS hits FROM pairs)
SELECT CAST(c AS VARCHAR) AS class, p AS precision, r AS recall, f1, support FROM f
UNION ALL SELECT 'accuracy', hits / n, hits / n, hits / n, n FROM tot
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted avg', sum(p * support) / (SELECT n FROM tot),
  sum(r * support) / (SELECT n FROM tot), sum(f1 * support) / (SELECT n FROM tot), (SELECT n FROM tot)
FROM f
"""

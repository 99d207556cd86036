"""Model features, class labels, the training gate, the exact stratified split and class weights.

The vocabularies are fixed, so every feature is a plain column expression (no
``StringIndexer`` fit, no extra pass). The split and the folds rank rows inside
(label, hash bucket) groups: the number of buckets grows with the largest
class, so no single task ever sorts a whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.functions.scores import (
    block_recommended, no_nan, predicted_score, severity_label,
)

# Feature vocabularies, in feature order.
INDICATOR_TYPES = ["ip", "domain", "url", "file_hash", "cve", "unknown"]
SOURCES = ["abuseipdb", "otx", "virustotal", "nvd"]
THREAT_TYPES = ["malware", "phishing", "botnet", "vulnerability", "suspicious", "apt"]
COUNTRIES = ["US", "CN", "RU", "DE", "NL", "FR", "GB", "KR", "BR", "IN", "UA", "IR"]
TAG_KEYWORDS = ["malware", "phishing", "botnet", "ransomware", "apt", "trojan", "spyware", "c2", "exploit"]
DESCRIPTION_CAP = 500

FEATURE_NAMES = (
    ["severity_score"]
    + [f"type_{t}" for t in INDICATOR_TYPES]
    + [f"source_{s}" for s in SOURCES]
    + [f"threat_{t}" for t in THREAT_TYPES]
    + [f"country_{c}" for c in COUNTRIES]
    + ["country_other", "has_country"]
    + [f"tag_{k}" for k in TAG_KEYWORDS]
    + ["desc_length"]
)

# Prefix of the feature columns the model reads.
MODEL_PREFIX = "f_"
MODEL_INPUTS = [MODEL_PREFIX + name for name in FEATURE_NAMES]

MIN_TRAINING_ROWS = 50
TEST_FRACTION = 0.2
SEED = 42
FOLDS = 5
# Upper bound on rows a single (label, bucket) ranking group holds.
ROWS_PER_BUCKET = 200_000


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def feature_columns(prefix: str = "") -> list[Column]:
    """The 41 features as double columns, in fixed order; null inputs give 0.

    ``prefix`` is put before every name, so the model's inputs do not collide
    with the stored columns they are built from.
    """
    country = F.col("country")
    tags = F.lower(F.col("tags"))
    cols = [F.coalesce(no_nan(F.col("severity_score")), F.lit(0.0))]
    cols += [_flag(F.col("indicator_type") == t) for t in INDICATOR_TYPES]
    cols += [_flag(F.col("source") == s) for s in SOURCES]
    cols += [_flag(F.col("threat_type") == t) for t in THREAT_TYPES]
    cols += [_flag(country == c) for c in COUNTRIES]
    cols += [_flag((country != "") & ~country.isin(*COUNTRIES)), _flag(country != "")]
    cols += [_flag(tags.contains(k)) for k in TAG_KEYWORDS]
    cols += [
        F.coalesce(
            F.least(F.length("description"), F.lit(DESCRIPTION_CAP)) / F.lit(float(DESCRIPTION_CAP)),
            F.lit(0.0),
        )
    ]
    return [c.cast("double").alias(prefix + name) for c, name in zip(cols, FEATURE_NAMES)]


def threat_features(rows: DataFrame) -> DataFrame:
    """source, indicator_value and the 41 features of each row."""
    return rows.select("source", "indicator_value", *feature_columns())


def severity_labels(rows: DataFrame) -> DataFrame:
    """source, indicator_value, severity and its class label 0-4."""
    return rows.select("source", "indicator_value", "severity",
                       severity_label(F.col("severity")).alias("label"))


def labelled_rows(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Stored rows with their features and label, ready for the split and the forest, and the columns in ``also``.

    ``row_key`` hashes every stored column, so it names a row independently of
    partitioning (identical rows share it, which cannot change any result).
    """
    stored = [c for c in schemas.STORED_COLUMNS if c in rows.columns]
    return rows.select(
        "source", "indicator_value", "severity", *also,
        F.xxhash64(*[F.col(c) for c in stored]).alias("row_key"),
        severity_label(F.col("severity")).alias("label"),
        *feature_columns(MODEL_PREFIX),
    )


def label_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("count"))


def training_gate(labelled: DataFrame, min_records: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Class distribution, and whether there are enough rows to train."""
    counts = label_counts(labelled)
    total = counts.agg(F.sum("count").alias("_total"))
    return counts.crossJoin(total).select(
        F.col("label").cast("int").alias("label"),
        "count",
        F.when(F.col("_total") >= min_records, F.lit("train")).otherwise(F.lit("skip")).alias("decision"),
    )


def gate_passes(labelled: DataFrame, min_records: int = MIN_TRAINING_ROWS) -> bool:
    return labelled.count() >= min_records


def test_quotas(counts: dict[int, int], fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Test rows per label: ceil(fraction * n) shared by largest remainder, ties to the smaller label."""
    n = sum(counts.values())
    if n == 0:
        return {}
    total = math.ceil(round(fraction * n, 9))
    quotas = {label: (total * c) // n for label, c in counts.items()}
    rest = total - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda label: (-((total * counts[label]) % n), label))
    for label in by_remainder[:rest]:
        quotas[label] += 1
    return quotas


def _collect_counts(labelled: DataFrame) -> dict[int, int]:
    # At most five rows: one per class label.
    return {int(r["label"]): int(r["count"]) for r in label_counts(labelled).collect()}


def rank_within_label(labelled: DataFrame, seed: int, counts: dict[int, int]) -> DataFrame:
    """Add ``label_rank`` (1-based): a seeded, partition-independent order within each label.

    Rows are ordered by (hash, row_key) where the hash comes from the seed and
    the row. Buckets are consecutive ranges of the hash, so their number doesn't
    change the order. Ranking runs per (label, bucket) group and bucket offsets
    are added from a small per-bucket count table.
    """
    largest = max(counts.values()) if counts else 1
    buckets = max(1, math.ceil(largest / ROWS_PER_BUCKET))
    keyed = labelled.withColumn("_h", F.xxhash64(F.lit(seed), F.col("row_key"))).withColumn(
        "_bucket", F.shiftright((F.shiftright("_h", 32) + F.lit(2**31)) * F.lit(buckets), 32)
    )
    in_bucket = Window.partitionBy("label", "_bucket").orderBy("_h", "row_key")
    ranked = keyed.withColumn("_rn", F.row_number().over(in_bucket))
    # One row per (label, bucket); adaptive execution broadcasts it while it is small.
    sizes = keyed.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy("label").orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("label", "_bucket", "_offset")
    return (
        ranked.join(offsets, ["label", "_bucket"])
        .withColumn("label_rank", F.col("_offset") + F.col("_rn"))
        .drop("_h", "_bucket", "_rn", "_offset")
    )


def stratified_split(labelled: DataFrame, seed: int = SEED, fraction: float = TEST_FRACTION) -> DataFrame:
    """Mark ``is_test`` on exactly the largest-remainder quota of each label."""
    counts = _collect_counts(labelled)
    quotas = test_quotas(counts, fraction)
    quota = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))]) if quotas \
        else F.create_map().cast("map<int,int>")
    ranked = rank_within_label(labelled, seed, counts)
    return ranked.withColumn(
        "is_test", F.col("label_rank") <= F.coalesce(F.try_element_at(quota, F.col("label")), F.lit(0))
    ).drop("label_rank")


def assign_folds(labelled: DataFrame, seed: int = SEED, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` 0..folds-1: per label, fold sizes differ by at most one."""
    counts = _collect_counts(labelled)
    ranked = rank_within_label(labelled, seed, counts)
    return ranked.withColumn("fold", ((F.col("label_rank") - 1) % folds).cast("int")).drop("label_rank")


def class_weights(training: DataFrame) -> DataFrame:
    """weight = n / (k * count) per label present among training rows."""
    counts = label_counts(training)
    totals = counts.agg(F.sum("count").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(totals).select(
        F.col("label").cast("int").alias("label"),
        "count",
        (F.col("_n") / (F.col("_k") * F.col("count"))).cast("double").alias("weight"),
    )


def with_weights(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each row's class weight (a five-row table, broadcast)."""
    return rows.join(F.broadcast(weights.select("label", "weight")), "label", "left").withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(1.0))
    )


def block_decision(predicted: DataFrame) -> DataFrame:
    """Numeric score and block flag of each row's predicted severity."""
    return predicted.select(
        "source", "indicator_value", "predicted_severity",
        predicted_score(F.col("predicted_severity")).alias("predicted_score"),
        block_recommended(F.col("predicted_severity")).alias("block_recommended"),
    )


# ------------------------------------------------------------ reference SQL
# Features, labels, the gate and the class weights stated in SQL (DuckDB
# dialect) over the latest stored run, used by the tests as an independent
# statement of each result.

LATEST_RUN_SQL = "(SELECT * FROM threat_history WHERE run_id = (SELECT max(run_id) FROM threat_history))"

LABEL_SQL = ("coalesce(CASE severity WHEN 'info' THEN 0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 "
             "WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END, 0)")


def _flag_sql(cond: str) -> str:
    return f"CASE WHEN {cond} THEN 1.0 ELSE 0.0 END"


def _features_sql() -> str:
    country_list = ", ".join(f"'{c}'" for c in COUNTRIES)
    cols = ["coalesce(CASE WHEN isnan(severity_score) THEN NULL ELSE severity_score END, 0.0)"]
    cols += [_flag_sql(f"indicator_type = '{t}'") for t in INDICATOR_TYPES]
    cols += [_flag_sql(f"source = '{s}'") for s in SOURCES]
    cols += [_flag_sql(f"threat_type = '{t}'") for t in THREAT_TYPES]
    cols += [_flag_sql(f"country = '{c}'") for c in COUNTRIES]
    cols += [_flag_sql(f"country <> '' AND country NOT IN ({country_list})"), _flag_sql("country <> ''")]
    cols += [_flag_sql(f"contains(lower(tags), '{k}')") for k in TAG_KEYWORDS]
    cols += [f"coalesce(least(length(description), {DESCRIPTION_CAP}) / {float(DESCRIPTION_CAP)}, 0.0)"]
    return ",\n       ".join(f"CAST({c} AS DOUBLE) AS {n}" for c, n in zip(cols, FEATURE_NAMES))


THREAT_FEATURES_SQL = f"SELECT source, indicator_value,\n       {_features_sql()}\nFROM {LATEST_RUN_SQL}"

SEVERITY_LABELS_SQL = f"SELECT source, indicator_value, severity, {LABEL_SQL} AS label FROM {LATEST_RUN_SQL}"

TRAINING_GATE_SQL = f"""
SELECT label, count(*) AS count,
       CASE WHEN sum(count(*)) OVER () >= {MIN_TRAINING_ROWS} THEN 'train' ELSE 'skip' END AS decision
FROM (SELECT {LABEL_SQL} AS label FROM {LATEST_RUN_SQL}) GROUP BY label
"""

# Test quotas by largest remainder, then the training count of every label.
CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT {LABEL_SQL} AS label, count(*) AS n_l FROM {LATEST_RUN_SQL} GROUP BY 1),
t AS (SELECT sum(n_l) AS n, CAST(ceil(round({TEST_FRACTION} * sum(n_l), 9)) AS BIGINT) AS total FROM c),
q AS (SELECT label, n_l, (total * n_l) // n AS base, (total * n_l) % n AS rem, total, n FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos,
             total - sum(base) OVER () AS rest FROM q),
train AS (SELECT label, n_l - base - CASE WHEN pos <= rest THEN 1 ELSE 0 END AS count FROM r)
SELECT label, count,
       CAST(sum(count) OVER () AS DOUBLE) / (count(*) OVER () * count) AS weight
FROM train WHERE count > 0
"""

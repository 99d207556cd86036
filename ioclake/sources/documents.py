"""JSON documents: the block rules, and the run history.

Documents written by this library have one element of their list a line (see
``sinks.text.write_json_list``), so many tasks read one together. Others, laid
out in any way, are read whole by one task a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake import schemas
from ioclake.functions.times import parse_iso_utc
from ioclake.session import path_exists
from ioclake.sinks.text import write_json_list

RULE_FIELDS = [
    ("indicator_value", T.StringType()), ("indicator_type", T.StringType()),
    ("source", T.StringType()), ("threat_type", T.StringType()),
    ("predicted_severity", T.StringType()), ("predicted_score", T.DoubleType()),
    ("confidence", T.DoubleType()), ("country", T.StringType()), ("description", T.StringType()),
    ("action", T.StringType()), ("generated_at", T.StringType()),
]
RULE = T.StructType([T.StructField(n, t) for n, t in RULE_FIELDS])
HEADER_FIELDS = [
    ("total_rules", T.LongType()), ("ips_blocked", T.LongType()), ("domains_blocked", T.LongType()),
]
RULES_DOCUMENT = T.StructType(
    [T.StructField("generated_at", T.StringType())]
    + [T.StructField(n, t) for n, t in HEADER_FIELDS]
    + [T.StructField("rules", T.ArrayType(RULE))]
)


def _typed_rules(rules: DataFrame) -> DataFrame:
    return rules.select(
        *[F.col(n) for n, _ in RULE_FIELDS if n != "generated_at"],
        parse_iso_utc(F.col("generated_at")).alias("generated_at"),
    )


def _list_of(spark: SparkSession, path: str, opening: str, element: T.StructType) -> tuple[DataFrame, DataFrame] | None:
    """The opening line, and the elements of a list that has one a line; none for another layout."""
    lines, line = spark.read.text(path), F.col("value")
    opens = line.startswith(opening) & line.endswith("[")
    holds_row = (line.startswith("{") | line.startswith(",{")) & line.endswith("}")
    if not lines.agg(F.bool_or(opens) & F.bool_and(opens | holds_row | line.startswith("]"))).first()[0]:
        return None
    rows = lines.where(holds_row).select(F.from_json(F.ltrim("value", F.lit(",")), element).alias("row"))
    return lines.where(opens), rows.select("row.*")


def read_rules_document(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(header, rules) of the rules document; it is an error if there is none."""
    found = _list_of(spark, path, '{"generated_at"', RULE)
    if found:
        first, rules = found
        docs = first.select(F.from_json(F.concat("value", F.lit("]}")), RULES_DOCUMENT).alias("doc")).select("doc.*")
    else:
        docs = spark.read.schema(RULES_DOCUMENT).option("multiLine", True).json(path)
        rules = docs.select(F.inline("rules"))
    header = docs.select(
        parse_iso_utc(F.col("generated_at")).alias("generated_at"), *[n for n, _ in HEADER_FIELDS]
    )
    return header, _typed_rules(rules)


def write_run_history_document(spark: SparkSession, ledger: DataFrame, path: str) -> None:
    """The run ledger as one JSON array, in the order of the runs' numbers."""
    rows = ledger.select(F.col("ledger_seq").alias("line"), F.to_json(F.struct(*schemas.RUN_LEDGER.fieldNames())).alias("text"))
    write_json_list(spark, "[", rows, "]", path)


def read_run_history_document(spark: SparkSession, path: str) -> DataFrame:
    """Run summaries kept as one JSON array, one row each; none if there is no such document.

    Runs without a number are numbered in the order of the document.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.RUN_LEDGER)
    found = _list_of(spark, path, "[", schemas.RUN_LEDGER)
    runs = found[1] if found else spark.read.schema(schemas.RUN_LEDGER).option("multiLine", True).json(path)
    return runs.withColumn("ledger_seq", F.coalesce("ledger_seq", F.monotonically_increasing_id() + 1))

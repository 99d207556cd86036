"""Ordered text exports (block lists, scripts, hosts files) written by Spark.

Lines arrive as ``(line, text)`` rows numbered in file order. They are
range-partitioned on the line number and sorted within partitions, so part
files concatenate in file order without one task ever holding the whole list;
``single_file=True`` opts into one part file for consumers that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECTION_HEADER = 0
SECTION_BODY = 1
SECTION_FOOTER = 2


def write_lines(spark: SparkSession, header: list[str], body: DataFrame, footer: list[str],
                path: str, single_file: bool = False) -> None:
    """Write header lines, the body's ``text`` rows in ``line`` order, then footer lines."""
    head = spark.createDataFrame(
        [(SECTION_HEADER, i, t) for i, t in enumerate(header)], "section int, line long, text string"
    )
    tail = spark.createDataFrame(
        [(SECTION_FOOTER, i, t) for i, t in enumerate(footer)], "section int, line long, text string"
    )
    lines = head.unionByName(
        body.selectExpr(f"{SECTION_BODY} AS section", "CAST(line AS long) AS line", "text")
    ).unionByName(tail)
    if single_file:
        ordered = lines.coalesce(1).sortWithinPartitions("section", "line")
    else:
        ordered = lines.repartitionByRange("section", "line").sortWithinPartitions("section", "line")
    ordered.select("text").write.mode("overwrite").text(path)


def write_json_list(spark: SparkSession, opening: str, rows: DataFrame, closing: str, path: str,
                    single_file: bool = False) -> None:
    """Write one JSON document that holds a list, with one row of the list a line.

    ``opening`` ends with the list's ``[`` and ``closing`` begins with its ``]``. Part
    files one after the other are the document, so many tasks write it. ``rows``
    has ``line``, which orders the list, and ``text``, JSON without line breaks.
    """
    first = rows.agg(F.min("line")).first()[0]
    comma = F.when(F.col("line") == first, "").otherwise(",")
    write_lines(spark, [opening], rows.select("line", F.concat(comma, "text").alias("text")), [closing], path, single_file)

"""Numbering rows in a total order without moving all rows into one task.

A window with no partition key would sort every row in a single task. Instead
rows are range-partitioned on the order, sorted within each partition, and
numbered by partition offset plus position. The ranged rows are checkpointed so
the per-partition counts and the numbering see one fixed partitioning, also
after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ioclake.session import checkpoint_root

_PART = "_numbering_part"
_LOCAL = "_numbering_local"
_COUNT = "_numbering_count"
_OFFSET = "_numbering_offset"


def number_rows(df: DataFrame, order: list[Column], name: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering rows start, start+1, ... in ``order``.

    ``order`` must be a total order (or tie only identical rows) for the
    numbering to be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33),
        )
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, not by the data.
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum(_COUNT).over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PART, _OFFSET)
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + F.lit(start))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def number_top(df: DataFrame, order: list[Column], name: str, n: int) -> DataFrame:
    """The first n rows in ``order``, numbered 1..n (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))

"""Merging the many small files of a stored history into few large ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ioclake import schemas
from ioclake.session import folder_bytes, path_exists
from ioclake.sources.store import COMPACTED, history_folders, read_stored

FILE_BYTES = 256 * 1024 * 1024


def compact_history(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> bool:
    """Write a history's rows anew in files of about ``file_bytes``; tell whether there was anything to do.

    The new files count only once all are written, so a stopped compaction
    leaves the history as it was. Runs written later lie beside them and replace
    their own rows. Earlier files stay for readers that still use them; nothing
    reads them afterwards, and storage rules may remove them. Runs that are
    written during a compaction aren't part of it: let it run between them.
    """
    rows, runs = history_folders(spark, path)
    if not path_exists(spark, runs):
        return False
    size = folder_bytes(spark, runs) + (folder_bytes(spark, rows) if rows else -folder_bytes(spark, os.path.join(path, COMPACTED)))
    number = int(os.path.basename(os.path.dirname(rows))) + 1 if rows else 1
    (
        # Runs stay together, so that a reader of one run skips most files; the hash spreads a large run.
        read_stored(spark, path)
        .repartitionByRange(max(1, math.ceil(size / file_bytes)), "run_id", F.xxhash64(*schemas.STORED_COLUMNS))
        .sortWithinPartitions("run_id")
        .write.mode("overwrite").parquet(os.path.join(path, COMPACTED, f"{number:06d}", "rows"))
    )
    return True

"""Shared pieces of the packaged jobs: the run time of a tables folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ioclake.session import read_table

LANDED_TABLES = ["abuse_pages", "otx_pages", "vt_lookups", "cve_items"]


def landed_as_of(spark: SparkSession, tables_dir: str) -> datetime:
    """The run time of a batch over a tables folder: the newest landing time of any feed.

    One aggregate value per feed reaches the driver.
    """
    found = []
    for name in LANDED_TABLES:
        try:
            found.append(read_table(spark, tables_dir, name).agg(F.max("fetched_at")).first()[0])
        except Exception:  # a missing or unreadable feed does not decide the run time
            continue
    latest = max((t for t in found if t is not None), default=None)
    if latest is None:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    if latest.tzinfo is None:
        # Spark hands back session-local wall time; turn it into an aware UTC time.
        latest = latest.astimezone(timezone.utc)
    return latest.astimezone(timezone.utc)


def run_id_for(as_of: datetime) -> str:
    """The run id of a run time: its UTC time as yyyyMMdd_HHmmss."""
    return as_of.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")

"""Landed feed tables: reading them with declared schemas, per feed.

A feed is the set of landed tables its flattening needs. Reading a feed never
infers a schema; a feed whose tables are missing or do not match the declared
schema raises ``FeedUnavailable`` so a run can record it and go on with the
other feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ioclake import schemas
from ioclake.operators import flatten
from ioclake.operators.flatten import (
    ABUSE_FLATTEN_SQL, NVD_FLATTEN_SQL, OTX_FLATTEN_SQL, VT_WATCHLIST_SQL,
)
from ioclake.session import read_table

# Feed name -> the landed tables it reads; the first holds the landed responses.
FEED_TABLES = {
    "abuseipdb": ["abuse_pages"],
    "otx": ["otx_pages"],
    "virustotal": ["vt_lookups", "watchlist"],
    "nvd": ["cve_items"],
}
ALL_FEEDS = list(FEED_TABLES)


class FeedUnavailable(Exception):
    """A feed's landed tables are missing or unreadable."""


@dataclass
class Feed:
    name: str
    tables: dict[str, DataFrame]

    @property
    def pages(self) -> DataFrame:
        return self.tables[FEED_TABLES[self.name][0]]

    def flat(self) -> DataFrame:
        """The feed's flat raw rows (the rows its normaliser takes)."""
        if self.name == "abuseipdb":
            return flatten.flatten_abuse(self.pages)
        if self.name == "otx":
            return flatten.flatten_otx(self.pages)
        if self.name == "virustotal":
            return flatten.attach_watchlist(
                flatten.flatten_vt(self.pages), self.tables["watchlist"]
            )
        return flatten.flatten_nvd(self.pages)


def read_feed(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> Feed:
    """Read one feed's tables with declared schemas; raise FeedUnavailable on failure.

    Without ``check``, damage shows only when the rows are read.
    """
    if name not in FEED_TABLES:
        raise KeyError(name)
    tables = {}
    for table in FEED_TABLES[name]:
        try:
            df = read_table(spark, tables_dir, table)
            # Read one row and every file's footer now, so a missing, mismatched
            # or damaged table fails here rather than inside a later job.
            if check:
                df.limit(1).collect()
                df.count()
        except Exception as exc:  # any read failure makes the feed unavailable
            raise FeedUnavailable(f"{table}: {type(exc).__name__}: {str(exc)[:300]}") from exc
        tables[table] = df
    return Feed(name, tables)


SCAN_SCHEMA = "source string, status string, pages bigint, records bigint, error string"


def feed_scan(spark: SparkSession, tables_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Per requested feed: whether it loaded, its landed rows and its flat rows.

    Counts are aggregates, so only one small row per feed reaches the driver.
    """
    rows = []
    for name in dict.fromkeys(sources if sources is not None else ALL_FEEDS):
        if name not in FEED_TABLES:
            rows.append((name, "unknown", 0, 0, None))
            continue
        try:
            feed = read_feed(spark, tables_dir, name)
            pages = feed.pages.count()
            records = feed.flat().count()
            rows.append((name, "ok", pages, records, None))
        except Exception as exc:  # a failed feed never stops the others
            rows.append((name, "failed", 0, 0, str(exc)[:500]))
    return spark.createDataFrame(rows, SCAN_SCHEMA)


def flat_schema(name: str) -> T.StructType:
    """Schema of a feed's flat payload columns."""
    return T.StructType([T.StructField(n, t, True) for n, t in schemas.FLAT_FIELDS[name]])


# ------------------------------------------------------------ reference SQL
# The feed scan over all four feeds stated in SQL (DuckDB dialect), used by
# the tests as an independent statement of the result.

FEED_SCAN_SQL = f"""
SELECT 'abuseipdb' AS source, 'ok' AS status, (SELECT count(*) FROM abuse_pages) AS pages,
       (SELECT count(*) FROM ({ABUSE_FLATTEN_SQL})) AS records, CAST(NULL AS VARCHAR) AS error
UNION ALL SELECT 'otx', 'ok', (SELECT count(*) FROM otx_pages), (SELECT count(*) FROM ({OTX_FLATTEN_SQL})), NULL
UNION ALL SELECT 'virustotal', 'ok', (SELECT count(*) FROM vt_lookups),
  (SELECT count(*) FROM ({VT_WATCHLIST_SQL})), NULL
UNION ALL SELECT 'nvd', 'ok', (SELECT count(*) FROM cve_items), (SELECT count(*) FROM ({NVD_FLATTEN_SQL})), NULL
"""


CORRUPT_RECORD = "_corrupt_record"


def read_landed_json(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Landed responses kept as JSON lines: (rows with the table's declared schema, rejects).

    Lines that do not parse against the schema are not dropped: they come back
    in the rejects frame with their raw text, for a rejects table.
    """
    schema = schemas.TABLES[table]
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_RECORD, T.StringType())])
    raw = (
        spark.read.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .json(path)
        .cache()
    )
    rows = raw.filter(raw[CORRUPT_RECORD].isNull()).select(*schema.fieldNames())
    rejects = raw.filter(raw[CORRUPT_RECORD].isNotNull()).select(
        F.lit(table).alias("table"), raw[CORRUPT_RECORD].alias("record")
    )
    return rows, rejects

"""Reading the feeds' text times as UTC instants, and writing them back as text.

Feeds send times as text in mixed shapes. A text time is read as:

* all ASCII digits: epoch seconds, null after the year 9999;
* ISO-8601 date and time (``T`` separator), optional fraction, optional offset
  ``Z`` or ``+hh:mm`` / ``-hh:mm``; no offset means UTC;
* anything else, null and ``""`` included: null.

The expressions do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
EPOCH_SECONDS = r"^[0-9]+\z"
# The last second of the year 9999, where timestamps end.
LAST_SECOND = 253_402_300_799


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 date-time text as a UTC timestamp; no offset means UTC."""
    with_offset = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_timestamp(with_offset))


def parse_feed_time(text: Column) -> Column:
    """Epoch-seconds or ISO-8601 text as a UTC timestamp, else null."""
    seconds = text.try_cast("bigint")
    return F.when(
        text.rlike(EPOCH_SECONDS), F.when(seconds <= LAST_SECOND, F.timestamp_seconds(seconds))
    ).otherwise(parse_iso_utc(text))


def utc_seconds_text(ts: Column) -> Column:
    """A timestamp's UTC time as ``yyyy-MM-dd HH:mm:ss``.

    Counted from the epoch without a time zone, so hours that the session's
    zone skips or repeats come out right.
    """
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000).cast("decimal(20,0)")).cast("long")
    since = F.make_dt_interval(F.floor(seconds / 86_400).cast("int"), F.lit(0), F.lit(0), F.pmod(seconds, F.lit(86_400)))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string")


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC, with an explicit +00:00 offset."""
    micros = F.lpad(F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.translate(utc_seconds_text(ts), " ", "T"), F.lit("."), micros, F.lit("+00:00"))


def run_id_of(ts: Column) -> Column:
    """The run id of a run time: its UTC time as yyyyMMdd_HHmmss."""
    return F.translate(utc_seconds_text(ts), " -:", "_")

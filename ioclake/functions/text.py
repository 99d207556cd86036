"""Text expressions: tag joins, tag-based threat classes, indicator shapes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag keywords in the order they are tested, and the threat class each gives.
# The first keyword found as a substring of the lower-cased tags wins, so
# "captcha" gives apt; no keyword gives suspicious.
TAG_THREATS = [
    ("malware", "malware"),
    ("phish", "phishing"),
    ("botnet", "botnet"),
    ("ransomware", "malware"),
    ("apt", "apt"),
]
DEFAULT_THREAT = "suspicious"

# An IPv4 value: four dot-separated groups of 1-3 ASCII digits (999.1.1.1 passes).
IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
# A domain: labels of ASCII letters, digits or hyphens, each followed by a dot,
# then two or more ASCII letters.
DOMAIN_PATTERN = r"^([A-Za-z0-9-]+\.)+[A-Za-z]{2,}\z"
# Leading and trailing spaces, tabs, carriage returns and line feeds.
EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def join_tags(tags: Column) -> Column:
    """Join a tag array with ", ", order and repeats kept, null elements skipped; null gives ""."""
    return F.coalesce(F.array_join(tags, ", "), F.lit(""))


def threat_from_tags(tags: Column) -> Column:
    """Threat class from the first tag keyword found in the lower-cased tags."""
    lowered = F.lower(tags)
    expr = None
    for keyword, threat in TAG_THREATS:
        cond = F.coalesce(lowered.contains(keyword), F.lit(False))
        expr = F.when(cond, F.lit(threat)) if expr is None else expr.when(cond, F.lit(threat))
    return expr.otherwise(F.lit(DEFAULT_THREAT))


def strip_edges(value: Column) -> Column:
    """The value without leading or trailing spaces, tabs, CR or LF."""
    return F.regexp_replace(value, EDGE_WHITESPACE, "")


def same_case(value: Column) -> Column:
    """The value without white space at its edges and with A-Z in lower case, to compare indicators."""
    return F.translate(strip_edges(value), ascii_uppercase, ascii_lowercase)


def same_upper_case(value: Column) -> Column:
    """The value without white space at its edges and with a-z in upper case, to compare vulnerability ids."""
    return F.translate(strip_edges(value), ascii_lowercase, ascii_uppercase)


def comparable(value: Column, is_url: Column) -> Column:
    """An indicator to compare with others: only a URL keeps its case."""
    return F.when(is_url, strip_edges(value)).otherwise(same_case(value))


def indicator_kind(value: Column) -> Column:
    """Class an already stripped value as "ip", "domain" or "other" from its shape alone."""
    return (
        F.when(value.rlike(IPV4_PATTERN), F.lit("ip"))
        .when(value.rlike(DOMAIN_PATTERN), F.lit("domain"))
        .otherwise(F.lit("other"))
    )


def text_or(value: Column, default: str) -> Column:
    """The value as text, or a default when null."""
    return F.coalesce(value.cast("string"), F.lit(default))

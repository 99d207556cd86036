"""Score and severity expressions shared by the normalisers, reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity classes from least to most severe; the position is the class label.
SEVERITIES = ["info", "low", "medium", "high", "critical"]

# Lower bounds of the score bands: a score of at least 9.0 is critical, at
# least 7.0 high, at least 4.0 medium, above 0.0 low, anything else info.
CRITICAL_FROM = 9.0
HIGH_FROM = 7.0
MEDIUM_FROM = 4.0

# Numeric score given to each predicted severity class.
PREDICTED_SCORES = {"info": 0.5, "low": 3.0, "medium": 5.5, "high": 8.0, "critical": 9.5}

# Predicted classes that are recommended for blocking.
BLOCK_SEVERITIES = ["high", "critical"]


def no_nan(score: Column) -> Column:
    """The score with NaN turned into null (Spark orders NaN above every number)."""
    return F.when(~F.isnan(score), score)


def band(score: Column) -> Column:
    """Severity band of a 0-10 score; null and NaN fall to info."""
    s = no_nan(score)
    return (
        F.when(s >= CRITICAL_FROM, F.lit("critical"))
        .when(s >= HIGH_FROM, F.lit("high"))
        .when(s >= MEDIUM_FROM, F.lit("medium"))
        .when(s > 0.0, F.lit("low"))
        .otherwise(F.lit("info"))
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round to a number of places with exact halves going to the even digit."""
    return F.bround(value, places)


def severity_label(severity: Column) -> Column:
    """Class label 0-4 of a severity text; anything else, null included, is 0."""
    mapping = F.create_map(*[x for i, s in enumerate(SEVERITIES) for x in (F.lit(s), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, severity), F.lit(0)).cast("int")


def label_severity(label: Column) -> Column:
    """Severity text of a class label 0-4."""
    return F.element_at(F.array(*[F.lit(s) for s in SEVERITIES]), label.cast("int") + 1)


def predicted_score(predicted: Column) -> Column:
    """Numeric score of a predicted severity; unknown text gives null."""
    mapping = F.create_map(*[x for k, v in PREDICTED_SCORES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, predicted).cast("double")


def block_recommended(predicted: Column) -> Column:
    """True exactly for predicted high and critical, whatever the confidence."""
    return F.coalesce(predicted.isin(*BLOCK_SEVERITIES), F.lit(False))

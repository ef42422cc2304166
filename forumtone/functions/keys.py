"""Key, date, predicate and index expressions over comment and report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumtone.config import (
    DELETED_BODIES,
    NEGATIVE_THRESHOLD,
    POSITIVE_THRESHOLD,
    STATE_NAMES,
)

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def story_key(link_id: Column | str) -> Column:
    """Story id of a comment: its link id without the first three characters.

    The prefix is dropped whatever it is; a shorter value gives '' and NULL stays NULL.
    """
    return F.substring(_col(link_id), 4, 1 << 30)


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds column, whatever the session time zone."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def is_scorable(body: Column | str) -> Column:
    """Body present and neither a quote nor sarcasm: the scoring filter."""
    b = _col(body)
    return b.isNotNull() & ~b.startswith("&gt") & ~b.contains("/s")


def exclusion_reason(body: Column | str) -> Column:
    """First reason a comment is left out of scoring, NULL when it is scored."""
    b = _col(body)
    return (
        F.when(b.isNull(), F.lit("null_body"))
        .when(b.startswith("&gt"), F.lit("quote"))
        .when(b.contains("/s"), F.lit("sarcasm"))
    )


def is_deleted(body: Column | str) -> Column:
    """Whether the site shows a mark in place of the comment's text, as it does once it is deleted."""
    return F.coalesce(_col(body).isin(*DELETED_BODIES), F.lit(False))


def is_state(flair: Column | str, names=STATE_NAMES) -> Column:
    """Exact, case-sensitive match with a state name; NULL flair gives false."""
    return F.coalesce(_col(flair).isin(*names), F.lit(False))


def class_one_probability(probability: Column | str) -> Column:
    """Class-1 element of an MLlib probability vector, as a double."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(probability)).getItem(1)


def decide(probability: Column | str, threshold: float) -> Column:
    """1 when the probability is strictly above the threshold, else 0."""
    return (_col(probability) > F.lit(threshold)).cast("int")


def positive_decision(probability: Column | str, threshold: float = POSITIVE_THRESHOLD) -> Column:
    return decide(probability, threshold)


def negative_decision(probability: Column | str, threshold: float = NEGATIVE_THRESHOLD) -> Column:
    return decide(probability, threshold)


def linear_index(share: Column | str, lo: float, hi: float) -> Column:
    """(share - lo) / (hi - lo), unclamped; NULL share gives NULL."""
    return (_col(share) - F.lit(lo)) / F.lit(hi - lo)


def sqrt_index(share: Column | str, lo: float, hi: float) -> Column:
    """1 - sqrt of the linear index; NULL where the linear index is negative."""
    r = linear_index(share, lo, hi)
    return F.when(r >= 0, F.lit(1.0) - F.sqrt(r))


def report_day(text: Column | str) -> Column:
    """Parse a stored report day, zero-padded or not, into a date."""
    return F.to_date(_col(text), "y-M-d")

"""Predicates and calendar helpers used across the jobs.

Calendar values are derived arithmetically from epoch seconds, so they are UTC no
matter what the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELETED = "[deleted]"
REMOVED = "[removed]"


def is_active_author(author: Column | str = "author") -> Column:
    """True for a real author: not null, not empty and not exactly '[deleted]'.

    The comparison is exact: no trimming, case-sensitive.  Null yields false (not
    null) so the predicate can be used inside ``when`` and aggregates.
    """
    a = F.col(author) if isinstance(author, str) else author
    return F.coalesce(~a.isin("", DELETED), F.lit(False))


def utc_date(seconds: Column | str = "created_utc") -> Column:
    """UTC calendar date of an epoch-seconds value; null beyond the range of dates."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).try_cast("int"))


def utc_month(seconds: Column | str = "created_utc") -> Column:
    """UTC month as 'YYYY-MM'."""
    return F.date_format(utc_date(seconds), "yyyy-MM")


def month_index(seconds: Column | str = "created_utc") -> Column:
    """Months since year 0 (year * 12 + month - 1), for month differences."""
    d = utc_date(seconds)
    return F.year(d) * 12 + F.month(d) - 1


def utc_hour(seconds: Column | str = "created_utc") -> Column:
    """UTC hour of day, 0 to 23."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(F.pmod(s, F.lit(86400)) / F.lit(3600)).cast("long")


def iso_weekday(seconds: Column | str = "created_utc") -> Column:
    """UTC day of week, 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return (F.pmod(F.floor(s / F.lit(86400)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("long")


def t3(post_id: Column | str = "id") -> Column:
    """The link_id a comment uses to point at a post: 't3_' plus the post id."""
    p = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.concat(F.lit("t3_"), p)


def t1_target(parent_id: Column | str = "parent_id") -> Column:
    """The comment id a reply points at, or null when the parent is not a comment."""
    p = F.col(parent_id) if isinstance(parent_id, str) else parent_id
    return F.when(p.startswith("t1_"), F.substr(p, F.lit(4)))

"""Date rules: feed date texts, term codes of dates, and ISO texts read in their own offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION_START_TIME = "T08:00:00Z"
SECTION_END_TIME = "T23:59:00Z"

# An ISO-8601 date or date-time as the platform writes it: YYYY-MM-DD,
# optionally 'T' hh:mm[:ss[.fraction]] with an optional 'Z' or +hh:mm/-hh:mm.
# Hours 00-23, minutes and seconds 00-59; the calendar date is checked apart.
ISO_DATE_TIME = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)


def feed_date_text(ts: Column, time_suffix: str) -> Column:
    """'yyyy-MM-dd' of the calendar date plus a fixed time; NULL gives the suffix alone."""
    return F.concat_ws("", F.date_format(ts, "yyyy-MM-dd"), F.lit(time_suffix))


def section_start_text(ts: Column) -> Column:
    return feed_date_text(ts, SECTION_START_TIME)


def section_end_text(ts: Column) -> Column:
    return feed_date_text(ts, SECTION_END_TIME)


def term_of_date(d: Column) -> Column:
    """Year followed by 10 (August-December), 30 (May-July) or 20 (January-April).

    The rule is the institution's, not chronological: a fall term code sorts
    before the spring of the same calendar year.
    """
    m = F.month(d)
    season = F.when(m >= 8, F.lit("10")).when(m >= 5, F.lit("30")).otherwise(F.lit("20"))
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), season)


def iso_local_date(text: Column) -> Column:
    """The calendar date an ISO text writes, in its own offset; NULL when invalid.

    No conversion to UTC happens: '2026-07-07T23:30:00-05:00' is July 7.
    Bare years, US-style dates and out-of-range times give NULL.
    """
    return F.when(
        text.rlike(ISO_DATE_TIME),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )

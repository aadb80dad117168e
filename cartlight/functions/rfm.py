"""Recency, frequency and monetary (RFM) scores, customer segments and activity status."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlight.functions.times import timestamp_literal, whole_days_between

# Thresholds for scores 5, 4, 3 and 2. A value that meets none of them scores 1.
RECENCY_THRESHOLDS = (7, 14, 30, 90)
FREQUENCY_THRESHOLDS = (10, 5, 3, 1)
MONETARY_THRESHOLDS = (1000, 500, 250, 100)

# Inclusive (min, max) ranges of the R, F and M scores per segment. The first match is used.
SEGMENTS = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal Customers": ((3, 5), (3, 5), (3, 5)),
    "Recent Customers": ((4, 5), (1, 5), (1, 5)),
    "Promising": ((3, 5), (1, 5), (1, 5)),
    "At Risk": ((1, 2), (3, 5), (3, 5)),
    "Needs Attention": ((1, 2), (2, 5), (2, 5)),
    "Lost": ((1, 1), (1, 1), (1, 2)),
    "Others": ((1, 5), (1, 5), (1, 5)),
}

SCORE_FIELDS = ("r_score", "f_score", "m_score", "combined", "segment")

ACTIVE_DAYS = 30
MISSING_RECENCY_DAYS = 999


def recency_days(last_seen: Column | str, reference_date: datetime) -> Column:
    """Return whole days from `last_seen` to the reference date, or 999 if `last_seen` is null."""
    return F.coalesce(
        whole_days_between(last_seen, timestamp_literal(reference_date)),
        F.lit(MISSING_RECENCY_DAYS),
    )


def activity_status(
    last_seen: Column, recency: Column, active_days: int = ACTIVE_DAYS
) -> Column:
    """Return `inactive` if `last_seen` is null, `active` within `active_days`, else `lapsed`."""
    recency_status = F.when(recency > active_days, "lapsed").otherwise("active")
    return F.nvl2(last_seen, recency_status, F.lit("inactive"))


def recency_score(recency: Column) -> Column:
    """Score recency from 1 to 5, with more recent activity scoring higher."""
    return _score([recency <= threshold for threshold in RECENCY_THRESHOLDS])


def frequency_score(frequency: Column) -> Column:
    """Score the number of distinct purchase days from 1 to 5."""
    return _score([frequency >= threshold for threshold in FREQUENCY_THRESHOLDS])


def monetary_score(monetary: Column) -> Column:
    """Score total spend from 1 to 5."""
    return _score([monetary >= threshold for threshold in MONETARY_THRESHOLDS])


def combined_score(r: Column, f: Column, m: Column) -> Column:
    """Combine the R, F and M scores into one three-digit number."""
    return 100 * r + 10 * f + m


def segment(r: Column, f: Column, m: Column) -> Column:
    """Map the R, F and M scores to a customer segment."""
    segment_cases = (
        F.when(r.between(*r_range) & f.between(*f_range) & m.between(*m_range), name)
        for name, (r_range, f_range, m_range) in SEGMENTS.items()
    )
    return F.coalesce(*segment_cases)


def _score(thresholds_met: list[Column]) -> Column:
    """Return 1 plus the number of thresholds met, which works because thresholds are cumulative."""
    return sum((is_met.cast("int") for is_met in thresholds_met), F.lit(1))

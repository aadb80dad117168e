"""Event filters. Each is a simple predicate that is pushed down to the Parquet scan."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.defaults import CUTOFF
from cartlight.functions.events import PURCHASE, is_known, is_event_type
from cartlight.functions.times import as_utc, timestamp_literal

EVENT_DATE = "event_date"

# Price reports only cover prices strictly between these bounds.
LOWEST_PRICE, HIGHEST_PRICE = 0, 1000


def filter_since_cutoff(events: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Return events at or after `cutoff`, pruning earlier date partitions where possible."""
    if EVENT_DATE in events.columns:
        events = events.filter(F.col(EVENT_DATE) >= as_utc(cutoff).date())
    return events.filter(F.col("event_time") >= timestamp_literal(cutoff))


def filter_time_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events between `start` and `end`, inclusive."""
    if EVENT_DATE in events.columns:
        events = events.filter(F.col(EVENT_DATE) <= as_utc(end).date())
    return filter_since_cutoff(events, start).filter(
        F.col("event_time") <= timestamp_literal(end)
    )


def purchase_events(events: DataFrame) -> DataFrame:
    """Return the `user_id` and `event_time` of every purchase."""
    return events.filter(is_event_type(PURCHASE)).select("user_id", "event_time")


def filter_known_values(events: DataFrame, column: str) -> DataFrame:
    """Return events whose `column` is neither null nor 'unknown'."""
    return events.filter(is_known(column))


def filter_price_range(
    events: DataFrame, low: float = LOWEST_PRICE, high: float = HIGHEST_PRICE
) -> DataFrame:
    """Return events of any type priced strictly between `low` and `high`."""
    return events.filter((F.col("price") > low) & (F.col("price") < high))

"""Column expressions for event types, interaction weights, revenue and dayparts."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlight.functions.numbers import to_cents
from cartlight.functions.times import utc_date, utc_hour

# Event types are matched exactly. Other types count toward event totals but have zero weight.
VIEW, CART, PURCHASE = FUNNEL_TYPES = ("view", "cart", "purchase")
TYPE_COUNT_COLUMNS = ("view_count", "cart_count", "purchase_count")

# Placeholder used in the source data for a missing brand or category code.
UNKNOWN = "unknown"

# Inclusive UTC hour range of each daypart. All remaining hours are classified as night.
DAYTIME_HOURS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 21)}
NIGHT = "night"
DAYPARTS = (*DAYTIME_HOURS, NIGHT)


class Weights(NamedTuple):
    """Weight of each event type in the interaction score."""

    view: int = 1
    cart: int = 3
    purchase: int = 5


DEFAULT_WEIGHTS = Weights()


def is_event_type(*event_types: str) -> Column:
    """Check whether `event_type` is one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_known(column: str) -> Column:
    """Check that `column` is neither null nor the 'unknown' placeholder. Never returns null."""
    return F.col(column).isNotNull() & (F.col(column) != UNKNOWN)


def format_category_id(category_id: Column) -> Column:
    """Format a category ID as an exact decimal string, or 'unknown' if null."""
    return F.coalesce(category_id.cast("string"), F.lit(UNKNOWN))


def event_type_count_aggs() -> list[Column]:
    """Return aggregate expressions for `view_count`, `cart_count` and `purchase_count`."""
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for event_type, name in zip(FUNNEL_TYPES, TYPE_COUNT_COLUMNS)
    ]


def interaction_score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted sum of a row's view, cart and purchase counts."""
    views, carts, purchases = (F.col(name) for name in TYPE_COUNT_COLUMNS)
    return views * weights.view + carts * weights.cart + purchases * weights.purchase


def event_weight(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return a single event's contribution to the interaction score."""
    weight_cases = (
        F.when(is_event_type(event_type), weight)
        for event_type, weight in zip(FUNNEL_TYPES, weights)
    )
    return F.coalesce(*weight_cases, F.lit(0))


def purchase_cents() -> Column:
    """Return the purchase price in cents, or null for other events and unpriced purchases."""
    return F.when(is_event_type(PURCHASE), to_cents(F.col("price")))


def purchase_day() -> Column:
    """Return the UTC date of a purchase, or null for other events."""
    return F.when(is_event_type(PURCHASE), utc_date("event_time"))


def daypart(timestamp: Column | str) -> Column:
    """Return the daypart name for the UTC hour of `timestamp`."""
    hour = utc_hour(timestamp)
    daypart_cases = (
        F.when(hour.between(*hour_range), name)
        for name, hour_range in DAYTIME_HOURS.items()
    )
    return F.coalesce(*daypart_cases, F.lit(NIGHT))

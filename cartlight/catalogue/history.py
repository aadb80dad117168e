"""Point-in-time product attributes and price history, derived from events."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.functions.events import UNKNOWN, is_known
from cartlight.operators.joins import salted_join
from cartlight.operators.timeline import Timelines
from cartlight.workspace import materialize

_PRODUCT, _TIME = ["product_id"], ["event_time"]


def fill_unknown_attributes(
    events: DataFrame, attributes: Sequence[str] = ("category_code", "brand")
) -> DataFrame:
    """Forward-fill null and 'unknown' attributes with the product's latest known value.

    Only events at or before the row's timestamp are used, and timestamp ties resolve to the minimum
    value. Values that cannot be filled default to 'unknown'. Complete rows are not shuffled.
    """
    known_values = {name: F.when(is_known(name), F.col(name)) for name in attributes}
    latest_cols = {f"_latest_{name}": name for name in attributes}
    is_complete = reduce(and_, map(is_known, attributes))

    observations = materialize(
        events.groupBy(*_PRODUCT, *_TIME).agg(
            *(F.min(value).alias(name) for name, value in known_values.items()),
            F.count_if(~is_complete).alias("count"),
        )
    )
    fill_values = (
        Timelines(
            observations, _PRODUCT, _TIME, dict.fromkeys([*attributes, "count"], F.min)
        )
        .look_back(latest_cols, include_current=True)
        .filter(F.col("count") > 0)
        .select(*_PRODUCT, *_TIME, *latest_cols)
    )
    joined = salted_join(
        events.filter(~is_complete), fill_values, _PRODUCT + _TIME, counts=observations
    )
    filled = joined.withColumns(
        {
            name: F.coalesce(known_values[name], source, F.lit(UNKNOWN))
            for source, name in latest_cols.items()
        }
    )
    return events.filter(is_complete).unionByName(filled.drop(*latest_cols))


def product_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history: one row per product and period, with the previous price.

    Only positive prices are used, and timestamp ties resolve to the minimum price. `valid_to` is
    the start of the next period, or null for the current period.
    """
    price_changes = materialize(
        Timelines(events.filter(F.col("price") > 0), _PRODUCT, _TIME, {"price": F.min})
        .look_back({"previous_price": "price"})
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
        .withColumnRenamed("event_time", "valid_from")
    )
    return (
        Timelines(
            price_changes,
            _PRODUCT,
            ["valid_from"],
            {"price": F.min, "previous_price": F.min},
        )
        .look_ahead({"valid_to": "valid_from"})
        .select("product_id", "valid_from", "valid_to", "price", "previous_price")
    )

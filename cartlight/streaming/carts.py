"""Track each add-to-cart event in the live feed until it converts or is abandoned."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.features.interactions import PAIR_KEYS
from cartlight.functions.events import CART, PURCHASE, is_event_type
from cartlight.functions.times import to_micros, utc_date
from cartlight.operators.merge import union_batches
from cartlight.operators.timeline import Timelines
from cartlight.sources.tables import LAST_UPDATED, Table
from cartlight.streaming.feed import ALLOWED_LATENESS, is_on_time
from cartlight.streaming.jobs import StreamFlow, MicroBatch, StreamJob
from cartlight.workspace import materialize

CONVERSION_WINDOW = timedelta(hours=24)

# After this timeout, every on-time purchase within the conversion window has arrived.
ABANDONMENT_TIMEOUT = CONVERSION_WINDOW + ALLOWED_LATENESS

_LATEST_ARRIVAL_KEY = "latest arrival in microseconds"


class CartConversion(StreamJob):
    """Track the `status` of every cart: converted within 24 hours, abandoned, or pending.

    A purchase may arrive before its cart event and may convert several carts. Each micro-batch
    recomputes only the carts it can still affect (about three days of data) and writes the changes.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.outcomes = self.table(
            "cart_outcomes", [*PAIR_KEYS, "cart_time"], partition_by=["day"]
        )
        self.purchases = self.table("purchases", partition_by=["day"])

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        events = stream.select("received_at", "event_time", "event_type", *PAIR_KEYS)
        return [StreamFlow("cart-conversion", events, self._follow)]

    def result(self) -> DataFrame:
        return self.outcomes.read().drop(LAST_UPDATED, "day")

    def _follow(self, batch: MicroBatch) -> None:
        carts, purchases = (
            batch.rows.filter(is_on_time() & is_event_type(event_type)).select(
                *PAIR_KEYS, "event_time"
            )
            for event_type in (CART, PURCHASE)
        )
        if batch.is_due(self.purchases):
            self.purchases.append(
                purchases.withColumn("day", utc_date("event_time")), batch.marks
            )
            self.purchases.fold_appends()
        if not batch.is_due(self.outcomes):
            return

        arrival = F.unix_micros("received_at")
        min_arrival, max_arrival = (
            t or 0 for t in batch.rows.agg(F.min(arrival), F.max(arrival)).first()
        )
        previous_arrival = self.outcomes.marks().get(_LATEST_ARRIVAL_KEY, min_arrival)
        latest_arrival = max(previous_arrival, max_arrival)
        cutoff = F.timestamp_micros(
            F.lit(min(previous_arrival, min_arrival) - to_micros(ABANDONMENT_TIMEOUT))
        )

        def read_recent(table: Table, time_col: str) -> DataFrame:
            df = table.read(
                where=(F.col("day") >= utc_date(cutoff)) & (F.col(time_col) >= cutoff)
            )
            return materialize(df.drop(LAST_UPDATED, "day"))

        recent_purchases = read_recent(self.purchases, "event_time")
        if self.outcomes.exists():
            existing = read_recent(self.outcomes, "cart_time")
            carts = carts.union(existing.select(*PAIR_KEYS, "cart_time"))
            updates = cart_outcomes(carts, recent_purchases, latest_arrival).subtract(
                existing
            )
        else:
            updates = cart_outcomes(carts, recent_purchases, latest_arrival)
        updates = updates.withColumn("day", utc_date("cart_time"))
        self.outcomes.patch(
            updates, {**batch.marks, _LATEST_ARRIVAL_KEY: latest_arrival}
        )


def cart_outcomes(
    carts: DataFrame, purchases: DataFrame, as_of_micros: int
) -> DataFrame:
    """Return each distinct cart with its first converting purchase and status at `as_of_micros`.

    The next purchase is found by looking ahead in each user-product timeline. This avoids a range
    join, which would match every cart with every purchase in its conversion window.
    """
    tagged_events = [
        carts.withColumn("carted", F.lit(True)),
        purchases.withColumn("bought", F.col("event_time")),
    ]
    events = union_batches(tagged_events, allow_missing_columns=True)
    cart_time = F.unix_micros("event_time")
    is_converted = F.unix_micros("next_purchase") - cart_time <= to_micros(
        CONVERSION_WINDOW
    )
    is_expired = as_of_micros - cart_time > to_micros(ABANDONMENT_TIMEOUT)
    status = (
        F.when(is_converted, "converted")
        .when(is_expired, "abandoned")
        .otherwise("pending")
    )
    return (
        Timelines(
            events, PAIR_KEYS, ["event_time"], {"carted": F.bool_or, "bought": F.min}
        )
        .look_ahead({"next_purchase": "bought"}, include_current=True)
        .filter("carted")
        .select(
            *PAIR_KEYS,
            F.col("event_time").alias("cart_time"),
            F.when(is_converted, F.col("next_purchase")).alias("purchase_time"),
            status.alias("status"),
        )
    )

"""Streaming jobs that incrementally update dashboard tables from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.features.interactions import sum_columns
from cartlight.features.summaries import NEW_SEGMENT, user_summary
from cartlight.functions.events import (
    PURCHASE,
    event_weight,
    is_event_type,
    purchase_cents,
)
from cartlight.functions.numbers import from_cents, to_cents, total
from cartlight.functions.times import utc_date
from cartlight.operators.merge import union_batches
from cartlight.operators.ranking import RANK_COLUMN, top_k_per_group
from cartlight.sources.tables import LAST_UPDATED, read_table
from cartlight.streaming.feed import is_on_time, filter_on_time_with_watermark
from cartlight.streaming.jobs import StreamFlow, MicroBatch, StreamJob
from cartlight.workspace import materialize


class HourlyVolume(StreamJob):
    """Count events and sum prices by hour and event type. Rows over a day late go to `too_late`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.volume = self.table("hourly_volume", keys=["hour_start", "event_type"])
        self.too_late = self.table("too_late")

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        hourly_totals = (
            filter_on_time_with_watermark(stream)
            .groupBy(F.window("event_time", "1 hour"), "event_type")
            .agg(
                F.count("*").alias("events"),
                from_cents(F.sum(to_cents(F.col("price")))).alias("price_sum"),
            )
            .select(
                F.col("window.start").alias("hour_start"),
                "event_type",
                "events",
                "price_sum",
            )
        )
        return [
            StreamFlow("hourly-volume", hourly_totals, self._store_hours, "update"),
            StreamFlow("too-late", stream.filter(~is_on_time()), self._set_aside),
        ]

    def result(self) -> DataFrame:
        return self.volume.read().drop(LAST_UPDATED)

    def _store_hours(self, batch: MicroBatch) -> None:
        if batch.is_due(self.volume):
            self.volume.patch(batch.rows, batch.marks)

    def _set_aside(self, batch: MicroBatch) -> None:
        if batch.is_due(self.too_late):
            self.too_late.append(batch.rows, batch.marks)
            self.too_late.fold_appends()


class TrendingProducts(StreamJob):
    """Rank the top `k` products by interaction score in 24-hour windows sliding every six hours."""

    def __init__(self, spark: SparkSession, output_dir: str, k: int = 10):
        super().__init__(spark, output_dir)
        self.k = k
        self.rankings = self.table(
            "trending_products", keys=["window_start", RANK_COLUMN]
        )

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        scores = (
            filter_on_time_with_watermark(stream)
            .groupBy(F.window("event_time", "24 hours", "6 hours"), "product_id")
            .agg(F.sum(event_weight()).alias("score"))
            .filter(F.col("score") > 0)
            .select(F.col("window.start").alias("window_start"), "product_id", "score")
        )
        return [StreamFlow("trending-products", scores, self._rerank, "update")]

    def result(self) -> DataFrame:
        return self.rankings.read().drop(LAST_UPDATED)

    def _rerank(self, batch: MicroBatch) -> None:
        """Rerank the previous top k and updated products; this suffices as scores only increase."""
        if not batch.is_due(self.rankings):
            return
        candidates = batch.rows
        if self.rankings.exists():
            previous_top_k = self.rankings.read(batch.ids(batch.rows, "window_start"))
            candidates = (
                candidates.unionByName(previous_top_k.select(candidates.columns))
                .groupBy("window_start", "product_id")
                .agg(F.max("score").alias("score"))
            )
        top_k = top_k_per_group(
            candidates, ["window_start"], self.k, by="score", key="product_id"
        )
        self.rankings.patch(top_k, batch.marks)


class SegmentRevenue(StreamJob):
    """Aggregate daily purchases, exact distinct buyers and revenue by user segment.

    Segments come from the table at `users`. Late rows are always counted, so daily buyers are
    tracked in a table rather than in a state store, where they could never be evicted.
    """

    def __init__(self, spark: SparkSession, output_dir: str, users: str):
        super().__init__(spark, output_dir)
        self.users = users
        self.totals = self.table("segment_revenue", keys=["day", "segment"])
        self.buyers = self.table("daily_buyers", partition_by=["day"])

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        purchases = stream.filter(is_event_type(PURCHASE)).select(
            "event_time", "user_id", purchase_cents().alias("cents")
        )
        return [StreamFlow("segment-revenue", purchases, self._attribute)]

    def result(self) -> DataFrame:
        revenue = from_cents("cents").alias("revenue")
        return self.totals.read().select(
            "day", "segment", "purchases", "buyers", revenue
        )

    def _attribute(self, batch: MicroBatch) -> None:
        """Update segment totals. Buyers are written last so a replayed batch finds the new ones."""
        if not batch.is_due(self.buyers):
            return
        buyer_keys = ["day", "segment", "user_id"]
        user_segments = user_summary(
            read_table(self.spark, self.users, batch.ids(batch.rows, "user_id"))
        )
        daily_spend = materialize(
            batch.rows.groupBy(utc_date("event_time").alias("day"), "user_id")
            .agg(F.count("*").alias("purchases"), total("cents").alias("cents"))
            .join(user_segments, "user_id", "left")
            .withColumn("segment", F.coalesce("rfm_segment", F.lit(NEW_SEGMENT)))
            .select(*buyer_keys, "purchases", "cents")
        )
        existing_buyers = None
        if self.buyers.exists():
            existing_buyers = self.buyers.read(
                where=F.col("day").isin(batch.event_days())
            )
        new_buyers = materialize(
            batch.unseen(daily_spend.select(buyer_keys), existing_buyers, buyer_keys)
        )

        if batch.is_due(self.totals):
            partial_totals = [daily_spend, new_buyers.withColumn("buyers", F.lit(1))]
            if self.totals.exists():
                partial_totals.append(
                    self.totals.read(batch.ids(daily_spend, "day", "segment"))
                )
            totals = (
                union_batches(partial_totals, allow_missing_columns=True)
                .groupBy("day", "segment")
                .agg(*sum_columns("purchases", "buyers", "cents"))
            )
            self.totals.patch(totals, batch.marks)
        self.buyers.append(new_buyers, batch.marks)
        self.buyers.fold_appends()

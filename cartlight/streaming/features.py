"""Streaming jobs that incrementally update features and purchase scores, upserting changed rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.defaults import CUTOFF, REFERENCE_DATE
from cartlight.features.interactions import (
    PAIR_KEYS,
    add_conversion_rates,
    interaction_features,
    score_pairs,
    sum_columns,
)
from cartlight.features.users import USER_RATE_COLUMNS, add_rfm_segments
from cartlight.functions.events import (
    FUNNEL_TYPES,
    TYPE_COUNT_COLUMNS,
    is_event_type,
    purchase_cents,
    purchase_day,
)
from cartlight.functions.numbers import from_cents
from cartlight.functions.rfm import recency_days
from cartlight.operators.filters import filter_time_range, filter_since_cutoff
from cartlight.prediction.model import PurchaseModel
from cartlight.prediction.snapshots import FEATURES
from cartlight.sources.tables import LAST_UPDATED, Table
from cartlight.streaming.jobs import StreamFlow, MicroBatch, StreamJob
from cartlight.workspace import create_small_df

_INTERACTION_INPUT_COLUMNS = (*PAIR_KEYS, "event_type", "event_time", "price")
_COPIED_REVISION_KEY = "copied revision"


class InteractionUpsert(StreamJob):
    """Merges streamed events into the user-product features in `interactions`.

    On its first run the job loads the table into Spark's state store, so the cost of a batch does
    not depend on the number of stored pairs. From then on it fails if another job writes to the
    table. With `shared=True` it can alternate with other writers, but scans the table every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interactions: Table,
        cutoff: datetime = CUTOFF,
        shared: bool = False,
    ):
        super().__init__(spark, folder)
        self.interactions = interactions
        self.cutoff = cutoff
        self.shared = shared
        self.first_pairs = self.table("first_pairs")

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        if self.shared:
            return [
                StreamFlow(
                    "interactions",
                    stream.select(*_INTERACTION_INPUT_COLUMNS),
                    self._add_to_stored,
                )
            ]
        events = filter_since_cutoff(stream, self.cutoff).select(
            *PAIR_KEYS,
            *_event_type_indicators(),
            F.col("event_time").alias("last_interaction"),
        )
        if not self.first_pairs.exists():
            revision = self.interactions.revision()
            table = self.interactions
            empty_df = create_small_df(self.spark, [], events.schema.toDDL())
            initial_df = (
                table.read().select(events.columns) if table.exists() else empty_df
            )
            self.first_pairs.replace(initial_df, {_COPIED_REVISION_KEY: revision})
        totals = _aggregate_by_pair(self.seeded(events, self.first_pairs), _any_live())
        return [
            StreamFlow(
                "interactions",
                score_pairs(totals.filter("is_live")),
                self._store,
                "update",
            )
        ]

    def result(self) -> DataFrame:
        return self.interactions.read().drop(LAST_UPDATED)

    def _store(self, batch: MicroBatch) -> None:
        table = self.interactions
        revision_key = f"revision by {batch.checkpoint}"
        if not batch.is_due(table):
            return
        expected_revision = table.marks().get(
            revision_key, self.first_pairs.marks()[_COPIED_REVISION_KEY]
        )
        if table.revision() != expected_revision:
            raise RuntimeError(
                f"Another job has written to {table.path}; this one is not shared"
            )
        table.patch(batch.rows, {**batch.marks, revision_key: expected_revision + 1})

    def _add_to_stored(self, batch: MicroBatch) -> None:
        if not batch.is_due(self.interactions):
            return
        pairs = interaction_features(batch.rows, self.cutoff)
        if self.interactions.exists():
            existing_df = self.interactions.read(batch.ids(pairs, *PAIR_KEYS)).select(
                pairs.columns
            )
            pairs = score_pairs(_aggregate_by_pair(pairs.unionByName(existing_df)))
        self.interactions.patch(pairs, batch.marks)


class UserRfm(StreamJob):
    """Maintains each user's RFM values and segment. Events may be out of order or arbitrarily late.

    The state is one row per user: last event time, total spend in cents and distinct purchase days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cutoff: datetime = CUTOFF,
        reference_date: datetime = REFERENCE_DATE,
    ):
        super().__init__(spark, folder)
        self.cutoff = cutoff
        self.reference_date = reference_date
        self.segments = self.table("user_segments", keys=["user_id"])

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        user_totals = (
            filter_since_cutoff(stream, self.cutoff)
            .groupBy("user_id")
            .agg(
                F.max("event_time").alias("last_event"),
                F.size(F.collect_set(purchase_day())).cast("long").alias("frequency"),
                from_cents(F.sum(purchase_cents())).alias("monetary"),
            )
        )
        segments = add_rfm_segments(user_totals, self.reference_date).select(
            "user_id",
            "last_event",
            "recency",
            "frequency",
            "monetary",
            "combined",
            "segment",
        )
        return [StreamFlow("user-rfm", segments, self._store, "update")]

    def result(self) -> DataFrame:
        return self.segments.read().drop(LAST_UPDATED)

    def _store(self, batch: MicroBatch) -> None:
        if batch.is_due(self.segments):
            self.segments.patch(batch.rows, batch.marks)


class PurchaseScores(StreamJob):
    """Updates the model features of the users in each batch, and rescores them with a saved model.

    `seed` aggregates historical events to initialize Spark's state store, which then holds one row
    per user and per user-product pair. Batches read no tables. Events after `as_of` are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        as_of: datetime,
        cutoff: datetime = CUTOFF,
    ):
        super().__init__(spark, folder)
        self.model = PurchaseModel.load(spark, model_path)
        self.as_of = as_of
        self.cutoff = cutoff
        self.history = self.table("history")
        self.scores = self.table("purchase_scores", keys=["user_id"])

    def seed(self, history: DataFrame) -> None:
        """Build the initial state from events that precede the stream. No-op if already seeded."""
        if not self.history.exists():
            grouped = self._contributions(history).groupBy(*PAIR_KEYS, "purchase_day")
            self.history.replace(grouped.agg(*_user_aggregates()))

    def flows(self, stream: DataFrame) -> list[StreamFlow]:
        seeded_df = self.seeded(self._contributions(stream), self.history)
        new_pairs = (
            seeded_df.select(*PAIR_KEYS)
            .dropDuplicates()
            .withColumn("is_new_pair", F.lit(True))
        )
        totals = (
            seeded_df.unionByName(new_pairs, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                *_user_aggregates(),
                F.count("is_new_pair").alias("unique_products_interacted"),
                F.collect_set("purchase_day").alias("purchase_days"),
                _any_live(),
            )
        )
        return [
            StreamFlow(
                "scores",
                self._features(totals.filter("is_live")),
                self._rescore,
                "update",
            )
        ]

    def result(self) -> DataFrame:
        return self.scores.read().drop(LAST_UPDATED)

    def _contributions(self, events: DataFrame) -> DataFrame:
        return filter_time_range(events, self.cutoff, self.as_of).select(
            *PAIR_KEYS,
            purchase_day().alias("purchase_day"),
            F.lit(1).cast("long").alias("total_events"),
            *_event_type_indicators(),
            purchase_cents().alias("cents"),
            F.col("event_time").alias("last_event"),
        )

    def _rescore(self, batch: MicroBatch) -> None:
        if batch.is_due(self.scores):
            self.scores.patch(self.model.score(batch.rows), batch.marks)

    def _features(self, totals: DataFrame) -> DataFrame:
        derived_columns = {
            "total_spent": from_cents("cents"),
            "monetary": from_cents("cents"),
            "recency": recency_days("last_event", self.as_of),
            "frequency": F.size("purchase_days").cast("long"),
        }
        users = add_conversion_rates(totals, *USER_RATE_COLUMNS).withColumns(
            derived_columns
        )
        return users.select("user_id", *FEATURES)


def _event_type_indicators() -> list[Column]:
    """Return a 0/1 indicator column for each funnel event type, aliased to its count column."""
    return [
        is_event_type(event_type).cast("long").alias(name)
        for event_type, name in zip(FUNNEL_TYPES, TYPE_COUNT_COLUMNS)
    ]


def _any_live() -> Column:
    return F.max("is_live").alias("is_live")


def _aggregate_by_pair(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    last_interaction = F.max("last_interaction").alias("last_interaction")
    return df.groupBy(*PAIR_KEYS).agg(
        *sum_columns(*TYPE_COUNT_COLUMNS), last_interaction, *extra_aggs
    )


def _user_aggregates() -> list[Column]:
    return [
        *sum_columns("total_events", *TYPE_COUNT_COLUMNS, "cents"),
        F.max("last_event").alias("last_event"),
    ]

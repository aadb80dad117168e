"""The exploration job: run all ten analyses of the event log and publish each as its own table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.exploration import analyses
from cartlight.functions.events import PURCHASE, is_event_type
from cartlight.functions.times import hour_start
from cartlight.operators.merge import union_batches
from cartlight.session import run_concurrently
from cartlight.sources.event_table import scan_events
from cartlight.sources.tables import publish
from cartlight.workspace import materialize

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


def _by_hour(events: DataFrame) -> DataFrame:
    return analyses.tally(events, hour_start("event_time").alias("event_time"))


def _by_user(events: DataFrame) -> DataFrame:
    return analyses.tally(events, "user_id", "event_type")


def _by_category(events: DataFrame) -> DataFrame:
    return analyses.tally(events, "category_code", "event_type")


def _by_price(events: DataFrame) -> DataFrame:
    return analyses.tally(events, "price")


def _by_brand(events: DataFrame) -> DataFrame:
    return analyses.tally(events.filter(is_event_type(PURCHASE)), "brand", "event_type")


# The five pre-aggregations read nearly disjoint columns, so all ten analyses together cost about
# one scan of the event log.
ANALYSES_BY_AGGREGATE: dict[Transform, tuple[Transform, ...]] = {
    _by_user: (
        analyses.purchase_funnel,
        analyses.cart_abandonment,
        analyses.user_activity_distribution,
    ),
    _by_category: (
        analyses.event_type_counts,
        analyses.top_categories,
        analyses.category_conversion,
    ),
    _by_hour: (analyses.daily_volume, analyses.hourly_volume),
    _by_price: (analyses.price_histogram,),
    _by_brand: (analyses.top_brands,),
}

# The label and value columns used to chart each analysis.
CHART_COLUMNS = {
    "event_type_counts": ("event_type", "events"),
    "top_categories": ("category_code", "transaction_count"),
    "purchase_funnel": ("stage", "users"),
    "daily_volume": ("day", "events"),
    "price_histogram": ("bin", "events"),
    "top_brands": ("brand", "purchase_count"),
    "user_activity_distribution": ("event_count", "users"),
    "hourly_volume": ("hour", "events"),
    "category_conversion": ("category_code", "conversion_rate"),
}


@dataclass
class Exploration:
    """The published table of each successful analysis, and the error of each failed one."""

    results: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[str, Exception] = field(default_factory=dict)

    def raise_failures(self) -> None:
        """Raise an `ExceptionGroup` naming the failed analyses, if there are any."""
        if self.failures:
            names = ", ".join(sorted(self.failures))
            raise ExceptionGroup(
                f"Failed analyses: {names}", list(self.failures.values())
            )

    def chart_points(self) -> DataFrame:
        """Return all results as one long-format table of `analysis`, `label` and `value`."""
        return union_batches(
            _to_chart_points(name, result) for name, result in self.results.items()
        )


def run_exploration(spark: SparkSession, source: str, output: str) -> Exploration:
    """Publish each analysis of the events at `source` as `output/<name>`.

    A failed analysis is logged and returned by name without stopping the others.
    """
    events = scan_events(spark, source)
    outcome = Exploration()

    def run_group(pre_aggregate: Transform) -> None:
        try:
            shared_input = materialize(pre_aggregate(events))
        except Exception:
            log.exception(
                "A shared tally failed; its analyses will read the events themselves"
            )
            shared_input = events
        for analysis in ANALYSES_BY_AGGREGATE[pre_aggregate]:
            name = analysis.__name__
            try:
                outcome.results[name] = publish(
                    analysis(shared_input), f"{output}/{name}"
                )
            except Exception as error:
                log.exception("Analysis %s failed", name)
                outcome.failures[name] = error

    run_concurrently(spark, run_group, ANALYSES_BY_AGGREGATE)
    return outcome


def _to_chart_points(name: str, result: DataFrame) -> DataFrame:
    if name in CHART_COLUMNS:
        points = result.select(*CHART_COLUMNS[name]).toDF("label", "value")
    else:
        points = result.unpivot([], result.columns, "label", "value")
    return points.select(
        F.lit(name).alias("analysis"),
        F.col("label").cast("string"),
        F.col("value").cast("double"),
    )

"""The feature job: refresh all three feature tables from the event log and summarise them."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.defaults import CUTOFF, REFERENCE_DATE
from cartlight.features import summaries
from cartlight.features.interactions import aggregate_user_product_pairs, score_pairs
from cartlight.features.products import product_features
from cartlight.features.store import INTERACTIONS, PRODUCTS, USERS, FeatureStore
from cartlight.features.users import user_features
from cartlight.functions.events import TYPE_COUNT_COLUMNS
from cartlight.functions.numbers import total
from cartlight.operators.filters import filter_since_cutoff
from cartlight.operators.merge import CHANGE_COLUMN, CHANGES, KEPT, union_batches
from cartlight.plans.runs import Run
from cartlight.session import run_concurrently
from cartlight.sources.event_table import scan_events
from cartlight.sources.tables import Table, publish, read_table
from cartlight.workspace import materialize

EVENT_TYPE_TOTALS = ("views", "carts", "purchases")

# The table that holds each charted summary, and the column that tells its rows apart.
CHARTED_SUMMARIES = {
    "activity_status_share": ("activity_status_share", "activity_status"),
    "spend_histogram": ("spend_histogram", "bin"),
    "rfm_segment_counts": ("rfm_segment_counts", "segment"),
    "top_viewed_products": ("top_viewed_products", "product_id"),
    "top_cart_rate_products": ("top_cart_rate_products", "product_id"),
    "category_price_box": ("category_price_box", "category_code"),
    "interaction_totals": ("interaction_totals", "event_type"),
    "products_per_user_histogram": ("products_per_user", "bin"),
    "users_per_product_histogram": ("users_per_product", "bin"),
}


class InconsistentFeaturesError(RuntimeError):
    """The three tables were not built from the same events."""


def build_features(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    cutoff: datetime = CUTOFF,
    reference_date: datetime = REFERENCE_DATE,
    summarise: bool = True,
) -> DataFrame:
    """Upsert the features of the events at `source` into `store`; write summaries to `output`.

    Returns, and writes as `build_report`, one row per table with what changed. Called again after
    a stop, it skips the tables and summaries that were finished and returns the same report.
    """
    tables = FeatureStore(spark, store)
    dates = {"cutoff": cutoff, "reference_date": reference_date}
    with Run(spark, output, source=source, store=store, **dates) as run:
        _upsert_pending_tables(
            run, tables, scan_events(spark, source), cutoff, reference_date
        )
        report = publish(_build_report(tables), f"{output}/build_report")
        totals = dict(
            report.select("feature_table", F.struct(*EVENT_TYPE_TOTALS)).collect()
        )
        consistent = len(set(totals.values())) == 1
        if consistent and summarise:
            _write_summaries(run, tables, output)
    if not consistent:
        # The run has ended, so the next one rebuilds all three tables instead of resuming.
        raise InconsistentFeaturesError(
            f"Views, carts and purchases differ between tables: {totals}"
        )
    return report


def read_summary_values(spark: SparkSession, output: str) -> DataFrame:
    """The charted summaries under `output` as rows of `summary`, `label`, `measure` and `value`."""

    def values(name: str, table: str, key: str) -> DataFrame:
        rows = read_table(spark, f"{output}/{table}")
        measures = rows.drop(key).columns
        return rows.select(
            F.lit(name).alias("summary"),
            F.col(key).cast("string").alias("label"),
            *(F.col(measure).cast("double") for measure in measures),
        ).unpivot(["summary", "label"], measures, "measure", "value")

    return union_batches(
        values(name, *stored) for name, stored in CHARTED_SUMMARIES.items()
    )


def _upsert_pending_tables(
    run: Run,
    store: FeatureStore,
    events: DataFrame,
    cutoff: datetime,
    reference_date: datetime,
) -> None:
    """Upsert the tables that this run has not written yet. They share the one large shuffle."""
    tables = store.tables()
    if not (
        pending := [
            name for name, table in tables.items() if not run.wrote(table.marks())
        ]
    ):
        return
    pairs = materialize(
        aggregate_user_product_pairs(filter_since_cutoff(events, cutoff))
    )
    builders: dict[str, Callable[[], DataFrame]] = {
        USERS: lambda: user_features(events, cutoff, reference_date, pairs),
        PRODUCTS: lambda: product_features(events, cutoff, pairs),
        INTERACTIONS: lambda: score_pairs(pairs),
    }
    run_concurrently(
        events.sparkSession,
        lambda name: tables[name].upsert(builders[name](), run.marks),
        pending,
    )


def _build_report(store: FeatureStore) -> DataFrame:
    def account(name: str, table: Table) -> DataFrame:
        rows = table.last_upsert()
        if name == USERS:
            rows = rows.select(CHANGE_COLUMN, "basic_metrics.*")
        written = F.col(CHANGE_COLUMN) != KEPT
        return rows.agg(
            F.lit(name).alias("feature_table"),
            *(
                F.count_if(F.col(CHANGE_COLUMN) == change).alias(change)
                for change in CHANGES
            ),
            F.count("*").alias("total_rows"),
            *(
                total(F.when(written, F.col(count))).alias(label)
                for count, label in zip(TYPE_COUNT_COLUMNS, EVENT_TYPE_TOTALS)
            ),
        )

    return union_batches(account(name, table) for name, table in store.tables().items())


def _write_summaries(run: Run, store: FeatureStore, output: str) -> None:
    """User summaries cover the whole store; the others cover what this run has built."""
    users = store.users.read()
    products, pairs = (
        table.last_upsert().filter(F.col(CHANGE_COLUMN) != KEPT)
        for table in (store.products, store.interactions)
    )
    inputs = {
        summaries.category_price_box: [products],
        summaries.density_curves: [users, pairs],
        summaries.activity_status_share: [users],
        summaries.spend_histogram: [users],
        summaries.rfm_segment_counts: [users],
        summaries.top_viewed_products: [products],
        summaries.top_cart_rate_products: [products],
        summaries.largest_categories: [products],
        summaries.interaction_totals: [pairs],
        summaries.products_per_user: [pairs],
        summaries.users_per_product: [pairs],
    }

    def write(summary: Callable[..., DataFrame]) -> None:
        table = Table(users.sparkSession, f"{output}/{summary.__name__}")
        if not run.wrote(table.marks()):
            table.replace(summary(*inputs[summary]), run.marks)

    run_concurrently(users.sparkSession, write, inputs)

"""Shop behaviour analytics: load events, explore them, build features and rank likely buyers."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlight import defaults
from cartlight.features.store import (
    INTERACTIONS,
    PRODUCTS,
    SCHEMAS,
    USERS,
    FeatureStore,
)
from cartlight.functions.times import as_utc
from cartlight.plans.end_to_end import STAGES, EndToEndPipeline
from cartlight.plans.explore import run_exploration
from cartlight.plans.features import build_features
from cartlight.plans.ingest import EventLoader, files_left_out, load_files_into_database
from cartlight.plans.predict import predict_purchases, score_users, train_as_of
from cartlight.prediction.model import DEFAULT_FOREST_SETTINGS, ForestSettings
from cartlight.prediction.products import rank_interacted_products
from cartlight.prediction.ranking import top_predicted_users
from cartlight.prediction.snapshots import extract_stored_features
from cartlight.session import get_local_session, get_or_create_session
from cartlight.shoppers.segments import segment_history
from cartlight.sources.csv_files import CsvFormat
from cartlight.sources.event_table import scan_events
from cartlight.sources.jdbc import Database
from cartlight.sources.json_documents import export_documents, import_documents
from cartlight.sources.tables import Table, publish, read_table
from cartlight.streaming.carts import CartConversion
from cartlight.streaming.dashboards import (
    HourlyVolume,
    SegmentRevenue,
    TrendingProducts,
)
from cartlight.streaming.features import InteractionUpsert, PurchaseScores, UserRfm
from cartlight.streaming.feed import read_stream
from cartlight.streaming.ingestion import DistinctEvents, FileIngestion
from cartlight.streaming.jobs import StreamJob

# Exit code for partial success: the job finished but had to skip a file or an analysis.
EXIT_INCOMPLETE = 3


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


ARGUMENTS = {
    "files": dict(nargs="+", help="event CSV files"),
    "name": dict(
        choices=(USERS, PRODUCTS, INTERACTIONS), help="name of the feature table"
    ),
    "--events": dict(required=True, help="event table, plain Parquet, or jdbc:TABLE"),
    "--inbox": dict(required=True, help="folder in which new files appear"),
    "--store": dict(required=True, help="folder of the feature store"),
    "--model": dict(required=True, help="folder of the saved model"),
    "--output": dict(required=True, help="folder for the job's tables"),
    "--table": dict(required=True, help="folder of a table"),
    "--sql-table": dict(
        required=True, help="table of the database in spark.cartlight.jdbc.url"
    ),
    "--documents": dict(required=True, help="folder of exported JSON documents"),
    "--extra-columns": dict(
        default="", help="further CSV columns, such as 'quantity int'"
    ),
    "--byte-order-mark": dict(
        action="store_true", help="accept U+FEFF in front of a header"
    ),
    "--summarise": dict(action="store_true", help="also write the feature summaries"),
    "--shared": dict(
        action="store_true", help="let other jobs write to the table in between"
    ),
    "--rows": dict(type=int, default=50, help="how many rows to print"),
    "--cutoff": dict(
        type=_parse_utc_time, default=defaults.CUTOFF, help="first instant that counts"
    ),
    "--reference-date": dict(
        type=_parse_utc_time,
        default=defaults.REFERENCE_DATE,
        help="instant that recency is measured to",
    ),
    "--as-of": dict(
        type=_parse_utc_time,
        default=defaults.AS_OF,
        help="last instant of the features",
    ),
    "--until": dict(
        type=_parse_utc_time, required=True, help="last instant of the features"
    ),
    "--horizon-days": dict(
        type=int, default=defaults.HORIZON_DAYS, help="days to predict"
    ),
    "--trees": dict(
        type=int, default=DEFAULT_FOREST_SETTINGS.trees, help="size of the forest"
    ),
    "--max-depth": dict(
        type=int, default=DEFAULT_FOREST_SETTINGS.max_depth, help="depth of its trees"
    ),
    "--synthetic-labels": dict(
        action="store_true", help="invent positives if there are none"
    ),
    "--stages": dict(nargs="+", choices=STAGES, default=STAGES, help="stages to run"),
    "--every": dict(help="interval such as '1 minute'; without it, catch up and stop"),
}

_CSV_OPTIONS = "--extra-columns --byte-order-mark"

Handler = Callable[[SparkSession, argparse.Namespace], int | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def register_command(name: str, arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand and its `ARGUMENTS` keys. The handler's docstring is the help text."""

    def decorator(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments.split()
        return handler

    return decorator


@register_command("ingest", f"files --output {_CSV_OPTIONS}")
def _ingest(spark, args):
    """Load CSV files into OUTPUT/events, skipping files that are already loaded."""
    return _get_ingest_exit_code(
        EventLoader(spark, args.output, _layout(args)).load(args.files), args
    )


@register_command("ingest-sql", f"files --sql-table {_CSV_OPTIONS}")
def _ingest_sql(spark, args):
    """Append CSV files to a database table, preserving its schema if it already exists."""
    target = Database.required(spark), args.sql_table
    return _get_ingest_exit_code(
        load_files_into_database(spark, args.files, *target, _layout(args)), args
    )


@register_command("explore", "--events --output")
def _explore(spark, args):
    """Write the ten exploratory analyses."""
    return (
        EXIT_INCOMPLETE
        if run_exploration(spark, args.events, args.output).failures
        else 0
    )


@register_command("features", "--events --store --output --cutoff --reference-date")
def _features(spark, args):
    """Refresh the three feature tables and write their summaries."""
    dates = args.cutoff, args.reference_date
    build_features(spark, args.events, args.store, args.output, *dates).show()


@register_command(
    "predict",
    "--store --events --output --horizon-days --synthetic-labels --trees --max-depth",
)
def _predict(spark, args):
    """Label users in the feature store by recency, train a model and rank them."""
    users_path = f"{args.store}/{USERS}"
    label_args = (args.horizon_days, args.synthetic_labels)
    scored = predict_purchases(
        spark,
        users_path,
        args.events,
        args.output,
        *label_args,
        _build_forest_settings(args),
    )
    top_predicted_users(scored).show()


@register_command(
    "train",
    "--events --model --output --as-of --horizon-days --cutoff --trees --max-depth",
)
def _train(spark, args):
    """Train, evaluate and save the purchase model on features as of a past time."""
    events = scan_events(spark, args.events)
    window_args = (args.as_of, args.horizon_days, args.cutoff)
    model, _ = train_as_of(
        events, args.output, *window_args, _build_forest_settings(args)
    )
    model.save(spark, args.model)
    read_table(spark, f"{args.output}/classification_report").orderBy("entry").show()


@register_command("score", "--store --model --output")
def _score(spark, args):
    """Rank all users in the feature store with a saved model."""
    features = extract_stored_features(FeatureStore(spark, args.store).users.read())
    top_predicted_users(score_users(features, args.model, args.output)).show()


@register_command(
    "rank-products",
    "--events --output --as-of --horizon-days --cutoff --trees --max-depth",
)
def _rank_products(spark, args):
    """Rank the products each user has interacted with by purchase probability."""
    window_args = args.as_of, args.horizon_days, args.cutoff
    rank_interacted_products(
        scan_events(spark, args.events),
        args.output,
        *window_args,
        _build_forest_settings(args),
    )
    read_table(spark, f"{args.output}/product_model_quality").show()


@register_command("segment-history", "--events --table --cutoff")
def _segment_history(spark, args):
    """Write each user's segment and activity status history with validity intervals."""
    publish(segment_history(scan_events(spark, args.events), args.cutoff), args.table)


@register_command(
    "run",
    "files --output --stages --cutoff --reference-date --as-of --trees --max-depth --summarise"
    f" {_CSV_OPTIONS}",
)
def _run(spark, args):
    """Run the end-to-end pipeline, from CSV files to a ranking of likely buyers."""
    settings = (
        args.cutoff,
        args.reference_date,
        args.as_of,
        _build_forest_settings(args),
        _layout(args),
    )
    pipeline = EndToEndPipeline(
        spark, args.files, args.output, *settings, args.summarise
    )
    skipped = pipeline.run(args.stages)
    for name, reason in (*skipped.files.items(), *skipped.analyses.items()):
        print(f"Left out {name}: {reason}")
    return EXIT_INCOMPLETE if any(skipped) else 0


@register_command("export-documents", "--store --documents")
def _export_documents(spark, args):
    """Write the three feature tables as nested JSON documents."""
    tables = FeatureStore(spark, args.store).tables()
    export_documents(
        spark, {name: table.read() for name, table in tables.items()}, args.documents
    )


@register_command("import-documents", "--documents --store")
def _import_documents(spark, args):
    """Initialise a feature store from exported JSON documents."""
    store = FeatureStore(spark, args.store)
    for name, schema in SCHEMAS.items():
        store.import_table(
            name, import_documents(spark, f"{args.documents}/{name}", schema)
        )


@register_command("import", "name --table --store")
def _import(spark, args):
    """Initialise one feature store table by copying existing Parquet features."""
    FeatureStore(spark, args.store).import_table(
        args.name, read_table(spark, args.table)
    )


@register_command("compact", "--table")
def _compact(spark, args):
    """Compact a table into a single write. Stop the job that writes to it first."""
    Table(spark, args.table).compact()


@register_command("show", "--table --rows")
def _show(spark, args):
    """Print the first rows of a table."""
    read_table(spark, args.table).show(args.rows, truncate=60)


@register_command("stream-files", f"--inbox --output --every {_CSV_OPTIONS}")
def _stream_files(spark, args):
    """Append new CSV files from a directory to OUTPUT/events."""
    job = FileIngestion(spark, args.output, args.inbox, _layout(args))
    _follow(job, args, job.stream())
    return EXIT_INCOMPLETE if job.hidden_entries() else 0


@register_command("stream-distinct", "--inbox --output --every")
def _stream_distinct(spark, args):
    """Deduplicate the event stream and append it to OUTPUT/events."""
    _follow(DistinctEvents(spark, args.output), args)


@register_command("stream-volume", "--inbox --output --every")
def _stream_volume(spark, args):
    """Incrementally update hourly event counts."""
    _follow(HourlyVolume(spark, args.output), args)


@register_command("stream-trending", "--inbox --output --every")
def _stream_trending(spark, args):
    """Incrementally update the ranking of trending products."""
    _follow(TrendingProducts(spark, args.output), args)


@register_command("stream-carts", "--inbox --output --every")
def _stream_carts(spark, args):
    """Track each cart until it converts or is abandoned."""
    _follow(CartConversion(spark, args.output), args)


@register_command("stream-revenue", "--inbox --store --output --every")
def _stream_revenue(spark, args):
    """Incrementally update daily revenue by customer segment."""
    _follow(SegmentRevenue(spark, args.output, f"{args.store}/{USERS}"), args)


@register_command(
    "stream-interactions", "--inbox --store --output --cutoff --shared --every"
)
def _stream_interactions(spark, args):
    """Incrementally upsert user-product features into the feature store."""
    table = FeatureStore(spark, args.store).interactions
    _follow(
        InteractionUpsert(spark, args.output, table, args.cutoff, args.shared), args
    )


@register_command(
    "stream-segments", "--inbox --output --cutoff --reference-date --every"
)
def _stream_segments(spark, args):
    """Incrementally update each user's RFM segment."""
    _follow(UserRfm(spark, args.output, args.cutoff, args.reference_date), args)


@register_command(
    "stream-scores", "--inbox --events --model --output --until --cutoff --every"
)
def _stream_scores(spark, args):
    """Rescore users with a saved model as their events arrive."""
    job = PurchaseScores(spark, args.output, args.model, args.until, args.cutoff)
    job.seed(scan_events(spark, args.events))
    _follow(job, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = argparse.ArgumentParser(prog="cartlight", description=__doc__)
    parser.add_argument("--local", action="store_true", help="run on this machine only")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartlight").setLevel(logging.INFO)
    return (
        args.handler(
            get_local_session() if args.local else get_or_create_session(), args
        )
        or 0
    )


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(trees=args.trees, max_depth=args.max_depth)


def _layout(args: argparse.Namespace) -> CsvFormat:
    return CsvFormat(args.extra_columns, args.byte_order_mark)


def _get_ingest_exit_code(report: DataFrame, args: argparse.Namespace) -> int:
    report.show(len(args.files), truncate=False)
    return EXIT_INCOMPLETE if files_left_out(report) else 0


def _follow(
    job: StreamJob, args: argparse.Namespace, stream: DataFrame | None = None
) -> None:
    """Run a streaming job, reading Parquet files from the `--inbox` directory by default."""
    stream = read_stream(job.spark, args.inbox) if stream is None else stream
    if args.every:
        job.start(stream, args.every)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)

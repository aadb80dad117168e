"""Stream readers for live and replayed events, and late data handling."""

import re
from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartlight.functions.times import seconds_between
from cartlight.sources.filesystem import FileSystem
from cartlight.sources.schemas import FEED

ALLOWED_LATENESS = timedelta(hours=24)

# Each micro-batch is cached during processing, so limit it by bytes rather than by file count.
BYTES_PER_BATCH = 4 << 30


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively.

    Batches are limited to `files_per_batch` files if given, otherwise to `BYTES_PER_BATCH`.
    `maxFileAge` is effectively disabled: by default Spark skips files more than a week older than
    the newest one, which would lose old files that are moved in late.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = FEED,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if FileSystem(spark).is_file(path):
        # The file source needs a directory or a glob, so build a glob that matches only this file.
        path = re.sub(r".\Z", r"[\g<0>]", path)
    return create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def replay(
    feed: DataFrame,
    input_dir: str,
    process_stream: Callable[[DataFrame], None],
    deliveries: int,
) -> None:
    """Replay an archived feed to a streaming job in arrival order, for backfills or testing.

    The feed is split into `deliveries` equal intervals of `received_at`. Each is written under the
    new directory `input_dir`, and `process_stream` must consume it before the next one is written.
    """
    received_at = F.col("received_at")
    min_micros, max_micros = feed.agg(
        *(F.unix_micros(agg_fn(received_at)) for agg_fn in (F.min, F.max))
    ).first()
    min_micros, span_micros = (
        (0, 0) if min_micros is None else (min_micros, max_micros - min_micros + 1)
    )
    boundaries = (
        F.lit(min_micros + span_micros * n // deliveries) for n in range(deliveries + 1)
    )
    for index, (start, end) in enumerate(pairwise(map(F.timestamp_micros, boundaries))):
        feed.filter((received_at >= start) & (received_at < end)).write.parquet(
            f"{input_dir}/delivery-{index}"
        )
        process_stream(read_stream(feed.sparkSession, input_dir))


def is_on_time() -> Column:
    """Return whether a feed row arrived within `ALLOWED_LATENESS` of its event time."""
    return (
        seconds_between("event_time", "received_at") <= ALLOWED_LATENESS.total_seconds()
    )


def filter_on_time_with_watermark(feed: DataFrame) -> DataFrame:
    """Filter out late rows and add a watermark that evicts old state but keeps all on-time rows.

    An event-time watermark alone would jump ahead when a device's clock is in the future, and then
    drop on-time rows. Spark uses the minimum of multiple watermarks, so a second, empty branch caps
    it based on arrival time. The feed must be in arrival order.
    """
    delay = f"{ALLOWED_LATENESS.total_seconds():.0f} seconds"
    arrival_watermark_df = (
        feed.withColumn("event_time", F.col("received_at"))
        .withWatermark("event_time", delay)
        .filter(F.col("event_time").isNull())
    )
    return (
        feed.filter(is_on_time())
        .withWatermark("event_time", delay)
        .unionByName(arrival_watermark_df)
    )

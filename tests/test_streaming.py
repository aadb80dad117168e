"""Test that streaming results are independent of micro-batch boundaries and job restarts."""

import gzip
import os
import re
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from cartlight.features.store import FeatureStore
from cartlight.functions.sql import CUTOFF
from cartlight.prediction.model import (
    PROBABILITY_COLUMN,
    ForestSettings,
    PurchaseModel,
    train_purchase_model,
)
from cartlight.prediction.snapshots import training_set
from cartlight.sources import tables
from cartlight.sources.dataset import read_events, read_feed, table_path
from cartlight.sources.schemas import EVENTS, FEED
from cartlight.streaming import sql
from cartlight.streaming.carts import CartConversion
from cartlight.streaming.dashboards import (
    HourlyVolume,
    SegmentRevenue,
    TrendingProducts,
)
from cartlight.streaming.features import InteractionUpsert, PurchaseScores, UserRfm
from cartlight.streaming.feed import read_stream, replay
from cartlight.streaming.ingestion import DistinctEvents, FileIngestion
from cartlight.streaming.jobs import StreamFlow, StreamJob
from cartlight.streaming.queries import SCORING_TIME
from tests.compare import assert_matches_sql, rows
from tests.plans import executed_plans, find_file_scans
from tests.shops import (
    CSV_HEADER,
    parse_utc,
    make_event,
    make_df,
    make_sample_events,
    write_csv,
)
from tests.stops import SimulatedCrash, stopped_before_commit


class CrashAfterBatchJob(StreamJob):
    """Job wrapper that fully processes a micro-batch, then crashes before Spark checkpoints it."""

    def __init__(self, job: StreamJob):
        super().__init__(job.spark, job.folder)
        self.job = job

    def flows(self, stream):
        def inject_crash(flow: StreamFlow) -> StreamFlow:
            def apply_and_crash(batch_df):
                flow.apply(batch_df)
                raise SimulatedCrash

            return flow._replace(apply=apply_and_crash)

        return [inject_crash(flow) for flow in self.job.flows(stream)]

    def result(self):
        return self.job.result()


def replay_with_crashes(spark, dataset_path, make_job, stop_at: str) -> StreamJob:
    """Stop before a table's commit in one delivery and after the batch in another."""
    crash_points = iter([None, "before the commit", None, "after the batch", None])

    def consume(stream):
        crash_point = next(crash_points)
        if crash_point == "before the commit":
            with stopped_before_commit(stop_at):
                make_job().catch_up(stream)
        elif crash_point == "after the batch":
            with pytest.raises(StreamingQueryException):
                CrashAfterBatchJob(make_job()).catch_up(stream)
        make_job().catch_up(stream)

    job = make_job()
    replay(read_feed(spark, dataset_path), f"{job.folder}/inbox", consume, deliveries=5)
    return job


@pytest.mark.parametrize(
    ("kind", "stop_at", "expected"),
    [
        (TrendingProducts, "trending_products", sql.TRENDING_PRODUCTS),
        (DistinctEvents, "events", sql.DISTINCT_FEED_EVENTS),
        (CartConversion, "cart_outcomes", sql.CART_OUTCOMES),
    ],
    ids=["trending", "distinct", "carts"],
)
def test_feed_jobs_recover_from_crashes(
    spark, sample_shop, tmp_path, kind, stop_at, expected
):
    job = replay_with_crashes(
        spark, sample_shop, lambda: kind(spark, str(tmp_path)), stop_at
    )
    assert_matches_sql(job.result(), sample_shop, expected)


def test_redelivered_feed_is_deduplicated(spark, awkward_shop, tmp_path):
    job = DistinctEvents(spark, str(tmp_path))
    for _ in range(2):
        read_feed(spark, awkward_shop).write.parquet(f"{tmp_path}/inbox", mode="append")
        job.catch_up(read_stream(spark, f"{tmp_path}/inbox"))
    assert_matches_sql(job.result(), awkward_shop, sql.DISTINCT_FEED_EVENTS)


def test_hourly_volume_recovers_from_crashes_and_retains_late_events(
    spark, sample_shop, tmp_path
):
    job = replay_with_crashes(
        spark, sample_shop, lambda: HourlyVolume(spark, str(tmp_path)), "hourly_volume"
    )
    assert_matches_sql(job.result(), sample_shop, sql.HOURLY_FEED_VOLUME)
    late_events_sql = (
        "FROM event_feed WHERE received_at > event_time + INTERVAL 24 HOURS"
    )
    assert not job.too_late.read().isEmpty()
    assert_matches_sql(job.too_late.read(), sample_shop, late_events_sql)


def test_segment_revenue_recovers_from_crash_between_table_commits(
    spark, sample_shop, tmp_path
):
    users_path = table_path(sample_shop, "stored_user_features")
    job = replay_with_crashes(
        spark,
        sample_shop,
        lambda: SegmentRevenue(spark, str(tmp_path), users_path),
        "daily_buyers",
    )
    assert_matches_sql(job.result(), sample_shop, sql.DAILY_SEGMENT_REVENUE)


def test_interactions_recover_and_timestamp_only_changed_pairs(
    spark, sample_shop, tmp_path
):
    store = FeatureStore(spark, f"{tmp_path}/store")
    initial_df = store.build_interactions(read_events(spark, sample_shop))
    job = replay_with_crashes(
        spark,
        sample_shop,
        lambda: InteractionUpsert(spark, str(tmp_path), store.interactions),
        "interaction_features",
    )
    assert_matches_sql(job.result(), sample_shop, sql.INTERACTIONS_AFTER_FEED)
    updated_df = store.interactions.read().join(initial_df, "last_updated", "anti")
    pairs_sql = f"SELECT DISTINCT user_id, product_id FROM event_feed WHERE event_time >= {CUTOFF}"
    assert_matches_sql(
        updated_df.select("user_id", "product_id"), sample_shop, pairs_sql
    )


def test_two_feeds_can_upsert_sequentially_into_one_interaction_table(spark, tmp_path):
    table = FeatureStore(spark, f"{tmp_path}/store").interactions
    for feed in ("web", "app"):
        make_df(spark, [make_event("2019-12-01", "view", 1, 1)]).write.parquet(
            f"{tmp_path}/{feed}/inbox"
        )
        job = InteractionUpsert(spark, f"{tmp_path}/{feed}", table)
        job.catch_up(read_stream(spark, f"{job.folder}/inbox", EVENTS))
    assert rows(table.read().select("view_count")) == [(2,)]


def test_purchase_scores_recover_from_crashes(spark, sample_shop, tmp_path):
    events = read_events(spark, sample_shop)
    model = train_purchase_model(
        training_set(events), ForestSettings(trees=5, max_depth=4)
    )
    model.save(spark, f"{tmp_path}/model")

    def make_job():
        job = PurchaseScores(spark, str(tmp_path), f"{tmp_path}/model", SCORING_TIME)
        job.seed(events)
        return job

    scores = replay_with_crashes(
        spark, sample_shop, make_job, "purchase_scores"
    ).result()
    assert_matches_sql(
        scores.drop(PROBABILITY_COLUMN), sample_shop, sql.FEATURES_OF_FEED_USERS
    )
    assert rows(scores) == rows(model.score(scores.drop(PROBABILITY_COLUMN)))


def test_user_rfm_handles_out_of_order_events(spark, awkward_shop, tmp_path):
    read_events(spark, awkward_shop).repartition(4).write.parquet(f"{tmp_path}/inbox")
    stream = read_stream(spark, f"{tmp_path}/inbox", EVENTS, files_per_batch=1)
    job = UserRfm(spark, str(tmp_path))
    with stopped_before_commit("user_segments", after_commits=2):
        job.catch_up(stream)
    with suppress(StreamingQueryException):
        CrashAfterBatchJob(job).catch_up(stream)
    job.catch_up(stream)
    assert_matches_sql(job.result(), awkward_shop, sql.USER_RFM_WITH_LAST_EVENT)


def deliver(spark, job, *records):
    """Append (received_at, event_time, event_type) records to the feed and run the job on them."""
    feed = [
        {
            **make_event(event_time, event_type, 1, 1),
            "received_at": parse_utc(received_at),
        }
        for received_at, event_time, event_type in records
    ]
    make_df(spark, feed, FEED).write.parquet(f"{job.folder}/inbox", mode="append")
    queries = job.start(read_stream(spark, f"{job.folder}/inbox"))
    for query in queries:
        query.awaitTermination()
    return queries


def test_future_event_time_drops_no_events_and_expired_state_is_evicted(
    spark, tmp_path
):
    job = HourlyVolume(spark, str(tmp_path))
    deliver(
        spark,
        job,
        ("2019-12-02", "2020-06-01", "view"),
        ("2019-12-02", "2019-12-01", "view"),
    )
    deliver(spark, job, ("2019-12-02", "2019-12-01", "view"))
    volume_query, _ = deliver(spark, job, ("2019-12-09", "2019-12-09", "view"))
    assert [count for _, count in rows(job.result()["hour_start", "events"])] == [
        2,
        1,
        1,
    ]
    assert volume_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_cart_transitions_from_pending_to_final_status(spark, tmp_path):
    job = CartConversion(spark, str(tmp_path))

    def get_statuses():
        return [row[-1] for row in sorted(rows(job.result()), key=lambda row: row[2])]

    deliver(spark, job, ("2019-12-02", "2019-12-02", "purchase"))
    deliver(
        spark,
        job,
        ("2019-12-02", "2019-12-01", "cart"),
        ("2019-12-03", "2019-12-03", "cart"),
    )
    assert get_statuses() == ["converted", "pending"]
    deliver(spark, job, ("2019-12-05", "2019-12-03 12:00", "purchase"))
    assert get_statuses() == ["converted", "pending"]
    deliver(spark, job, ("2019-12-05 00:00:01", "2019-01-01", "view"))
    assert get_statuses() == ["converted", "abandoned"]


def test_files_are_ingested_exactly_once_regardless_of_arrival_time(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    job = FileIngestion(spark, f"{tmp_path}/target", str(input_dir))
    job.catch_up(job.stream())
    assert job.result().isEmpty()

    # The malformed line and the file with an invalid header are synthetic test data.
    write_csv(input_dir / "first 50%.csv", make_sample_events(), ("junk",))
    with stopped_before_commit("events"):
        job.catch_up(job.stream())
    (input_dir / "foreign.csv").write_text("when;what\nnow;view\n")
    os.utime(write_csv(input_dir / "ancient.csv", make_sample_events()), (10**9, 10**9))
    job.catch_up(job.stream(files_per_batch=1))
    job.catch_up(job.stream())

    counts_by_file = rows(job.result().groupBy("file_name").count())
    assert counts_by_file == [("ancient.csv", 12), ("first 50%.csv", 12)]
    assert rows(job.quarantine.read()) == [
        ("first 50%.csv", "junk", "malformed line", 1),
        ("foreign.csv", "now;view", "bad header", 1),
        ("foreign.csv", "when;what", "bad header", 1),
        ("foreign.csv", None, "bad_header", 1),
    ]


def test_corrupt_and_hidden_files_are_reported_without_blocking_ingestion(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = FileIngestion(spark, f"{tmp_path}/target", str(input_dir))
    # The corrupt gzip files are synthetic test data.
    csv_body = "".join(
        f"2019-10-07 14:31:25 UTC,view,{n},,,,,{n * n},\n" for n in range(20_000)
    )
    (input_dir / "cut-short.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{csv_body}".encode())[:-9000]
    )
    (input_dir / "not-packed.csv.gz").write_text("plain")
    write_csv(input_dir / ".uploading.csv", make_sample_events())
    job.deliver(write_csv(tmp_path / "_late.csv", make_sample_events()))
    job.catch_up(job.stream())

    assert rows(job.result().groupBy("file_name").count()) == [("_late.csv", 12)]
    assert rows(job.quarantine.read()) == [
        ("cut-short.csv.gz", None, "unreadable", 1),
        ("not-packed.csv.gz", None, "unreadable", 1),
    ]
    assert ".uploading.csv" in caplog.text and job.hidden_entries() == [
        ".uploading.csv"
    ]


def deliver_daily_batches(spark, job, days) -> list[str]:
    """Deliver a cart and a purchase per given December day; return the last batch's query plans."""
    for timestamp in (
        f"2019-12-{day:02} {hour:02}:00" for hour, day in enumerate(days)
    ):
        with executed_plans(spark) as plans:
            deliver(
                spark,
                job,
                (timestamp, timestamp[:10], "cart"),
                (timestamp, timestamp, "purchase"),
            )
    return plans


@pytest.mark.parametrize(
    ("kind", "stored"),
    [
        (DistinctEvents, ["events"]),
        (CartConversion, ["purchases", "cart_outcomes"]),
        (SegmentRevenue, ["daily_buyers"]),
    ],
    ids=["distinct", "carts", "revenue"],
)
def test_batches_prune_date_partitions_and_compact_appends(
    spark, empty_shop, tmp_path, monkeypatch, kind, stored
):
    job_args = (
        [table_path(empty_shop, "stored_user_features")]
        if kind is SegmentRevenue
        else []
    )
    job = kind(spark, str(tmp_path), *job_args)
    plans = deliver_daily_batches(spark, job, (1, 9, 9))
    for table_name in stored:
        (scan,) = find_file_scans(plans, f"{tmp_path}/{table_name}/")
        assert re.search(
            r"PartitionFilters: .*(day|event_date)#\d+ >?= 2019-12-0", scan
        )
    monkeypatch.setattr(tables, "MAX_APPENDS", 3)
    deliver_daily_batches(spark, job, [13])
    assert len(job.table(stored[0]).log.latest().writes) <= 3


def test_interaction_and_scoring_batches_do_not_scan_stored_tables(spark, tmp_path):
    events = make_df(spark, make_sample_events())
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.build_interactions(events)
    PurchaseModel().save(spark, f"{tmp_path}/model")
    scoring_job = PurchaseScores(
        spark, f"{tmp_path}/scores", f"{tmp_path}/model", SCORING_TIME
    )
    scoring_job.seed(events)
    for job in (
        InteractionUpsert(spark, f"{tmp_path}/pairs", store.interactions),
        scoring_job,
    ):
        assert (
            find_file_scans(deliver_daily_batches(spark, job, (1, 2)), "write_id=")
            == []
        )


def test_only_shared_job_can_resume_after_another_job_writes(spark, tmp_path):
    table = FeatureStore(spark, f"{tmp_path}/store").interactions
    exclusive_job, shared_job = (
        InteractionUpsert(spark, f"{tmp_path}/{shared}", table, shared=shared)
        for shared in (False, True)
    )
    for job in (shared_job, exclusive_job, shared_job):
        deliver_daily_batches(spark, job, [1])
    with pytest.raises(StreamingQueryException, match="Another job"):
        deliver_daily_batches(spark, exclusive_job, [1])
    assert rows(table.read().select("cart_count")) == [(3,)]

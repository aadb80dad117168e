"""Tests for batch job outputs, failure handling and crash recovery."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlight.features.store import FeatureStore
from cartlight.plans.end_to_end import EndToEndPipeline
from cartlight.plans.explore import run_exploration
from cartlight.plans.features import build_features
from cartlight.plans.predict import predict_purchases
from cartlight.plans.sql import FEATURE_BUILD_REPORT
from cartlight.prediction.model import PROBABILITY_COLUMN, ForestSettings
from cartlight.sources import dataset
from cartlight.sources.dataset import table_path
from cartlight.sources.exports import read_ranking_csv
from cartlight.sources.tables import Table, read_table
from tests.compare import assert_matches_sql, rows
from tests.shops import (
    parse_utc,
    generate_edge_case_tables,
    make_event,
    make_df,
    make_sample_events,
    write_csv,
)
from tests.stops import stopped_before_commit

SMALL_FOREST = ForestSettings(trees=5, max_depth=3, min_leaf_users=1)


@pytest.fixture
def store(spark, awkward_shop, tmp_path):
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.users.replace(dataset.read_stored_users(spark, awkward_shop))
    store.products.replace(dataset.read_stored_products(spark, awkward_shop))
    store.interactions.replace(dataset.read_stored_interactions(spark, awkward_shop))
    return store


def list_written_tables(folder) -> set[str]:
    return {path.parent.name for path in Path(folder).glob("[!_]*/_commits")}


def test_failed_analysis_is_reported_without_blocking_others(spark, tmp_path):
    make_df(spark, make_sample_events()).drop("category_code").write.parquet(
        f"{tmp_path}/events"
    )
    outcome = run_exploration(spark, f"{tmp_path}/events", f"{tmp_path}/out")
    assert set(outcome.failures) == {"top_categories", "category_conversion"}
    assert len(outcome.results) == 8 and list_written_tables(tmp_path / "out") == set(
        outcome.results
    )
    with pytest.raises(ExceptionGroup, match="category_conversion, top_categories"):
        outcome.raise_failures()


def test_rebuild_changes_only_timestamps_of_rebuilt_users(spark, awkward_shop, store):
    events = dataset.read_events(spark, awkward_shop)
    first = store.build_users(events)
    second = store.build_users(events)
    assert rows(first.drop("last_updated", "change")) == rows(
        second.drop("last_updated", "change")
    )
    timestamps = dict(rows(second.select("change", "last_updated").distinct()))
    assert timestamps.keys() == {"kept", "replaced"} and timestamps[
        "kept"
    ] == parse_utc("2019-09-01")
    assert timestamps["replaced"] > max(
        ts for (ts,) in rows(first.select("last_updated"))
    )


def test_refresh_updates_only_affected_products_and_is_idempotent(
    spark, awkward_shop, store
):
    history = dataset.read_events(spark, awkward_shop)
    new_events = make_df(
        spark,
        [
            make_event("2019-12-01", "cart", 1, 2),
            make_event("2019-09-01", "cart", 1, 3),
        ],
    )
    store.build_products(history)
    before = store.products.read()
    store.refresh_products(history, new_events)
    refreshed = store.products.read()
    store.refresh_products(history, new_events)

    assert rows(refreshed.subtract(before).select("product_id")) == [(2,)]
    assert rows(refreshed.select("product_id", "staff_note")) == rows(
        before["product_id", "staff_note"]
    )
    assert rows(store.products.read().drop("last_updated")) == rows(
        refreshed.drop("last_updated")
    )


def test_backfill_updates_only_missing_rfm_scores(store):
    def rows_without_scores(users):
        return rows(
            users.withColumn(
                "rfm_metrics", F.col("rfm_metrics").dropFields("rfm_score")
            )
        )

    before = store.users.read()
    updated_at = store.backfill_rfm_scores()
    after = store.users.read()
    backfilled = after.filter(F.col("last_updated") == updated_at).select("user_id")
    assert not backfilled.isEmpty()
    assert rows_without_scores(after.drop("last_updated")) == rows_without_scores(
        before.drop("last_updated")
    )
    others_before, others_after = (
        df.join(backfilled, "user_id", "anti") for df in (before, after)
    )
    assert rows(others_after) == rows(others_before)


@pytest.mark.parametrize("stop_at", ["product_features", "spend_histogram"])
def test_feature_job_resumes_without_rebuilding_committed_tables(
    spark, awkward_shop, store, tmp_path, stop_at
):
    args = (
        table_path(awkward_shop, "shop_events"),
        f"{tmp_path}/store",
        f"{tmp_path}/out",
    )
    with stopped_before_commit(stop_at):
        build_features(spark, *args)
    users_commit = store.users.log.latest()

    assert_matches_sql(build_features(spark, *args), awkward_shop, FEATURE_BUILD_REPORT)
    assert store.users.log.latest() == users_commit
    assert list_written_tables(tmp_path / "out") == {
        "build_report",
        "activity_status_share",
        "spend_histogram",
        "rfm_segment_counts",
        "top_viewed_products",
        "top_cart_rate_products",
        "largest_categories",
        "category_price_box",
        "interaction_totals",
        "products_per_user",
        "users_per_product",
        "density_curves",
    }


def test_prediction_writes_reports_from_test_split(spark, sample_shop, tmp_path):
    sources = (
        table_path(sample_shop, name)
        for name in ("stored_user_features", "shop_events")
    )
    users = predict_purchases(spark, *sources, str(tmp_path), settings=SMALL_FOREST)
    expected_counts = (
        users.filter("split = 'test'").groupBy("label", "prediction").count()
    )
    confusion_matrix = read_table(spark, f"{tmp_path}/confusion_matrix")
    assert rows(confusion_matrix.filter("users > 0")) == rows(expected_counts)
    assert read_table(spark, f"{tmp_path}/classification_report").count() == 5
    assert (
        read_table(spark, f"{tmp_path}/label_diagnostics").first().total_users
        == users.count()
    )
    top_users = users.filter("top_rank IS NOT NULL").select(
        "user_id", PROBABILITY_COLUMN
    )
    assert rows(read_ranking_csv(spark, f"{tmp_path}/top_predicted_users")) == rows(
        top_users
    )


def test_prediction_skips_training_without_users(spark, empty_shop, tmp_path, caplog):
    sources = (
        table_path(empty_shop, name) for name in ("stored_user_features", "shop_events")
    )
    assert predict_purchases(spark, *sources, str(tmp_path)).isEmpty()
    assert "no model is trained" in caplog.text


def test_fresh_features_score_zero_unless_synthetic_labels_are_enabled(
    spark, sample_shop, tmp_path, caplog
):
    store = FeatureStore(spark, f"{tmp_path}/store")
    events_path = table_path(sample_shop, "shop_events")
    store.build_users(read_table(spark, events_path))
    args = spark, store.users.path, events_path, f"{tmp_path}/out"
    with caplog.at_level(logging.WARNING):
        assert rows(predict_purchases(*args).select(PROBABILITY_COLUMN).distinct()) == [
            (0.0,)
        ]
    assert "every probability will be 0" in caplog.text
    predictions = predict_purchases(*args, synthetic_labels=True, settings=SMALL_FOREST)
    assert not predictions.filter(
        F.col("label_is_synthetic") & (F.col(PROBABILITY_COLUMN) > 0)
    ).isEmpty()


def test_end_to_end_pipeline_resumes_from_failed_stage(spark, tmp_path):
    events = generate_edge_case_tables()["shop_events"]
    paths = [write_csv(tmp_path / f"{part}.csv", events[part::2]) for part in (0, 1)]
    pipeline = EndToEndPipeline(spark, paths, f"{tmp_path}/shop", forest=SMALL_FOREST)
    with stopped_before_commit("/model"):
        pipeline.run()
    pipeline.run()

    for table in (
        "events",
        "exploration/daily_volume",
        "store/user_features",
        "ranking/scores",
    ):
        assert Table(spark, f"{pipeline.folder}/{table}").log.latest().number == 1
    # An empty event_type is read from CSV as null, which makes the row invalid.
    valid_events = [row for row in events if row["event_type"]]
    assert read_table(spark, f"{pipeline.folder}/events").count() == len(valid_events)
    recent_events = [
        row for row in valid_events if row["event_time"] >= parse_utc("2019-10-01")
    ]
    ranking_totals = (
        pipeline.ranking().agg(F.sum("total_events"), F.max("rank")).first()
    )
    assert ranking_totals == (
        len(recent_events),
        len({row["user_id"] for row in recent_events}),
    )

    pipeline.run(["score"])
    assert Table(spark, f"{pipeline.folder}/ranking/scores").log.latest().number == 2
    with pytest.raises(ValueError):
        pipeline.run(["dance"])

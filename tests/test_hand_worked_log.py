"""Tests of analyses, features and labels against hand-computed values for a 12-event log."""

import pytest
from pyspark.sql import functions as F

from cartlight.exploration import analyses
from cartlight.features import cohorts
from cartlight.features.interactions import interaction_features
from cartlight.features.products import product_features
from cartlight.features.users import user_features
from cartlight.functions.events import Weights
from cartlight.operators.filters import filter_price_range
from cartlight.prediction.labels import with_purchase_labels
from cartlight.prediction.snapshots import extract_stored_features
from cartlight.sources import schemas
from cartlight.sources.tables import read_table
from tests.compare import rows
from tests.shops import parse_utc, make_df, make_sample_events


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, make_sample_events())


def test_exploration(events):
    counts = dict(rows(analyses.event_type_counts(events)))
    assert counts == {"purchase": 5, "view": 4, "cart": 2, "other": 1}
    assert dict(rows(analyses.purchase_funnel(events))) == {
        "View": 2,
        "Cart": 2,
        "Purchase": 3,
    }
    assert rows(analyses.cart_abandonment(events)) == [(2, 3, -1)]
    assert rows(analyses.top_categories(events)) == [
        ("home.lamp", 5, 1),
        ("toys.kite", 2, 2),
    ]
    assert rows(analyses.top_brands(events)) == [("acme", 2, 1), ("zeta", 2, 2)]
    conversion = analyses.category_conversion(events, min_views=0)
    assert rows(conversion) == [
        ("home.lamp", 1, 2, 2.0, 1),
        ("toys.kite", 1, 1, 1.0, 2),
    ]
    assert filter_price_range(events).count() == 8


def test_user_metrics_and_segments(events):
    users = user_features(events)
    assert rows(users.select("user_id", "basic_metrics.*", "conversion_metrics.*")) == [
        (1, 4, 1, 1, 2, 250.0, 2, 2, 1.0, 2.0),
        (2, 3, 3, 0, 0, 0.0, 2, 0, 0.0, 0.0),
        (3, 1, 0, 0, 1, 1000.0, 1, 1, 0.0, 0.0),
        (4, 1, 0, 1, 0, 0.0, 1, 0, 0.0, 0.0),
        (5, 1, 0, 0, 0, 0.0, 1, 0, 0.0, 0.0),
        (6, 1, 0, 0, 1, 50.0, 1, 1, 0.0, 0.0),
    ]
    flattened = users.select("user_id", "rfm_metrics.*", "rfm_metrics.rfm_score.*")
    scores = flattened[
        "user_id", "recency", "frequency", "combined", "segment", "activity_status"
    ]
    assert rows(scores) == [
        (1, 7, 1, 523, "Recent Customers", "active"),
        (2, -1, 0, 511, "Recent Customers", "active"),
        (3, 31, 1, 225, "Needs Attention", "lapsed"),
        (4, 30, 0, 311, "Promising", "active"),
        (5, 55, 0, 211, "Others", "lapsed"),
        (6, 2, 1, 521, "Recent Customers", "active"),
    ]


def test_user_category_preferences_and_time_patterns(events):
    users = {row.user_id: row for row in user_features(events).collect()}
    assert {user: row.category_preferences for user, row in users.items()} == {
        1: {"100": 64.29, "200": 35.71},
        2: {"200": 33.33, "300": 66.67},
        3: {"400": 100},
        4: {"100": 100},
        5: {"300": 0},
        6: {"unknown": 100},
    }
    assert users[1].time_patterns == {
        "morning": 50,
        "afternoon": 25,
        "evening": 0,
        "night": 25,
    }
    assert users[2].time_patterns == {
        "morning": 0,
        "afternoon": 0,
        "evening": 100,
        "night": 0,
    }


def test_product_features(events):
    assert rows(product_features(events)) == [
        (10, 100, "home.lamp", "acme", 110.0, 1, 2, 1, 2, 2.0, 0.5),
        (20, 200, "toys.kite", "unknown", 130.0, 1, 0, 1, 2, 0.0, 0.0),
        (30, 300, None, None, 0.0, 2, 0, 0, 2, 0.0, 0.0),
        (40, 400, "unknown", "zeta", 1000.0, 0, 0, 1, 1, 0.0, 0.0),
        (50, None, None, "zeta", 50.0, 0, 0, 1, 1, 0.0, 0.0),
    ]


def test_interaction_scores_respect_cutoff_and_weights(events):
    def compute_scores(**kwargs):
        return [row[-2] for row in rows(interaction_features(events, **kwargs))]

    assert compute_scores() == [9, 5, 1, 2, 5, 3, 0, 5]
    assert compute_scores(cutoff=parse_utc("2019-09-01"), weights=Weights(0, 0, 1)) == [
        2,
        1,
        0,
        0,
        1,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("build", "declared"),
    [
        (user_features, schemas.USER_FEATURES),
        (product_features, schemas.PRODUCT_FEATURES),
        (interaction_features, schemas.INTERACTION_FEATURES),
    ],
)
def test_features_match_stored_schema(spark, events, build, declared):
    expected_df = make_df(spark, [], declared).drop("last_updated", "staff_note")
    assert build(events).dtypes == expected_df.dtypes


@pytest.mark.parametrize(
    ("reference_date", "buyers"), [("2019-11-30", [1, 3]), ("2019-11-27", [])]
)
def test_no_positive_recency_labels_once_events_reach_reference_date(
    events, reference_date, buyers
):
    users = extract_stored_features(
        user_features(events, reference_date=parse_utc(reference_date))
    )
    positives = with_purchase_labels(users, events).filter(F.col("label") == 1)
    assert [row[0] for row in rows(positives)] == buyers


def test_boundary_search_assigns_every_id_to_correct_cohort(spark, tmp_path):
    ids = spark.range(-(2**62), 2**62, 2**56).toDF("user_id")
    assignments = cohorts.write_cohorts(ids, str(tmp_path), size=3)
    assert rows(read_table(spark, str(tmp_path))) == rows(
        assignments.select("user_id", "cohort")
    )


@pytest.mark.parametrize("search_limit", [0, 10], ids=["joined", "searched"])
def test_cohort_can_be_read_independently(
    spark, events, tmp_path, monkeypatch, search_limit
):
    monkeypatch.setattr(cohorts, "MAX_SEARCHED_COHORTS", search_limit)
    assignments = cohorts.write_cohorts(events, str(tmp_path), key="product_id", size=2)
    assert [row[2] for row in rows(assignments)] == [0, 0, 1, 1, 2]
    second_cohort = rows(events.filter(F.col("product_id").isin(30, 40)))
    assert rows(cohorts.read_cohort(spark, str(tmp_path), 1)) == second_cohort
    assert (
        rows(cohorts.filter_by_key_range(events, "product_id", limit=2, offset=2))
        == second_cohort
    )

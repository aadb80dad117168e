"""Test that exact queries match their reference SQL on typical, edge-case and empty data."""

import pytest

from cartlight.catalogue import queries as catalogue
from cartlight.features import queries as features
from cartlight.features import sql as features_sql
from cartlight.operators import joins
from cartlight.operators.ranking import SLICE
from cartlight.prediction import queries as prediction
from cartlight.shoppers import sql as shoppers_sql
from cartlight.shoppers.journeys import user_visits
from cartlight.sources.dataset import read_events
from cartlight.streaming import queries as streaming
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.plans import executed_plans

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.mark.usefixtures("cluster_like")
def test_user_visits_match_sql_with_hot_keys(spark, any_shop):
    visits = user_visits(read_events(spark, any_shop), rows_per_lane=12)
    assert_matches_sql(visits, any_shop, shoppers_sql.USER_VISITS)


@pytest.mark.parametrize(
    "query",
    [
        catalogue.fill_unknown_attributes,
        catalogue.product_price_history,
        catalogue.product_walk_rank,
        streaming.stream_cart_conversion,
    ],
    ids=lambda query: query.__name__,
)
def test_hot_key_splitting_preserves_timeline_results(
    spark, awkward_shop, monkeypatch, query
):
    expected = rows(query(spark, awkward_shop))
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    with executed_plans(spark) as captured_plans:
        assert_same_rows(rows(query(spark, awkward_shop)), expected)
    assert SLICE in "".join(captured_plans)


def test_product_features_match_sql_with_many_variants(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    products = features.product_features(spark, awkward_shop)
    assert_matches_sql(products, awkward_shop, features_sql.PRODUCT_FEATURES)

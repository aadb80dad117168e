"""Test that the physical plans Spark executes scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from cartlight.catalogue import queries as catalogue
from cartlight.exploration import queries as exploration
from cartlight.features import queries as features
from cartlight.features.users import user_metrics
from cartlight.operators.filters import filter_since_cutoff
from cartlight.plans import queries as plans
from cartlight.prediction import queries as prediction
from cartlight.shoppers import queries as shoppers
from cartlight.sources.tables import Table
from tests.plans import executed_plans, find_file_scans, unscalable_operators


def get_physical_plan(df) -> str:
    """Return the formatted physical plan, including full scan details."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_detects_unscalable_operators(spark):
    """The `scalable_plans` fixture relies on this to check every query in the other modules."""
    with unscalable_operators(spark) as violations:
        spark.sql(
            "SELECT rank() OVER (ORDER BY a.id + b.id) FROM range(2) a, range(2) b"
        ).collect()
    assert violations == ["a join without keys", "a window over all rows"]


def test_predicate_pushdown_and_column_pruning(spark, sample_shop):
    brands_plan = get_physical_plan(exploration.top_brands(spark, sample_shop))
    assert "ReadSchema: struct<event_type:string,brand:string>" in brands_plan
    assert (
        "EqualTo(event_type,purchase)" in brands_plan
        and "TakeOrderedAndProject" in brands_plan
    )
    assert "GreaterThanOrEqual(event_time," in get_physical_plan(
        features.user_metrics(spark, sample_shop)
    )


def test_nested_schema_pruning(spark, sample_shop):
    segments_plan = get_physical_plan(features.rfm_segment_counts(spark, sample_shop))
    assert (
        "ReadSchema: struct<rfm_metrics:struct<rfm_score:struct<segment:string>>>"
        in segments_plan
    )


@pytest.mark.usefixtures("cluster_like")
def test_patched_table_lookup_filters_rows_before_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path), keys=["id"])
    for num_rows in (1000, 10):
        table.patch(spark.range(num_rows))
    lookup = table.read(F.broadcast(spark.range(5, 15)))
    assert lookup.count() == 10
    operators = get_plan_operators(lookup)
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_exact_median_scans_events_once(spark, sample_shop):
    medians = features.product_median_price(spark, sample_shop)
    medians.collect()
    assert (
        get_physical_plan(medians).split("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (features.build_user_features, 2),
        (features.build_product_features, 2),
        (features.category_price_box, 1),
        (plans.build_all_features, 3),
        (plans.predict_purchases, 2),
        (prediction.purchase_model_backtest, 1),
        (prediction.feature_drift, 1),
        (shoppers.ordered_funnel, 2),
        (catalogue.fill_unknown_attributes, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_reuse_event_log_scans(spark, awkward_shop, query, scans):
    with executed_plans(spark) as captured_plans:
        query(spark, awkward_shop).collect()
    assert len(find_file_scans(captured_plans, "shop_events.parquet")) == scans


def test_filters_and_projections_are_pushed_down_to_database(spark, awkward_shop):
    purchases_plan = get_physical_plan(plans.sql_table_purchases(spark, awkward_shop))
    assert (
        "StringStartsWith(event_type,purchase)" in purchases_plan
        and "user_session" not in purchases_plan
    )


@pytest.mark.parametrize(
    "query",
    [features.user_metrics, features.user_rfm_segments, exploration.purchase_funnel],
)
def test_distinct_counts_use_two_shuffles_and_do_not_expand_input(
    spark, sample_shop, query
):
    operators = get_plan_operators(query(spark, sample_shop))
    assert (
        operators.count("Exchange") == 2
        and "Expand" not in operators[: operators.index("Exchange")]
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, sample_shop):
    assert "row_number(), 5, Partial" in get_physical_plan(
        shoppers.segment_top_categories(spark, sample_shop)
    )

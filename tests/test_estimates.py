"""Tests that sketch-based queries match exact SQL results within their stated error bounds."""

import pytest

from cartlight.exploration import queries
from cartlight.functions.sql import DAY, RECENT_EVENTS
from tests.compare import sql_rows

pytestmark = pytest.mark.usefixtures("scalable_plans")

FUNNEL_EVENTS = f"""(
    SELECT *, {DAY} AS d FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase'))"""


@pytest.fixture(params=["large_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def close(estimate: str, exact: str) -> str:
    return f"abs({estimate} - {exact}) <= greatest(2, 0.05 * {exact})"


def assert_estimates_satisfy(
    shop, result, exact_sql: str, join_key: str, condition: str
):
    """Assert that keys are unique and `condition` holds for every estimated/exact row pair.

    The estimated rows (alias `a`) are full outer joined to the exact rows (alias `x`).
    """
    violations_sql = f"""
        FROM a FULL JOIN ({exact_sql}) x USING ({join_key})
        QUALIFY ({condition}) IS NOT TRUE OR count(*) OVER (PARTITION BY {join_key}) > 1"""
    assert sql_rows(shop, violations_sql, a=result) == []


def test_daily_funnel(spark, shop):
    exact_sql = f"""
        SELECT d AS day, upper(event_type[1]) || event_type[2:] AS stage, count(*) AS events,
               count(DISTINCT user_id) AS users,
               sum(count(DISTINCT user_id) FILTER (d = first_day))
                   OVER (PARTITION BY event_type ORDER BY d) AS users_to_date
        FROM (SELECT *, min(d) OVER (PARTITION BY user_id, event_type) AS first_day
              FROM {FUNNEL_EVENTS})
        GROUP BY d, event_type"""
    condition = f"""a.events = x.events AND {close("a.users", "x.users")}
                    AND {close("a.users_to_date", "x.users_to_date")}"""
    assert_estimates_satisfy(
        shop,
        queries.approx_daily_funnel(spark, shop),
        exact_sql,
        "day, stage",
        condition,
    )


def test_product_stats(spark, shop):
    exact_sql = f"""
        SELECT product_id, count(*) AS events, count(DISTINCT user_id) AS users,
               list(price) FILTER (price IS NOT NULL) AS prices
        FROM {RECENT_EVENTS} GROUP BY 1"""
    condition = f"""
        a.events = x.events AND {close("unique_users", "users")}
        AND if(prices IS NULL, median_price IS NULL, median_price IN prices AND least(
            len([p FOR p IN prices IF p <= median_price]),
            len([p FOR p IN prices IF p >= median_price])) >= 0.49 * len(prices))"""
    assert_estimates_satisfy(
        shop,
        queries.approx_product_stats(spark, shop),
        exact_sql,
        "product_id",
        condition,
    )


def test_price_quantiles(spark, shop):
    exact_sql = """
        SELECT *, unnest([5, 25, 50, 75, 95, 99]) AS percentile
        FROM (SELECT coalesce(category_code, 'unknown') AS category_code, list(price) AS prices
              FROM shop_events WHERE price > 0 AND price < 1000 GROUP BY 1)"""
    condition = """
        events = len(prices) AND price IN prices
        AND len([p FOR p IN prices IF p <= price]) >= (percentile - 0.5) / 100 * events
        AND len([p FOR p IN prices IF p < price]) <= (percentile + 0.5) / 100 * events"""
    result = queries.approx_price_quantiles(spark, shop)
    assert_estimates_satisfy(
        shop, result, exact_sql, "category_code, percentile", condition
    )


def test_category_reach(spark, shop):
    exact_sql = f"""
        SELECT category_code, grain, period_start, count(*) AS events,
               count(DISTINCT user_id) AS users
        FROM (UNPIVOT (SELECT category_code, user_id,
                              CAST(date_trunc('week', {DAY}) AS DATE) AS week,
                              CAST(date_trunc('month', {DAY}) AS DATE) AS month,
                              min({DAY}) OVER (PARTITION BY category_code) AS "all"
                       FROM shop_events WHERE category_code <> 'unknown')
              ON week, month, "all" INTO NAME grain VALUE period_start)
        GROUP BY ALL"""
    condition = f"a.events = x.events AND {close('a.users', 'x.users')}"
    result = queries.approx_category_reach(spark, shop)
    assert_estimates_satisfy(
        shop, result, exact_sql, "category_code, grain, period_start", condition
    )


def test_frequent_products(spark, shop):
    exact_sql = f"""
        SELECT event_type, product_id, count(*) AS n,
               sum(n) OVER (PARTITION BY event_type) AS of_type
        FROM {FUNNEL_EVENTS} GROUP BY 1, 2"""
    condition = """
        if(events IS NULL, n < 0.005 * of_type,
           n >= 0.004 * of_type AND type_events = of_type AND abs(events - n) <= 0.001 * of_type)"""
    result = queries.approx_frequent_products(spark, shop)
    assert_estimates_satisfy(
        shop, result, exact_sql, "event_type, product_id", condition
    )

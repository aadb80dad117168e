"""DuckDB reference SQL for the catalogue queries."""

from cartlight.functions.sql import (
    CARTS,
    PURCHASES,
    RECENT_EVENTS,
    REVENUE,
    SCORE,
    VIEWS,
    top_k,
)


def _known_values_sql(column: str) -> str:
    return f"""(SELECT product_id, event_time, min({column}) AS known FROM shop_events
                WHERE {column} <> 'unknown' GROUP BY ALL)"""


EVENTS_WITH_FILLED_ATTRIBUTES = f"""
    SELECT e.* REPLACE (
        coalesce(nullif(category_code, 'unknown'), c.known, 'unknown') AS category_code,
        coalesce(nullif(brand, 'unknown'), b.known, 'unknown') AS brand)
    FROM shop_events e
    ASOF LEFT JOIN {_known_values_sql("category_code")} c
        ON e.product_id = c.product_id AND e.event_time >= c.event_time
    ASOF LEFT JOIN {_known_values_sql("brand")} b
        ON e.product_id = b.product_id AND e.event_time >= b.event_time"""

PRODUCT_PRICE_HISTORY = """
    SELECT product_id, event_time AS valid_from,
           lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) AS valid_to,
           lowest AS price, previous_price
    FROM (SELECT product_id, event_time, min(price) AS lowest,
                 lag(lowest) OVER (PARTITION BY product_id ORDER BY event_time) AS previous_price
          FROM shop_events WHERE price > 0 GROUP BY 1, 2)
    WHERE lowest IS DISTINCT FROM previous_price"""

CATEGORY_TREE_TOTALS = f"""
    SELECT array_to_string(levels[:n], '.') AS category_path, CAST(n AS INTEGER) AS depth,
           count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
           {VIEWS} AS views, {CARTS} AS carts, {PURCHASES} AS purchases, {REVENUE} AS revenue
    FROM (SELECT *, string_split(category_code, '.') AS levels, generate_subscripts(levels, 1) AS n
          FROM shop_events WHERE category_code <> 'unknown')
    GROUP BY 1, 2"""

BOUGHT_TOGETHER = """
    WITH items AS (
        SELECT user_id, user_session, product_id, count(*) OVER (PARTITION BY product_id) AS n
        FROM shop_events WHERE event_type = 'purchase' AND user_session IS NOT NULL
        GROUP BY 1, 2, 3)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
           a.n AS baskets_a, b.n AS baskets_b,
           count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM items) / (a.n * b.n)
               AS lift
    FROM items a JOIN items b USING (user_id, user_session)
    WHERE a.product_id < b.product_id GROUP BY 1, 2, 4, 5 HAVING baskets >= 2"""

SIMILAR_PRODUCTS = top_k(
    f"""WITH scores AS (
            SELECT *, sqrt(sum(score * score) OVER (PARTITION BY product_id)) AS norm
            FROM (SELECT user_id, product_id, {SCORE} AS score FROM {RECENT_EVENTS} GROUP BY 1, 2
                  QUALIFY sum(count(*)) OVER (PARTITION BY user_id) < 500)
            WHERE score > 0)
        SELECT a.product_id, b.product_id AS similar_product_id, count(*) AS common_users,
               sum(a.score * b.score) / any_value(a.norm * b.norm) AS similarity
        FROM scores a JOIN scores b USING (user_id)
        WHERE a.product_id <> b.product_id GROUP BY 1, 2 HAVING common_users >= 2""",
    "round(similarity, 9) DESC, similar_product_id",
    10,
    group="product_id",
)

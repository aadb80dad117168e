"""DuckDB reference SQL for the exploration queries."""

from cartlight.functions.sql import (
    BUYERS,
    DAY,
    EVENT_COLUMNS,
    PURCHASES,
    UTC_TIME,
    VIEWS,
    histogram,
    top_k,
)

EVENT_TYPE_COUNTS = "SELECT event_type, count(*) AS events FROM shop_events GROUP BY 1"

TOP_CATEGORIES = top_k(
    """SELECT category_code, count(*) AS transaction_count FROM shop_events
       WHERE category_code <> 'unknown' GROUP BY 1""",
    "transaction_count DESC, category_code",
    20,
)

PURCHASE_FUNNEL = """
    SELECT stage, count(DISTINCT user_id) AS users
    FROM (VALUES ('View'), ('Cart'), ('Purchase')) AS stages(stage)
    LEFT JOIN shop_events ON event_type = lower(stage)
    GROUP BY 1"""

DAILY_VOLUME = f"SELECT {DAY} AS day, count(*) AS events FROM shop_events GROUP BY 1"

PRICE_HISTOGRAM = histogram(
    "SELECT price AS x FROM shop_events WHERE price > 0 AND price < 1000", 20, "events"
)

TOP_BRANDS = top_k(
    f"""SELECT brand, {PURCHASES} AS purchase_count FROM shop_events
        WHERE brand <> 'unknown' GROUP BY 1 HAVING purchase_count > 0""",
    "purchase_count DESC, brand",
    15,
)

USER_ACTIVITY = """
    SELECT user_id, count(*) AS event_count FROM shop_events GROUP BY 1 HAVING event_count < 500"""

USER_ACTIVITY_DISTRIBUTION = f"""
    SELECT event_count, users,
           CAST(CASE WHEN a = b THEN 0
                     ELSE least(floor((event_count - a) / (b - a) * 20), 19) END AS INTEGER) AS bin
    FROM (SELECT event_count, count(*) AS users,
                 min(event_count) OVER () AS a, max(event_count) OVER () AS b
          FROM ({USER_ACTIVITY}) GROUP BY 1)"""

HOURLY_VOLUME = f"""
    SELECT CAST(hour({UTC_TIME}) AS INTEGER) AS hour, count(*) AS events
    FROM shop_events GROUP BY 1"""

CATEGORY_CONVERSION = top_k(
    f"""SELECT category_code, {VIEWS} AS views, {PURCHASES} AS purchases,
               purchases / views AS conversion_rate
        FROM shop_events WHERE category_code <> 'unknown' GROUP BY 1 HAVING views > 1000""",
    "conversion_rate DESC, category_code",
    15,
)

CART_ABANDONMENT = f"""
    SELECT count(DISTINCT user_id) FILTER (event_type = 'cart') AS carts,
           {BUYERS} AS purchases, carts - purchases AS abandoned
    FROM shop_events"""

EVENT_QUALITY_REPORT = f"""
    SELECT {DAY} AS day, count(*) AS events,
           count(*) - count(DISTINCT row({EVENT_COLUMNS})) AS repeated_rows,
           count(*) FILTER (event_type NOT IN ('view', 'cart', 'purchase')) AS other_types,
           count(*) FILTER (category_id IS NULL) AS null_category_id,
           count(*) FILTER (coalesce(category_code, 'unknown') = 'unknown') AS unknown_category,
           count(*) FILTER (coalesce(brand, 'unknown') = 'unknown') AS unknown_brand,
           count(*) FILTER (price IS NULL) AS null_price,
           count(*) FILTER (price <= 0) AS nonpositive_price,
           count(*) FILTER (user_session IS NULL) AS null_session
    FROM shop_events GROUP BY 1"""

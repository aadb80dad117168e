"""DuckDB reference queries for the batch job results."""

from cartlight.exploration import sql as exploration
from cartlight.features import sql as features
from cartlight.functions.sql import CARTS, DAY, PURCHASES, RECENT_EVENTS, REVENUE, VIEWS

DAYS_AFTER_DELIVERIES = f"""
    SELECT {DAY} AS event_date, count(*) AS events, count(received_at) AS appended_events,
           count(DISTINCT user_id) AS users, {REVENUE} AS revenue
    FROM (FROM shop_events UNION ALL BY NAME FROM event_feed) GROUP BY 1"""

PURCHASE_ROWS = """
    SELECT user_id, event_time, product_id, category_id, brand, price
    FROM shop_events WHERE event_type = 'purchase'"""

_ABANDONMENT_ROWS = f"UNPIVOT ({exploration.CART_ABANDONMENT}) ON COLUMNS(*)"
_CHARTS = {
    "event_type_counts": ("event_type", "events", exploration.EVENT_TYPE_COUNTS),
    "top_categories": (
        "category_code",
        "transaction_count",
        exploration.TOP_CATEGORIES,
    ),
    "purchase_funnel": ("stage", "users", exploration.PURCHASE_FUNNEL),
    "daily_volume": ("day", "events", exploration.DAILY_VOLUME),
    "price_histogram": ("bin", "events", exploration.PRICE_HISTOGRAM),
    "top_brands": ("brand", "purchase_count", exploration.TOP_BRANDS),
    "user_activity_distribution": (
        "event_count",
        "users",
        exploration.USER_ACTIVITY_DISTRIBUTION,
    ),
    "hourly_volume": ("hour", "events", exploration.HOURLY_VOLUME),
    "category_conversion": (
        "category_code",
        "conversion_rate",
        exploration.CATEGORY_CONVERSION,
    ),
    "cart_abandonment": ("name", "value", _ABANDONMENT_ROWS),
}

EXPLORATION_CHART_POINTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS analysis, CAST({label_col} AS VARCHAR) AS label,
               CAST({value_col} AS DOUBLE) AS value FROM ({query})"""
    for name, (label_col, value_col, query) in _CHARTS.items()
)

_UPSERTED_TABLES = {
    "user_features": features.UPSERTED_USER_FEATURES,
    "product_features": features.UPSERTED_PRODUCT_FEATURES,
    "interaction_features": features.UPSERTED_INTERACTION_FEATURES,
}

FEATURE_BUILD_REPORT = " UNION ALL ".join(
    f"""FROM (SELECT '{name}' AS feature_table, count(*) FILTER (change = 'inserted') AS inserted,
                     count(*) FILTER (change = 'replaced') AS replaced,
                     count(*) FILTER (change = 'kept') AS kept, count(*) AS total_rows
              FROM ({query})),
             (SELECT {VIEWS} AS views, {CARTS} AS carts, {PURCHASES} AS purchases
              FROM {RECENT_EVENTS})"""
    for name, query in _UPSERTED_TABLES.items()
)

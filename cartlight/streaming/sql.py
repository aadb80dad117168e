"""DuckDB reference SQL for each streaming job's result after processing the full feed."""

from cartlight.features.sql import (
    STORED_USER_SUMMARY,
    USER_RFM_SEGMENTS,
    interaction_features,
)
from cartlight.functions.sql import (
    BUYERS,
    CUTOFF,
    DAY,
    EVENT_COLUMNS,
    RECENT_EVENTS,
    RECENT_EVENTS_AND_FEED,
    REVENUE,
    SCORE,
    sum_money,
    top_k,
)
from cartlight.prediction.sql import features_as_of

_ON_TIME = "(FROM event_feed WHERE received_at <= event_time + INTERVAL 24 HOURS)"
_SCORING_TIME = "TIMESTAMPTZ '2019-12-08 00:00:00+00'"

HOURLY_FEED_VOLUME = f"""
    SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, event_type,
           count(*) AS events, {sum_money("price")} AS price_sum
    FROM {_ON_TIME} GROUP BY 1, 2"""

DISTINCT_FEED_EVENTS = f"""
    SELECT {EVENT_COLUMNS}, min(received_at) AS first_received_at FROM event_feed GROUP BY ALL"""

INTERACTIONS_AFTER_FEED = interaction_features(RECENT_EVENTS_AND_FEED)

USER_RFM_WITH_LAST_EVENT = f"""
    SELECT user_id, last_event, recency, frequency, monetary, combined, segment
    FROM ({USER_RFM_SEGMENTS})
    JOIN (SELECT user_id, max(event_time) AS last_event FROM {RECENT_EVENTS} GROUP BY 1)
    USING (user_id)"""

CART_OUTCOMES = f"""
    SELECT *, CASE WHEN purchase_time IS NOT NULL THEN 'converted'
                   WHEN (SELECT max(received_at) FROM event_feed) > cart_time + INTERVAL 48 HOURS
                   THEN 'abandoned' ELSE 'pending' END AS status
    FROM (SELECT c.user_id, c.product_id, c.event_time AS cart_time,
                 min(p.event_time) AS purchase_time
          FROM {_ON_TIME} c
          LEFT JOIN (FROM {_ON_TIME} WHERE event_type = 'purchase') p
              ON c.user_id = p.user_id AND c.product_id = p.product_id
              AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS
          WHERE c.event_type = 'cart' GROUP BY 1, 2, 3)"""

DAILY_SEGMENT_REVENUE = f"""
    SELECT {DAY} AS day, coalesce(rfm_segment, 'New') AS segment, count(*) AS purchases,
           {BUYERS} AS buyers, {REVENUE} AS revenue
    FROM event_feed LEFT JOIN ({STORED_USER_SUMMARY}) USING (user_id)
    WHERE event_type = 'purchase' GROUP BY 1, 2"""

TRENDING_PRODUCTS = top_k(
    f"""SELECT to_timestamp((floor(epoch(event_time) / 21600) - back) * 21600) AS window_start,
               product_id, {SCORE} AS score
        FROM {_ON_TIME}, range(4) AS r(back) GROUP BY 1, 2 HAVING score > 0""",
    "score DESC, product_id",
    10,
    group="window_start",
)

FEATURES_OF_FEED_USERS = f"""
    FROM ({features_as_of(RECENT_EVENTS_AND_FEED, _SCORING_TIME)})
    SEMI JOIN (FROM event_feed WHERE event_time BETWEEN {CUTOFF} AND {_SCORING_TIME})
    USING (user_id)"""

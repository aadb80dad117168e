"""DuckDB SQL reference implementations of the shopper queries."""

from cartlight.features.sql import RFM_SCORES, STORED_USER_SUMMARY, USER_RFM_SEGMENTS
from cartlight.functions.sql import (
    AS_OF,
    BUYERS,
    DAY,
    PURCHASE_DAYS,
    PURCHASES,
    RECENT_EVENTS,
    REVENUE,
    SCORE,
    sum_money,
    safe_divide,
    top_k,
    whole_days_between,
)

SEGMENT_PROFILE = f"""
    WITH users AS ({USER_RFM_SEGMENTS})
    SELECT segment, count(*) AS users, count(*) FILTER (frequency > 0) AS buyers,
           {sum_money("monetary")} AS revenue,
           {safe_divide("revenue", f"(SELECT {sum_money('monetary')} FROM users)")} AS revenue_share,
           median(monetary) AS median_spent, avg(recency) AS mean_recency
    FROM users GROUP BY 1"""

SEGMENT_MIGRATION = f"""
    SELECT *, users / sum(users) OVER (PARTITION BY old_segment) AS share
    FROM (SELECT coalesce(rfm_segment, 'New') AS old_segment,
                 coalesce(segment, 'Absent') AS new_segment, count(*) AS users
          FROM ({STORED_USER_SUMMARY}) FULL JOIN ({USER_RFM_SEGMENTS}) USING (user_id)
          GROUP BY 1, 2)"""

SEGMENT_TOP_CATEGORIES = top_k(
    f"""SELECT segment, category_code, {SCORE} AS score, count(DISTINCT user_id) AS users
        FROM {RECENT_EVENTS} JOIN ({USER_RFM_SEGMENTS}) USING (user_id)
        WHERE category_code <> 'unknown' GROUP BY 1, 2 HAVING score > 0""",
    "score DESC, category_code",
    5,
    group="segment",
)


def _next_event_time_sql(event_type: str, start_time: str) -> str:
    return f"""(SELECT min(event_time) FROM shop_events e
                WHERE e.user_id = p.user_id AND e.product_id = p.product_id
                AND event_type = '{event_type}' AND event_time >= {start_time})"""


ORDERED_FUNNEL = f"""
    WITH viewed AS (SELECT user_id, product_id, min(event_time) AS view_time, min({DAY}) AS day
                    FROM shop_events WHERE event_type = 'view' GROUP BY 1, 2),
    carted AS (SELECT *, {_next_event_time_sql("cart", "view_time")} AS cart_time FROM viewed p),
    bought AS (SELECT *, {_next_event_time_sql("purchase", "cart_time")} AS buy_time FROM carted p)
    SELECT day, count(*) AS viewed, count(cart_time) AS carted, count(buy_time) AS purchased,
           median((epoch_us(buy_time) - epoch_us(view_time)) / 1e6) AS median_seconds
    FROM bought GROUP BY 1"""

ABANDONED_CARTS = f"""
    SELECT user_id, product_id, count(*) AS open_carts, min(event_time) AS first_cart,
           max(event_time) AS last_cart,
           first(price ORDER BY event_time DESC, price DESC NULLS LAST) AS price
    FROM shop_events p
    WHERE event_type = 'cart' AND {_next_event_time_sql("purchase", "p.event_time")} IS NULL
    GROUP BY 1, 2"""

USER_VISITS = f"""
    WITH times AS (SELECT DISTINCT user_id, event_time FROM shop_events),
    starts AS (
        SELECT user_id, event_time AS visit_start FROM times
        QUALIFY coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER (
            PARTITION BY user_id ORDER BY event_time)) > 1800e6, true))
    SELECT e.user_id, visit_start, max(event_time) AS visit_end, count(*) AS events,
           count(DISTINCT product_id) AS products, {PURCHASES} AS purchases, {REVENUE} AS revenue
    FROM shop_events e ASOF JOIN starts s ON e.user_id = s.user_id AND event_time >= visit_start
    GROUP BY 1, 2"""

WEEKLY_RETENTION = f"""
    WITH weeks AS (
        SELECT *, CAST(date_trunc('week', {DAY}) AS DATE) AS monday,
               min(monday) OVER (PARTITION BY user_id) AS cohort_week
        FROM shop_events)
    SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS week_offset, cohort_users,
           count(DISTINCT user_id) AS active_users, {BUYERS} AS buyers,
           active_users / cohort_users AS retention
    FROM weeks JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users
                     FROM weeks GROUP BY 1) USING (cohort_week)
    GROUP BY 1, 2, 3"""

DAILY_SHOP_METRICS = f"""
    WITH e AS (SELECT *, {DAY} AS d FROM shop_events),
    firsts AS (SELECT min(d) AS d FROM e WHERE event_type = 'purchase' GROUP BY user_id),
    calendar AS (
        SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
    SELECT day,
           (SELECT count(DISTINCT user_id) FROM e WHERE d = day) AS users,
           (SELECT {BUYERS} FROM e WHERE d = day) AS buyers,
           (SELECT count(*) FROM firsts WHERE d = day) AS new_buyers,
           (SELECT {REVENUE} FROM e WHERE d = day) AS revenue,
           (SELECT count(DISTINCT user_id) FROM e WHERE d BETWEEN day - 6 AND day) AS users_7d,
           (SELECT count(DISTINCT user_id) FROM e WHERE d BETWEEN day - 29 AND day) AS users_30d
    FROM calendar"""

LINKED_ACCOUNTS = """
    WITH RECURSIVE attendance AS (SELECT DISTINCT user_id, user_session FROM shop_events),
    links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other
              FROM attendance a JOIN attendance b USING (user_session)),
    reach(user_id, member) AS (
        SELECT user_id, user_id FROM attendance
        UNION SELECT user_id, other FROM reach JOIN links ON member = one)
    SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

FREQUENT_CATEGORY_SETS = f"""
    WITH RECURSIVE interests AS (
        SELECT DISTINCT user_id, category_code AS code FROM {RECENT_EVENTS}
        WHERE category_code <> 'unknown'),
    holders(user_id, categories, everyone) AS (
        SELECT user_id, CAST([] AS VARCHAR[]), count(*) OVER () FROM interests GROUP BY user_id
        UNION ALL
        SELECT user_id, list_append(categories, code), everyone
        FROM holders JOIN interests USING (user_id)
        WHERE len(categories) = 0 OR code > categories[-1]
        QUALIFY count(*) OVER (PARTITION BY categories, code) >= greatest(20, everyone / 50))
    SELECT categories, CAST(len(categories) AS INTEGER) AS size, count(*) AS users,
           users / any_value(everyone) AS support
    FROM holders WHERE len(categories) > 0 GROUP BY 1"""

ALL_SIMILAR_USERS = f"""
    WITH sets AS (
        SELECT user_id, product_id, count(*) OVER (PARTITION BY user_id) AS n
        FROM {RECENT_EVENTS} GROUP BY 1, 2 QUALIFY n >= 5)
    SELECT a.user_id, b.user_id AS similar_user_id, count(*) AS shared_products,
           count(*) / (any_value(a.n + b.n) - count(*)) AS jaccard
    FROM sets a JOIN sets b USING (product_id)
    WHERE a.user_id <> b.user_id GROUP BY 1, 2 HAVING jaccard >= 0.4"""

ALL_RECOMMENDATION_SCORES = f"""
    WITH pairs AS (
        SELECT user_id, product_id, round(100 * ln(1 + {SCORE})) AS interest,
               max(max(category_id)) OVER (PARTITION BY product_id) AS category
        FROM {RECENT_EVENTS}
        WHERE event_time <= {AS_OF} AND event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2),
    products AS (
        SELECT product_id, category,
               sum(interest) / sum(sum(interest)) OVER (PARTITION BY category) AS in_category,
               sum(sum(interest)) OVER (PARTITION BY category) / sum(sum(interest)) OVER ()
                   AS shop_taste
        FROM pairs GROUP BY 1, 2),
    tastes AS (SELECT user_id, category, sum(interest) AS own FROM pairs GROUP BY 1, 2)
    SELECT u.user_id, p.product_id,
           (coalesce(own, 0) + 1000 * shop_taste) / (total + 1000) * in_category AS score
    FROM (SELECT user_id, sum(interest) AS total FROM pairs GROUP BY 1) u
    CROSS JOIN products p
    LEFT JOIN tastes t ON t.user_id = u.user_id AND t.category IS NOT DISTINCT FROM p.category
    ANTI JOIN pairs known ON known.user_id = u.user_id AND known.product_id = p.product_id"""

SEGMENT_HISTORY = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min({DAY}), max({DAY}), INTERVAL 1 DAY)) AS midnight
        FROM {RECENT_EVENTS}),
    states AS (
        SELECT *, {RFM_SCORES}, if(recency <= 30, 'active', 'lapsed') AS activity_status
        FROM (SELECT user_id, CAST(midnight AS DATE) AS valid_from,
                     {whole_days_between("max(event_time)", "midnight")} AS recency,
                     {PURCHASE_DAYS} AS frequency, {REVENUE} AS monetary
              FROM {RECENT_EVENTS} JOIN calendar ON {DAY} <= midnight GROUP BY user_id, midnight))
    SELECT user_id, valid_from,
           lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
           segment, activity_status, recency, frequency, monetary
    FROM (FROM states QUALIFY segment || activity_status IS DISTINCT FROM
              lag(segment || activity_status) OVER (PARTITION BY user_id ORDER BY valid_from))"""

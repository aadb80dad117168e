"""DuckDB reference SQL for the label and baseline queries."""

from cartlight.functions.sql import (
    AS_OF,
    CARTS,
    PURCHASE_DAYS,
    PURCHASES,
    RECENT_EVENTS,
    REFERENCE_DATE,
    REVENUE,
    SCORE,
    TYPE_COUNTS,
    VIEWS,
    safe_divide,
    top_k,
    whole_days_between,
)

_WEEK_INTERVAL = "INTERVAL 168 HOURS"


def _purchase_flag_sql(user_id_col: str, after: str, until: str) -> str:
    return f"""CAST(EXISTS (
        FROM shop_events p WHERE p.user_id = {user_id_col} AND p.event_type = 'purchase'
        AND p.event_time > {after} AND p.event_time <= {until}) AS INTEGER)"""


def features_as_of(events: str, as_of: str) -> str:
    """Return SQL that computes the model's features from the `events` relation up to `as_of`."""
    return f"""
        SELECT user_id, count(*) AS total_events, {TYPE_COUNTS}, {REVENUE} AS total_spent,
               count(DISTINCT product_id) AS unique_products_interacted,
               {safe_divide(CARTS, VIEWS)} AS cart_conversion_rate,
               {safe_divide(PURCHASES, CARTS)} AS purchase_conversion_rate,
               {whole_days_between("max(event_time)", as_of)} AS recency,
               {PURCHASE_DAYS} AS frequency, {REVENUE} AS monetary
        FROM {events} WHERE event_time <= {as_of} GROUP BY 1"""


PURCHASE_LABELS = f"""
    SELECT *,
           if(valid_window, {_purchase_flag_sql("w.user_id", "last_event_time", "future_window")}, 0)
               AS label
    FROM (SELECT user_id, t - to_hours(24 * CAST(rfm_metrics.recency AS BIGINT)) AS last_event_time,
                 last_event_time + {_WEEK_INTERVAL} AS future_window,
                 coalesce(future_window <= t, false) AS valid_window
          FROM stored_user_features,
               (SELECT max(event_time) AS t FROM shop_events WHERE event_type = 'purchase')) w"""

LABEL_DIAGNOSTICS = f"""
    FROM (SELECT min(event_time) AS first_purchase, max(event_time) AS last_purchase
          FROM shop_events WHERE event_type = 'purchase'),
         (SELECT min(last_event_time) AS first_window_start,
                 max(last_event_time) AS last_window_start,
                 count(*) AS total_users, count(*) FILTER (valid_window) AS valid_users,
                 count(*) FILTER (label = 1) AS positive_users,
                 total_users - positive_users AS negative_users
          FROM ({PURCHASE_LABELS}))"""

TRAINING_SET = f"""
    SELECT *, {_purchase_flag_sql("f.user_id", AS_OF, f"{AS_OF} + {_WEEK_INTERVAL}")} AS label
    FROM ({features_as_of(RECENT_EVENTS, AS_OF)}) f"""

_BASELINE_OUTCOMES = f"""
    SELECT label, {_purchase_flag_sql("t.user_id", f"{AS_OF} - {_WEEK_INTERVAL}", AS_OF)} AS prediction,
           view_count + 3 * cart_count + 5 * purchase_count AS score
    FROM ({TRAINING_SET}) t"""

BASELINE_CONFUSION_MATRIX = f"""
    SELECT label, prediction, count(score) AS users
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(label, prediction)
    LEFT JOIN ({_BASELINE_OUTCOMES}) USING (label, prediction)
    GROUP BY ALL"""

BASELINE_CLASSIFICATION_REPORT = f"""
    WITH outcomes AS ({_BASELINE_OUTCOMES}),
    classes AS (
        SELECT CAST(c AS VARCHAR) AS entry, {safe_divide("correct", "predicted")} AS p,
               {safe_divide("correct", "support")} AS r, {safe_divide("2 * p * r", "p + r")} AS f1, support
        FROM (SELECT c, count(*) FILTER (label = c AND prediction = c) AS correct,
                     count(*) FILTER (prediction = c) AS predicted,
                     count(*) FILTER (label = c) AS support
              FROM outcomes JOIN range(2) AS r(c) ON c IN (label, prediction) GROUP BY 1))
    SELECT entry, p AS "precision", r AS recall, f1, CAST(support AS BIGINT) AS support FROM (
        FROM classes
        UNION ALL SELECT 'accuracy', a, a, a, n
                  FROM (SELECT avg(CAST(label = prediction AS INTEGER)) a, count(*) n FROM outcomes)
        UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support) FROM classes
        UNION ALL SELECT 'weighted avg', wavg(p, support), wavg(r, support), wavg(f1, support),
                         sum(support) FROM classes)
    WHERE support > 0 OR entry IN ('0', '1')"""

BASELINE_THRESHOLD_CURVE = f"""
    WITH outcomes AS ({_BASELINE_OUTCOMES})
    SELECT threshold,
           count(*) FILTER (label = 1 AND score >= threshold) AS true_positives,
           count(*) FILTER (label = 0 AND score >= threshold) AS false_positives,
           true_positives / (true_positives + false_positives) AS "precision",
           {safe_divide("true_positives", "count(*) FILTER (label = 1)")} AS recall,
           {safe_divide("false_positives", "count(*) FILTER (label = 0)")} AS false_positive_rate
    FROM (SELECT DISTINCT score AS threshold FROM outcomes), outcomes GROUP BY 1"""

FEATURE_DRIFT = f"""
    WITH observed AS (
        UNPIVOT (SELECT true AS old, * FROM ({features_as_of(RECENT_EVENTS, AS_OF)})
                 UNION ALL SELECT false, * FROM ({features_as_of(RECENT_EVENTS, REFERENCE_DATE)}))
        ON COLUMNS(* EXCLUDE (old, user_id)) INTO NAME feature VALUE x)
    SELECT feature, avg(x) FILTER (old) AS training_mean, avg(x) FILTER (NOT old) AS current_mean,
           max(gap) AS distance
    FROM (SELECT *, abs(count_if(old) OVER so_far / nullif(count_if(old) OVER whole, 0)
                        - count_if(NOT old) OVER so_far / nullif(count_if(NOT old) OVER whole, 0))
                    AS gap
          FROM observed
          WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x))
    GROUP BY 1"""

_ENGAGEMENT = f"""
    SELECT user_id, {SCORE} / ({SCORE} + 1000) AS purchase_probability
    FROM {RECENT_EVENTS} GROUP BY 1"""

MOST_ENGAGED_USERS = f"""
    SELECT *, 'User ' || right(CAST(user_id AS VARCHAR), 6) AS display_id,
           CAST(round(CAST(purchase_probability AS DECIMAL(18, 15)), 3) AS VARCHAR)
               AS probability_text
    FROM ({top_k(_ENGAGEMENT, "purchase_probability DESC, user_id", 10)})"""

LABELLED_PAIRS = f"""
    WITH known AS (FROM {RECENT_EVENTS} WHERE event_time <= {AS_OF}),
    bought AS (SELECT DISTINCT user_id, product_id, 1 AS label FROM shop_events
               WHERE event_type = 'purchase'
                 AND event_time > {AS_OF} AND event_time <= {AS_OF} + {_WEEK_INTERVAL})
    SELECT * REPLACE (coalesce(label, 0) AS label)
    FROM (SELECT user_id, product_id, {SCORE} AS interaction_score FROM known GROUP BY 1, 2)
    JOIN (SELECT user_id, {whole_days_between("max(event_time)", AS_OF)} AS user_recency
          FROM known GROUP BY 1) USING (user_id)
    JOIN (SELECT product_id, {safe_divide(CARTS, VIEWS)} AS product_cart_rate
          FROM known GROUP BY 1) USING (product_id)
    LEFT JOIN bought USING (user_id, product_id)"""

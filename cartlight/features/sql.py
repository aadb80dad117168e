"""Reference implementations of the feature queries in DuckDB SQL."""

from cartlight.functions.sql import (
    CARTS,
    PURCHASE_DAYS,
    PURCHASES,
    RECENT_EVENTS,
    RECENT_EVENTS_AND_FEED,
    REFERENCE_DATE,
    REVENUE,
    SCORE,
    TYPE_COUNTS,
    UTC_TIME,
    VIEWS,
    histogram,
    safe_divide,
    top_k,
    whole_days_between,
)

RFM_SCORES = """
    CASE WHEN recency <= 7 THEN 5 WHEN recency <= 14 THEN 4 WHEN recency <= 30 THEN 3
         WHEN recency <= 90 THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 5 THEN 4 WHEN frequency >= 3 THEN 3
         WHEN frequency >= 1 THEN 2 ELSE 1 END AS f_score,
    CASE WHEN monetary >= 1000 THEN 5 WHEN monetary >= 500 THEN 4 WHEN monetary >= 250 THEN 3
         WHEN monetary >= 100 THEN 2 ELSE 1 END AS m_score,
    100 * r_score + 10 * f_score + m_score AS combined,
    CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
         WHEN least(r_score, f_score, m_score) >= 3 THEN 'Loyal Customers'
         WHEN r_score >= 4 THEN 'Recent Customers'
         WHEN r_score >= 3 THEN 'Promising'
         WHEN least(f_score, m_score) >= 3 THEN 'At Risk'
         WHEN least(f_score, m_score) >= 2 THEN 'Needs Attention'
         WHEN combined IN (111, 112) THEN 'Lost'
         ELSE 'Others' END AS segment"""


def _percent_sql(numerator: str, denominator: str) -> str:
    return f"round_even({safe_divide(numerator, denominator)} * 100 * 100, 0) / 100"


def _daypart_percent_sql(hour_predicate: str) -> str:
    return _percent_sql(
        f"count(*) FILTER (hour({UTC_TIME}) {hour_predicate})", "count(*)"
    )


def _product_features_sql(events: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT DISTINCT ON (product_id) product_id, category_id, category_code, brand
            FROM {events}
            ORDER BY event_time DESC, category_id NULLS LAST, category_code NULLS LAST,
                     brand NULLS LAST)
        JOIN (
            SELECT product_id, median(price) AS price, {TYPE_COUNTS},
                   count(DISTINCT user_id) AS unique_users,
                   {safe_divide(CARTS, VIEWS)} AS cart_rate, {safe_divide(PURCHASES, CARTS)} AS purchase_rate
            FROM {events} GROUP BY 1) USING (product_id)"""


def interaction_features(events: str) -> str:
    """Return SQL that computes user-product features from the `events` relation."""
    return f"""
        SELECT user_id, product_id, {TYPE_COUNTS}, {SCORE} AS interaction_score,
               max(event_time) AS last_interaction
        FROM {events} GROUP BY 1, 2"""


USER_METRICS = f"""
    SELECT user_id, count(*) AS total_events, {TYPE_COUNTS}, {REVENUE} AS total_spent,
           count(DISTINCT product_id) AS unique_products_interacted,
           count(DISTINCT product_id) FILTER (event_type = 'purchase') AS unique_products_purchased,
           {safe_divide(CARTS, VIEWS)} AS cart_conversion_rate,
           {safe_divide(PURCHASES, CARTS)} AS purchase_conversion_rate
    FROM {RECENT_EVENTS} GROUP BY 1"""

USER_RFM_SEGMENTS = f"""
    SELECT *, {RFM_SCORES}, if(recency <= 30, 'active', 'lapsed') AS activity_status
    FROM (SELECT user_id, {whole_days_between("max(event_time)", REFERENCE_DATE)} AS recency,
                 {PURCHASE_DAYS} AS frequency, {REVENUE} AS monetary
          FROM {RECENT_EVENTS} GROUP BY 1)"""

USER_RFM_BY_LAST_PURCHASE = f"""
    SELECT *, {RFM_SCORES},
           if(frequency = 0, 'inactive', if(recency <= 30, 'active', 'lapsed')) AS activity_status
    FROM (SELECT user_id, max(event_time) FILTER (event_type = 'purchase') AS last_purchase,
                 coalesce({whole_days_between("last_purchase", REFERENCE_DATE)}, 999) AS recency,
                 {PURCHASE_DAYS} AS frequency, {REVENUE} AS monetary
          FROM {RECENT_EVENTS} GROUP BY 1)"""

USER_CATEGORY_COUNTS = f"""
    SELECT user_id, category_id, {TYPE_COUNTS} FROM {RECENT_EVENTS} GROUP BY 1, 2"""

USER_CATEGORY_PREFERENCES = f"""
    SELECT *, {_percent_sql("score", "sum(score) OVER (PARTITION BY user_id)")} AS percent
    FROM (SELECT user_id, coalesce(CAST(category_id AS VARCHAR), 'unknown') AS category,
                 {SCORE} AS score
          FROM {RECENT_EVENTS} GROUP BY 1, 2)"""

USER_HOUR_COUNTS = f"""
    SELECT user_id, CAST(hour({UTC_TIME}) AS INTEGER) AS hour_of_day, count(*) AS event_count
    FROM {RECENT_EVENTS} GROUP BY 1, 2"""

USER_TIME_PATTERNS = f"""
    SELECT user_id,
           {_daypart_percent_sql("BETWEEN 5 AND 11")} AS morning,
           {_daypart_percent_sql("BETWEEN 12 AND 16")} AS afternoon,
           {_daypart_percent_sql("BETWEEN 17 AND 21")} AS evening,
           {_daypart_percent_sql("NOT BETWEEN 5 AND 21")} AS night
    FROM {RECENT_EVENTS} GROUP BY 1"""

PRODUCT_VARIANTS = f"""
    SELECT product_id, category_id, category_code, brand, price FROM {RECENT_EVENTS} GROUP BY ALL"""

PRODUCT_MEDIAN_PRICE = f"""
    SELECT product_id, median(price) AS median_price
    FROM {RECENT_EVENTS} WHERE price IS NOT NULL GROUP BY 1"""

USER_ID_COHORTS = f"""
    SELECT user_id, row_number() OVER (ORDER BY user_id) AS position,
           (row_number() OVER (ORDER BY user_id) - 1) // 10000 AS cohort, count(*) AS events
    FROM {RECENT_EVENTS} GROUP BY 1"""

USER_DOCUMENTS = f"""
    SELECT user_id,
           struct_pack(total_events, view_count, cart_count, purchase_count, total_spent,
                       unique_products_interacted, unique_products_purchased) AS basic_metrics,
           struct_pack(cart_conversion_rate, purchase_conversion_rate) AS conversion_metrics,
           struct_pack(recency, frequency, monetary,
                       rfm_score, activity_status) AS rfm_metrics,
           category_preferences,
           MAP(['morning', 'afternoon', 'evening', 'night'], [morning, afternoon, evening, night])
               AS time_patterns
    FROM ({USER_METRICS})
    JOIN (SELECT *, struct_pack(r_score, f_score, m_score, combined, segment) AS rfm_score
          FROM ({USER_RFM_SEGMENTS})) USING (user_id)
    JOIN (SELECT user_id, map_from_entries(list((category, percent) ORDER BY category))
                              AS category_preferences
          FROM ({USER_CATEGORY_PREFERENCES}) GROUP BY 1) USING (user_id)
    JOIN ({USER_TIME_PATTERNS}) USING (user_id)"""

PRODUCT_FEATURES = _product_features_sql(RECENT_EVENTS)
INTERACTION_FEATURES = interaction_features(RECENT_EVENTS)

UPSERTED_USER_FEATURES = f"""
    WITH fresh AS (
        SELECT * EXCLUDE (r_score, f_score, m_score)
        FROM ({USER_METRICS})
        JOIN ({USER_RFM_SEGMENTS}) USING (user_id)
        JOIN (SELECT user_id, CAST(count(*) AS INTEGER) AS preferred_categories
              FROM ({USER_CATEGORY_COUNTS}) GROUP BY 1) USING (user_id)
        JOIN ({USER_TIME_PATTERNS}) USING (user_id))
    SELECT user_id, if(last_updated IS NULL, 'inserted', 'replaced') AS change,
           fresh.* EXCLUDE (user_id), staff_note
    FROM fresh LEFT JOIN stored_user_features USING (user_id)
    UNION ALL
    SELECT user_id, 'kept', basic_metrics.*, conversion_metrics.*, rfm_metrics.recency,
           rfm_metrics.frequency, rfm_metrics.monetary, rfm_metrics.rfm_score.combined,
           rfm_metrics.rfm_score.segment, rfm_metrics.activity_status,
           CAST(cardinality(category_preferences) AS INTEGER), time_patterns['morning'],
           time_patterns['afternoon'], time_patterns['evening'], time_patterns['night'], staff_note
    FROM stored_user_features ANTI JOIN fresh USING (user_id)"""

UPSERTED_PRODUCT_FEATURES = f"""
    WITH fresh AS ({PRODUCT_FEATURES})
    SELECT product_id, if(last_updated IS NULL, 'inserted', 'replaced') AS change,
           fresh.* EXCLUDE (product_id), staff_note
    FROM fresh LEFT JOIN stored_product_features USING (product_id)
    UNION ALL BY NAME
    SELECT 'kept' AS change, * EXCLUDE (last_updated)
    FROM stored_product_features ANTI JOIN fresh USING (product_id)"""

UPSERTED_INTERACTION_FEATURES = f"""
    WITH fresh AS ({INTERACTION_FEATURES})
    SELECT user_id, product_id, if(last_updated IS NULL, 'inserted', 'replaced') AS change,
           fresh.* EXCLUDE (user_id, product_id)
    FROM fresh LEFT JOIN stored_interaction_features USING (user_id, product_id)
    UNION ALL BY NAME
    SELECT 'kept' AS change, * EXCLUDE (last_updated)
    FROM stored_interaction_features ANTI JOIN fresh USING (user_id, product_id)"""

REFRESHED_PRODUCT_FEATURES = f"""
    SELECT * FROM (SELECT product_id, count(received_at) > 0 AS refreshed
                   FROM {RECENT_EVENTS_AND_FEED} GROUP BY 1)
    JOIN ({_product_features_sql(RECENT_EVENTS_AND_FEED)}) USING (product_id)"""

BACKFILLED_RFM_SCORES = f"""
    SELECT user_id, {RFM_SCORES}, activity_status
    FROM (SELECT user_id, rfm_metrics.* FROM stored_user_features)
    WHERE rfm_score IS NULL AND recency + frequency + monetary IS NOT NULL"""

_SUMS_TO_100 = (
    "abs(nullif(list_sum(map_values({0})), 0) - 100) <= 0.00501 * cardinality({0})"
)
_RESCORED_USERS = f"""(
    SELECT *, {RFM_SCORES} FROM (SELECT rfm_metrics.* FROM stored_user_features)
    WHERE recency + frequency + monetary IS NOT NULL)"""
_STORE_RULES = {
    "user has an RFM score": "rfm_metrics.rfm_score IS NOT NULL FROM stored_user_features",
    "RFM score follows the thresholds": f"rfm_score.combined = combined FROM {_RESCORED_USERS}",
    "category preferences sum to 100": f"""{_SUMS_TO_100.format("category_preferences")}
        FROM stored_user_features""",
    "time patterns sum to 100": f"{_SUMS_TO_100.format('time_patterns')} FROM stored_user_features",
    "product rates follow the counts": f"""
        abs(cart_rate - {safe_divide("cart_count", "view_count")}) <= 1e-9
        AND abs(purchase_rate - {safe_divide("purchase_count", "cart_count")}) <= 1e-9
        FROM stored_product_features""",
    "pair score follows the counts": """
        interaction_score = view_count + 3 * cart_count + 5 * purchase_count
        FROM stored_interaction_features""",
    "user of the pair is stored": """user_id IN (SELECT user_id FROM stored_user_features)
        FROM stored_interaction_features""",
    "product of the pair is stored": """
        product_id IN (SELECT product_id FROM stored_product_features)
        FROM stored_interaction_features""",
}

FEATURE_STORE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(holds) AS checked, count(*) FILTER (NOT holds) AS failed
        FROM (SELECT {check_sql}) AS outcomes(holds)"""
    for rule, check_sql in _STORE_RULES.items()
)

STORED_USER_SUMMARY = """
    SELECT user_id, rfm_metrics.activity_status, basic_metrics.total_spent,
           coalesce(rfm_metrics.rfm_score.segment, 'Unknown') AS rfm_segment
    FROM stored_user_features"""

_NESTED_FIELDS = (
    "basic_metrics.total_events",
    "basic_metrics.view_count",
    "basic_metrics.cart_count",
    "basic_metrics.purchase_count",
    "basic_metrics.total_spent",
    "basic_metrics.unique_products_interacted",
    "basic_metrics.unique_products_purchased",
    "conversion_metrics.cart_conversion_rate",
    "conversion_metrics.purchase_conversion_rate",
    "rfm_metrics.recency",
    "rfm_metrics.frequency",
    "rfm_metrics.monetary",
    "rfm_metrics.rfm_score.r_score",
    "rfm_metrics.rfm_score.f_score",
    "rfm_metrics.rfm_score.m_score",
    "rfm_metrics.rfm_score.combined",
    "rfm_metrics.rfm_score.segment",
    "rfm_metrics.activity_status",
)

FLAT_USER_FEATURES = f"""
    SELECT user_id, {", ".join(f"{path} AS {path.replace('.', '_')}" for path in _NESTED_FIELDS)},
           category_preferences, time_patterns, last_updated, staff_note
    FROM stored_user_features"""

ACTIVITY_STATUS_SHARE = f"""
    SELECT activity_status, count(*) AS users,
           floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10 AS pct
    FROM ({STORED_USER_SUMMARY}) WHERE activity_status IS NOT NULL GROUP BY 1"""

_SPENDING = "SELECT basic_metrics.total_spent AS x FROM stored_user_features WHERE x IS NOT NULL"
_PRODUCTS_PER_USER = (
    f"SELECT count(DISTINCT product_id) AS x FROM {RECENT_EVENTS} GROUP BY user_id"
)
_USERS_PER_PRODUCT = (
    f"SELECT count(DISTINCT user_id) AS x FROM {RECENT_EVENTS} GROUP BY product_id"
)

SPEND_HISTOGRAM = histogram(_SPENDING, 20, "users")
PRODUCTS_PER_USER_HISTOGRAM = histogram(_PRODUCTS_PER_USER, 30, "users")
USERS_PER_PRODUCT_HISTOGRAM = histogram(_USERS_PER_PRODUCT, 30, "products")

DENSITY_CURVES = f"""
    WITH observed(series, v) AS (
        SELECT 'total_spent', x FROM ({_SPENDING})
        UNION ALL SELECT 'products_per_user', x FROM ({_PRODUCTS_PER_USER})
        UNION ALL SELECT 'users_per_product', x FROM ({_USERS_PER_PRODUCT})),
    grid AS (
        SELECT series, h, CAST(i AS INTEGER) AS point, a + i * (b - a) / 199 AS x
        FROM (SELECT series, min(v) AS a, max(v) AS b, stddev_samp(v) * pow(count(*), -0.2) AS h
              FROM observed GROUP BY 1), range(200) AS r(i)
        WHERE a < b)
    SELECT series, point, x, if(d < 1e-100, 0, d) AS density
    FROM (SELECT series, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
          FROM grid JOIN observed USING (series) GROUP BY ALL)"""

RFM_SEGMENT_COUNTS = f"""
    SELECT rfm_segment AS segment, count(*) AS users FROM ({STORED_USER_SUMMARY}) GROUP BY 1"""

TOP_VIEWED_PRODUCTS = top_k(
    f"SELECT product_id, {VIEWS} AS view_count FROM {RECENT_EVENTS} GROUP BY 1",
    "view_count DESC, product_id",
    10,
)

TOP_CART_RATE_PRODUCTS = top_k(
    f"""SELECT product_id, {VIEWS} AS view_count, {CARTS} AS cart_count,
               cart_count / view_count AS cart_rate
        FROM {RECENT_EVENTS} GROUP BY 1 HAVING view_count > 100""",
    "cart_rate DESC, product_id",
    10,
)

LARGEST_CATEGORIES = top_k(
    f"""SELECT category_code, count(*) AS products FROM ({PRODUCT_FEATURES})
        WHERE category_code IS NOT NULL GROUP BY 1""",
    "products DESC, category_code",
    8,
)

CATEGORY_PRICE_BOX = f"""
    SELECT category_code, products, q1, median, q3,
           min(price) FILTER (inside) AS whisker_low, max(price) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT category_code, products, price,
                 quantile_cont(price, 0.25) OVER code AS q1,
                 quantile_cont(price, 0.5) OVER code AS median,
                 quantile_cont(price, 0.75) OVER code AS q3,
                 price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
          FROM ({PRODUCT_FEATURES})
          JOIN ({LARGEST_CATEGORIES}) USING (category_code)
          WINDOW code AS (PARTITION BY category_code))
    GROUP BY ALL"""

INTERACTION_TOTALS = """
    SELECT unnest(['View', 'Cart', 'Purchase']) AS event_type,
           CAST(coalesce(unnest([v, c, p]), 0) AS BIGINT) AS events
    FROM (SELECT sum(view_count) AS v, sum(cart_count) AS c, sum(purchase_count) AS p
          FROM stored_interaction_features)"""

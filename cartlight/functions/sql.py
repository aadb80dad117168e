"""Shared fragments for the DuckDB reference SQL that defines each query's expected output.

Each package keeps its reference SQL in its `sql` module. It is written for clarity rather than
scale, and the tests compare the Spark results against it.
"""

CUTOFF = "TIMESTAMPTZ '2019-10-01 00:00:00+00'"
REFERENCE_DATE = "TIMESTAMPTZ '2019-11-30 00:00:00+00'"
AS_OF = "TIMESTAMPTZ '2019-11-23 00:00:00+00'"

EVENT_COLUMNS = """event_time, event_type, product_id, category_id, category_code, brand, price,
    user_id, user_session"""
RECENT_EVENTS = f"(SELECT * FROM shop_events WHERE event_time >= {CUTOFF})"
RECENT_EVENTS_AND_FEED = f"""(
    SELECT * FROM (FROM shop_events UNION ALL BY NAME FROM event_feed) WHERE event_time >= {CUTOFF}
)"""

UTC_TIME = "make_timestamp(epoch_us(event_time))"
DAY = f"CAST({UTC_TIME} AS DATE)"

VIEWS = "count(*) FILTER (event_type = 'view')"
CARTS = "count(*) FILTER (event_type = 'cart')"
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
TYPE_COUNTS = (
    f"{VIEWS} AS view_count, {CARTS} AS cart_count, {PURCHASES} AS purchase_count"
)
SCORE = f"({VIEWS} + 3 * {CARTS} + 5 * {PURCHASES})"
BUYERS = "count(DISTINCT user_id) FILTER (event_type = 'purchase')"
PURCHASE_DAYS = f"count(DISTINCT {DAY}) FILTER (event_type = 'purchase')"


def sum_money(amount: str) -> str:
    """Build SQL for a sum that is exact to the cent, or 0 when there are no non-null amounts."""
    return f"CAST(coalesce(sum(CAST({amount} AS DECIMAL(18, 2))), 0) AS DOUBLE)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 when the denominator is 0."""
    return f"coalesce(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0), 0)"


def whole_days_between(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour days between two timestamps, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400e6) AS INTEGER)"


def top_k(query: str, order_by: str, k: int, group: str = "NULL") -> str:
    """Build SQL that selects the top `k` rows per group, with a `rank` column."""
    return f"""
        SELECT *, CAST(row_number() OVER (PARTITION BY {group} ORDER BY {order_by}) AS INTEGER) AS rank
        FROM ({query}) QUALIFY rank <= {k}"""


def histogram(query: str, num_bins: int, count_column: str) -> str:
    """Build SQL for an equal-width histogram over a query with a single column `x`."""
    return f"""
        WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({query}) WHERE x IS NOT NULL),
        span AS (SELECT min(x) AS a, max(x) AS b FROM v),
        binned AS (
            SELECT CASE WHEN a = b THEN 0
                        ELSE least(floor((x - a) / (b - a) * {num_bins}), {num_bins - 1}) END AS n
            FROM v, span)
        SELECT CAST(i AS INTEGER) AS bin,
               a + i * (b - a) / {num_bins} AS lo,
               a + (i + 1) * (b - a) / {num_bins} AS hi,
               (SELECT count(*) FROM binned WHERE n = i) AS {count_column}
        FROM span, range({num_bins}) AS r(i) WHERE a < b OR (a = b AND i = 0)"""


REVENUE = sum_money("CASE WHEN event_type = 'purchase' THEN price END")

"""Builders for small test datasets. All users, products, brands and notes are synthetic."""

import csv
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlight.sources import schemas

TABLE_SCHEMAS = {
    "shop_events": schemas.EVENTS,
    "event_feed": schemas.FEED,
    "stored_user_features": schemas.USER_FEATURES,
    "stored_product_features": schemas.PRODUCT_FEATURES,
    "stored_interaction_features": schemas.INTERACTION_FEATURES,
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    time: str | datetime, event_type: str, user: int, product: int, **fields
) -> dict:
    """Build an event record. Omitted columns default to null."""
    time = parse_utc(time) if isinstance(time, str) else time
    return dict(
        event_time=time,
        event_type=event_type,
        user_id=user,
        product_id=product,
        **fields,
    )


def make_arrow_table(records: list[dict], schema: StructType) -> pa.Table:
    """Convert records to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: list[dict], schema: StructType = schemas.EVENTS
) -> DataFrame:
    """Convert records to a DataFrame with the given schema."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write each shop table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_sample_events() -> list[dict]:
    """Return an event log small enough to compute every expected feature by hand."""
    lamp = dict(category_id=100, category_code="home.lamp")
    kite = dict(
        category_id=200, category_code="toys.kite", brand="unknown", price=130.0
    )
    free = dict(category_id=300, price=0.0)
    rare = dict(category_id=400, category_code="unknown", brand="zeta", price=1000.0)
    return [
        make_event(
            "2019-09-30 23:59:59", "purchase", 1, 10, **lamp, brand="acme", price=999.0
        ),
        make_event(
            "2019-10-01 00:00:00", "view", 1, 10, **lamp, brand="acme", price=100.0
        ),
        make_event(
            "2019-11-22 05:00:00", "cart", 1, 10, **lamp, brand="acme", price=100.0
        ),
        make_event(
            "2019-11-22 11:59:59", "purchase", 1, 10, **lamp, brand="acme", price=120.0
        ),
        make_event("2019-11-22 12:00:00", "purchase", 1, 20, **kite),
        make_event("2019-11-30 17:00:00", "view", 2, 20, **kite),
        make_event("2019-11-29 21:59:59", "view", 2, 30, **free),
        make_event("2019-11-29 21:59:59", "view", 2, 30, **free),
        make_event("2019-10-30 00:00:00", "purchase", 3, 40, **rare),
        make_event(
            "2019-10-30 00:00:01", "cart", 4, 10, **lamp, brand="acme2", price=140.0
        ),
        make_event("2019-10-05 22:00:00", "other", 5, 30, **free),
        make_event("2019-11-27 04:59:59", "purchase", 6, 50, brand="zeta", price=50.0),
    ]


USERS = [
    -(2**63),
    -5,
    0,
    7,
    1_000_042,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
    *range(100, 140),
]
PRODUCTS = [-3, 0, 2**40, 2**53 + 1, 2**53 + 2, *range(1, 14)]
EVENT_TYPES = (
    ["view"] * 6 + ["cart", "purchase"] * 3 + ["View", "purchase ", "wishlist", ""]
)
CATEGORY_CODES = [
    None,
    "unknown",
    "Unknown",
    "",
    ".",
    "a",
    "a.b",
    "a.b.c",
    "a..c",
    "a.",
    " a",
    "я.🛒",
]
BRANDS = [
    None,
    "unknown",
    "",
    "acme",
    "acme ",
    "Acme",
    'o"hare, ltd',
    "～",
    "🛒",
    "x" * 3000,
]
PRICES = [
    None,
    -19.99,
    0.0,
    0.01,
    0.1,
    0.2,
    19.99,
    33.33,
    99.99,
    100.0,
    250.0,
    999.99,
    1000.0,
]
SESSIONS = [None, "", "s", "s ", "S"]
BOUNDARY_DATES = [
    "2019-09-30",
    "2019-10-01",
    "2019-10-30",
    "2019-11-03",
    "2019-11-16",
    "2019-11-23",
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (
        0,
        0,
        1e-6,
        -1e-6,
        1,
        1800,
        3600,
        3600.000001,
        5 * 3600,
        17 * 3600,
        86400,
    )
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows from small pools of edge cases, so ties, nulls and boundary values co-occur."""
    rng = random.Random(seed)

    def generate_events(count: int, days: list[str]) -> list[dict]:
        records = []
        for _ in range(count):
            user = 7 if rng.random() < 1 / 3 else rng.choice(USERS)
            records.append(
                make_event(
                    parse_utc(rng.choice(days))
                    + rng.choice(TIME_OFFSETS)
                    + rng.choice(TIME_OFFSETS),
                    rng.choice(EVENT_TYPES),
                    user,
                    1 if rng.random() < 1 / 3 else rng.choice(PRODUCTS),
                    category_id=rng.choice([None, -1, 2**53 + 1, 2**53 + 2]),
                    category_code=rng.choice(CATEGORY_CODES),
                    brand=rng.choice(BRANDS),
                    price=rng.choice(PRICES),
                    user_session=rng.choice(
                        SESSIONS if rng.random() < 0.05 else [f"of {user}"]
                    ),
                )
            )
        return records + rng.sample(records, count // 10)

    events = generate_events(700, [*BOUNDARY_DATES, "2019-11-30"])
    events += [
        make_event("2019-11-05", "view", 7, 1, category_code="a.b", price=5.0)
    ] * 1001
    events += [
        make_event("2019-10-02", "wishlist", 8, 99),
        make_event("1969-12-31 23:59:59.5", "view", 9, 1),
    ]
    feed = [
        {**row, "received_at": max(parse_utc("2019-12-01"), row["event_time"] + delay)}
        for row in generate_events(
            500, ["2019-09-30", "2019-11-30", "2019-12-02", "2019-12-07"]
        )
        for delay in [rng.choice(TIME_OFFSETS) + rng.choice(TIME_OFFSETS)]
    ]
    feed.append(
        {
            **make_event("2019-12-25", "view", 7, 1),
            "received_at": parse_utc("2019-12-01"),
        }
    )
    return {
        "shop_events": events,
        "event_feed": feed,
        "stored_user_features": [
            _generate_stored_user(rng, user) for user in [*USERS[::2], *range(20, 50)]
        ],
        "stored_product_features": [
            _generate_stored_product(rng, product) for product in (1, 2, 99, 500)
        ],
        "stored_interaction_features": [
            dict.fromkeys(["view_count", "cart_count", "purchase_count"], 1)
            | dict.fromkeys(
                ["last_interaction", "last_updated"], parse_utc("2019-09-01")
            )
            | dict(user_id=user, product_id=product, interaction_score=9)
            for user in (7, 8, 20)
            for product in (1, 500)
        ],
    }


def _generate_stored_user(rng: random.Random, user: int) -> dict:
    def maybe_null(value):
        return value if rng.random() < 0.8 else None

    score = dict(
        r_score=1, f_score=1, m_score=1, combined=111, segment=maybe_null("Lost")
    )
    return dict(
        user_id=user,
        basic_metrics=maybe_null(dict(total_events=3, total_spent=rng.choice(PRICES))),
        conversion_metrics=maybe_null(dict(cart_conversion_rate=maybe_null(2.5))),
        rfm_metrics=maybe_null(
            dict(
                recency=rng.choice([None, -1, 0, 6, 7, 8, 14, 15, 30, 31, 90, 999]),
                frequency=maybe_null(rng.randrange(12)),
                monetary=rng.choice(PRICES),
                rfm_score=rng.choice([None, score]),
                activity_status=rng.choice([None, "active", "Active", "lapsed"]),
            )
        ),
        category_preferences=rng.choice([None, [], [("1", 100.0), ("unknown", None)]]),
        time_patterns=rng.choice([None, [], [("night", 100.0)]]),
        last_updated=parse_utc("2019-09-01"),
        staff_note=rng.choice([None, 'said "call me"\nlater']),
    )


def _generate_stored_product(rng: random.Random, product: int) -> dict:
    counts = dict.fromkeys(
        ["view_count", "cart_count", "purchase_count", "unique_users"], 4
    )
    return counts | dict(
        product_id=product,
        brand="stale",
        price=1.0,
        cart_rate=1.0,
        purchase_rate=1.0,
        last_updated=parse_utc("2019-09-01"),
        staff_note=rng.choice([None, "check stock"]),
    )


CSV_HEADER = ",".join(schemas.EVENT_COLUMNS)


def write_csv(path: Path, events: list[dict], extra_lines: tuple[str, ...] = ()) -> str:
    """Write events in the shop's CSV export format, then append `extra_lines` verbatim."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, schemas.EVENT_COLUMNS, lineterminator="\n")
        writer.writeheader()
        for row in events:
            writer.writerow(
                {**row, "event_time": f"{row['event_time']:%Y-%m-%d %H:%M:%S} UTC"}
            )
        file.writelines(f"{line}\n" for line in extra_lines)
    return str(path)

"""Explicit schemas for every table. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENTS = _struct(
    event_time=TimestampType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
EVENT_COLUMNS = tuple(EVENTS.fieldNames())
REQUIRED_EVENT_COLUMNS = ("event_time", "event_type", "product_id", "user_id")

FEED = StructType([StructField("received_at", TimestampType()), *EVENTS.fields])

USER_FEATURES = _struct(
    user_id=LongType(),
    basic_metrics=_struct(
        total_events=LongType(),
        view_count=LongType(),
        cart_count=LongType(),
        purchase_count=LongType(),
        total_spent=DoubleType(),
        unique_products_interacted=LongType(),
        unique_products_purchased=LongType(),
    ),
    conversion_metrics=_struct(
        cart_conversion_rate=DoubleType(),
        purchase_conversion_rate=DoubleType(),
    ),
    rfm_metrics=_struct(
        recency=IntegerType(),
        frequency=LongType(),
        monetary=DoubleType(),
        rfm_score=_struct(
            r_score=IntegerType(),
            f_score=IntegerType(),
            m_score=IntegerType(),
            combined=IntegerType(),
            segment=StringType(),
        ),
        activity_status=StringType(),
    ),
    category_preferences=MapType(StringType(), DoubleType()),
    time_patterns=MapType(StringType(), DoubleType()),
    last_updated=TimestampType(),
    staff_note=StringType(),
)

PRODUCT_FEATURES = _struct(
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    view_count=LongType(),
    cart_count=LongType(),
    purchase_count=LongType(),
    unique_users=LongType(),
    cart_rate=DoubleType(),
    purchase_rate=DoubleType(),
    last_updated=TimestampType(),
    staff_note=StringType(),
)

INTERACTION_FEATURES = _struct(
    user_id=LongType(),
    product_id=LongType(),
    view_count=LongType(),
    cart_count=LongType(),
    purchase_count=LongType(),
    interaction_score=LongType(),
    last_interaction=TimestampType(),
    last_updated=TimestampType(),
)


class SchemaMismatch(ValueError):
    """Raised when columns or types do not match the target table's schema."""


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` unless both schemas have the same columns and types, in any order."""
    actual_cols, expected_cols = (
        {f"{field.name} {field.dataType.simpleString()}" for field in schema}
        for schema in (actual, expected)
    )
    if actual_cols != expected_cols:
        raise SchemaMismatch(
            f"missing {sorted(expected_cols - actual_cols)}, unexpected {sorted(actual_cols - expected_cols)}"
        )

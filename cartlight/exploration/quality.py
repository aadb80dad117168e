"""Daily data quality metrics for the event log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.functions.events import FUNNEL_TYPES, is_known, is_event_type
from cartlight.functions.numbers import total
from cartlight.functions.times import utc_date
from cartlight.operators.partitions import count_duplicates
from cartlight.sources.schemas import EVENT_COLUMNS


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count events, exact duplicates and each type of missing or invalid value per UTC day."""
    issue_conditions = {
        "other_types": ~is_event_type(*FUNNEL_TYPES),
        "null_category_id": F.col("category_id").isNull(),
        "unknown_category": ~is_known("category_code"),
        "unknown_brand": ~is_known("brand"),
        "null_price": F.col("price").isNull(),
        "nonpositive_price": F.col("price") <= 0,
        "null_session": F.col("user_session").isNull(),
    }
    row_count = F.col("count")
    return (
        count_duplicates(
            events.select(*EVENT_COLUMNS), ["event_time", "user_id", "product_id"]
        )
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.sum(row_count).alias("events"),
            F.sum(row_count - 1).alias("repeated_rows"),
            *(
                total(F.when(condition, row_count)).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )

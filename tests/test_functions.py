"""Tests for the column expressions that implement the business rules."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlight.functions import events, numbers, rfm, times
from cartlight.workspace import create_small_df
from tests.shops import parse_utc


def evaluate(spark, schema, values, expression):
    """Evaluate a column expression on each input and return the results in input order."""
    inputs = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        create_small_df(spark, inputs, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("score", "expected"),
    [
        (
            rfm.recency_score,
            {-1: 5, 7: 5, 8: 4, 14: 4, 15: 3, 30: 3, 31: 2, 90: 2, 91: 1, 999: 1},
        ),
        (rfm.frequency_score, {0: 1, 1: 2, 2: 2, 3: 3, 4: 3, 5: 4, 9: 4, 10: 5}),
        (
            rfm.monetary_score,
            {
                -5: 1,
                99.99: 1,
                100: 2,
                249.99: 2,
                250: 3,
                499.99: 3,
                500: 4,
                999.99: 4,
                1000: 5,
            },
        ),
    ],
)
def test_rfm_scores_change_exactly_at_thresholds(spark, score, expected):
    assert evaluate(spark, "x double", expected, score(F.col("x"))) == list(
        expected.values()
    )


def test_every_rfm_score_combination_maps_to_one_segment(spark):
    segment = rfm.segment(F.col("r"), F.col("f"), F.col("m"))
    segments = evaluate(
        spark, "r int, f int, m int", product(range(1, 6), repeat=3), segment
    )
    assert Counter(segments) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "Recent Customers": 32,
        "Promising": 16,
        "At Risk": 18,
        "Needs Attention": 14,
        "Lost": 2,
        "Others": 16,
    }


def test_recency_is_floored_and_determines_activity_status(spark):
    last_seen = [
        parse_utc("2019-11-30 00:00:01"),
        parse_utc("2019-10-30 00:00:01"),
        parse_utc("2019-10-30"),
        None,
    ]
    recency = rfm.recency_days("t", parse_utc("2019-11-30"))
    assert evaluate(spark, "t timestamp", last_seen, recency) == [-1, 30, 31, 999]
    statuses = evaluate(
        spark, "t timestamp", last_seen, rfm.activity_status(F.col("t"), recency)
    )
    assert statuses == ["active", "active", "lapsed", "inactive"]


def test_date_and_hour_use_utc_even_before_epoch(spark):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.999999"),
        parse_utc("2019-11-03 00:00:00"),
    ]
    dates = evaluate(spark, "t timestamp", timestamps, times.utc_date("t"))
    assert dates == [date(1969, 12, 31), date(2019, 11, 3)]
    assert evaluate(spark, "t timestamp", timestamps, times.utc_hour("t")) == [23, 0]


def test_add_days_uses_24_hour_days_across_dst_transition(spark):
    shifted = evaluate(
        spark, "t timestamp", [parse_utc("2019-11-01 12:00")], times.add_days("t", 7)
    )
    assert shifted == [parse_utc("2019-11-08 12:00")]


def test_naive_datetimes_are_treated_as_utc():
    assert times.as_utc(datetime(2019, 10, 1)) == parse_utc("2019-10-01")
    assert (
        times.as_utc(datetime(2019, 10, 1, tzinfo=timezone(timedelta(hours=2)))).day
        == 30
    )


def test_dayparts_cover_all_24_hours(spark):
    hours = [
        parse_utc("2019-10-01") + timedelta(hours=hour, minutes=59)
        for hour in range(24)
    ]
    expected = (
        ["night"] * 5
        + ["morning"] * 7
        + ["afternoon"] * 5
        + ["evening"] * 5
        + ["night"] * 2
    )
    assert evaluate(spark, "t timestamp", hours, events.daypart("t")) == expected


def test_percent_rounds_half_to_even_like_numpy(spark):
    ratios = [
        (part, total) for total in (7, 32, 160, 800, 4000) for part in range(total + 1)
    ]
    expected = [
        float(np.round(np.float64(part) / total * 100, 2)) for part, total in ratios
    ]
    percents = evaluate(
        spark, "a long, b long", [*ratios, (0, 0)], numbers.percent("a", "b")
    )
    assert percents == [*expected, 0.0]


def test_summing_in_cents_avoids_floating_point_error(spark):
    prices = spark.range(1000, numPartitions=1).select(F.lit(0.1).alias("price"))
    exact_sum = numbers.from_cents(F.sum(numbers.to_cents(F.col("price"))))
    exact_total, double_total = prices.agg(exact_sum, F.sum("price")).first()
    assert double_total < exact_total == 100


def test_to_cents_overflow_error_includes_amount(spark):
    with pytest.raises(Exception, match="too large to count in cents: 1.0E20"):
        evaluate(spark, "price double", [1e20], numbers.to_cents(F.col("price")))


def test_deterministic_uniform_is_uniform_and_independent_across_salts_and_seeds(spark):
    variants = [("split", 42), ("relabel", 42), ("split", 43)]
    samples = spark.range(20_000).select(
        *(numbers.deterministic_uniform("id", *args) for args in variants)
    )
    values = np.array(samples.collect())
    assert 0 <= values.min() and values.max() < 1
    quantiles = [0.1, 0.25, 0.9]
    assert np.allclose(np.quantile(values, quantiles, axis=0).T, quantiles, atol=0.015)
    assert np.allclose(np.corrcoef(values.T), np.eye(3), atol=0.03)

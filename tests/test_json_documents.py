"""Tests that exported JSON documents match the stored rows and round-trip losslessly."""

import json
import math
from datetime import datetime

from cartlight.features.queries import export_feature_documents
from cartlight.features.store import INTERACTIONS, PRODUCTS, USERS
from cartlight.sources.json_documents import export_documents, import_documents
from cartlight.workspace import create_small_df
from tests.compare import rows, run_sql
from tests.shops import parse_utc

NESTED_COLUMN_SUFFIXES = (
    "_metrics",
    "rfm_score",
    "category_preferences",
    "time_patterns",
)


def as_document(value):
    if isinstance(value, dict):
        keys = (
            name
            for name, item in value.items()
            if item is not None or not name.endswith(NESTED_COLUMN_SUFFIXES)
        )
        return {name: as_document(value[name]) for name in keys}
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return f"{value:%Y-%m-%dT%H:%M:%S.%fZ}" if isinstance(value, datetime) else value


def test_exports_one_document_per_stored_row(spark, any_shop):
    expected = {}
    for name in (USERS, PRODUCTS, INTERACTIONS):
        for row in run_sql(any_shop, f"FROM stored_{name}").to_pylist(
            maps_as_pydicts="strict"
        ):
            key = ":".join(
                str(row[column])
                for column in ("user_id", "product_id")
                if column in row
            )
            expected[name, key] = as_document(row), row["last_updated"]
    actual = rows(export_feature_documents(spark, any_shop))
    assert len(actual) == len(expected)
    assert {
        (name, key): (json.loads(line), time) for name, key, line, time in actual
    } == expected


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    schema = "id long, g struct<x: double, h: struct<n: int>>, m map<string, double>, s string"
    records = [
        (
            2**63 - 1,
            (math.inf, None),
            [],
            'a "b"\r\n{é\U0001f6d2}',
            parse_utc("2019-11-03 04:30"),
        ),
        (
            1,
            (None, (None,)),
            [("k", None), ("l", math.nan)],
            "",
            parse_utc("2019-09-23 03:00:40.007919"),
        ),
        (2, None, None, None, parse_utc("2019-01-01")),
    ]
    source_df = create_small_df(spark, records, f"{schema}, t timestamp")
    export_documents(spark, {"things": source_df}, str(tmp_path))
    imported_df = import_documents(spark, f"{tmp_path}/things", source_df.schema)
    assert repr(rows(imported_df)) == repr(rows(source_df))

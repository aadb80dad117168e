"""Export and import feature tables as JSON Lines for a document database, one document per row.

Null structs and maps are omitted; other nulls are written as null. Timestamps are UTC with
microsecond precision, and non-finite doubles are the strings NaN, Infinity and -Infinity.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType

from cartlight.session import run_concurrently

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_documents(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as JSON Lines files in the new directory `output_dir/<name>`."""

    def export_table(name: str) -> None:
        df = tables[name].select(F.struct("*").alias("row"))
        df.select(_json_object(F.col("row"), tables[name].schema)).write.text(
            f"{output_dir}/{name}"
        )

    run_concurrently(spark, export_table, tables)


def import_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of exported documents, failing on any that does not match the schema."""
    return (
        spark.read.text(path)
        .select(parse_document("value", schema).alias("row"))
        .select("row.*")
    )


def parse_document(document: Column | str, schema: StructType) -> Column:
    """Parse an exported document into a struct containing the fields in `schema`."""
    return F.from_json(document, schema, {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"})


def _json_object(struct_col: Column, schema: StructType) -> Column:
    members = F.concat_ws(
        ",", *(_json_member(struct_col[field.name], field) for field in schema)
    )
    return F.concat(F.lit("{"), members, F.lit("}"))


def _json_member(value: Column, field: StructField) -> Column:
    """Serialize a field as `"name":value`, or return null if it should be omitted."""
    if isinstance(field.dataType, StructType):
        member = F.concat(
            F.lit(f"{json.dumps(field.name)}:"), _json_object(value, field.dataType)
        )
    else:
        options = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
        single_field_json = F.to_json(F.struct(value.alias(field.name)), options)
        member = F.regexp_replace(single_field_json, r"\A\{|\}\z", "")
    is_nested = isinstance(field.dataType, (StructType, MapType))
    return F.when(value.isNotNull(), member) if is_nested else member

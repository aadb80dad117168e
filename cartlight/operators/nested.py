"""Flattening of nested struct columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Maps and arrays are unchanged."""

    def iter_leaf_columns(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaf_columns(
                column[field.name], f"{name}{separator}{field.name}", field.dataType
            )

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in iter_leaf_columns(
                df[f"`{field.name}`"], field.name, field.dataType
            )
        )
    )

"""Run NumPy code over text columns on the executors, in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.sources.filesystem import FileSystem
from cartlight.workspace import new_work_folder

# Intermediate arrays use tens of bytes per input byte, so a slice of this size fits in CPU cache.
SLICE_BYTES = 1 << 18

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package into the shared work directory and make it importable on the executors."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystem(spark)
    path = fs.qualified(f"{new_work_folder(spark, 'library')}.zip")
    fs.create_bytes(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of whole texts, giving one value per text.

    Each slice holds about `SLICE_BYTES`, or a single longer text, so task memory scales with the
    longest text rather than the partition size.
    """
    ship_library(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after shipping this package to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split texts into contiguous slices of up to `max_bytes`; a longer text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def slice_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into contiguous slices of up to `max_size`; a larger item gets its own slice."""
    cumulative_sizes = np.cumsum(sizes)
    slices = []
    start = 0
    while start < len(sizes):
        stop = np.searchsorted(
            cumulative_sizes,
            cumulative_sizes[start] - sizes[start] + max_size,
            side="right",
        )
        slices.append(slice(start, max(int(stop), start + 1)))
        start = slices[-1].stop
    return slices

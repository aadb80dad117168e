"""Helpers for the cluster's shared working directory, which holds checkpoints and query outputs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by `spark.checkpoint.dir`.

    If unset, a local session falls back to a temporary directory that is deleted on exit. On a
    cluster the executors could not access that directory, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cartlight-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, so that the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which every self-join in a loop squares until
    planning takes longer than execution.
    """
    return Scratch().table(df)


class Scratch:
    """Manages temporary tables, deleting them on `release` or when the `with` block exits.

    Only directories created by `table` are ever deleted.
    """

    def __init__(self):
        self._written: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.release()

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet under the shared directory and read it back."""
        spark = df.sparkSession
        path = new_work_folder(df.sparkSession, "step")
        df.write.parquet(path)
        self._written.append((spark, path))
        return spark.read.schema(df.schema).parquet(path)

    def release(self, keep_newest: int = 0) -> None:
        """Delete all but the latest `keep_newest` tables. Deleted tables must not be read again."""
        while len(self._written) > keep_newest:
            spark, path = self._written.pop(0)
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

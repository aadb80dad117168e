"""Read and write the event log in a relational database over JDBC."""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from cartlight.functions.events import PURCHASE
from cartlight.functions.times import format_utc
from cartlight.sources.schemas import EVENT_COLUMNS, SchemaMismatch
from cartlight.workspace import is_local, materialize

SETTINGS_PREFIX = "spark.cartlight.jdbc."
JDBC_FETCH_SIZE = "10000"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection options such as `user` and `password`.

    `connections` is the maximum number of tasks that may connect concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a database from the `spark.cartlight.jdbc.*` config, or None if `url` is unset."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = options.pop("connections", cls.connections)
        return cls(url, options, int(connections))

    @classmethod
    def required(cls, spark: SparkSession) -> "Database":
        """Like `from_settings`, but raise `ValueError` if no database is configured."""
        if (database := cls.from_settings(spark)) is None:
            raise ValueError(f"Set {SETTINGS_PREFIX}url to use a database table")
        return database

    @classmethod
    def embedded(cls, spark: SparkSession, directory: str) -> "Database":
        """Use Spark's bundled Derby for local testing. Only this process can access it."""
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach"
            )
        directory = directory.removeprefix("file:")
        # Derby would otherwise write its log to the working directory.
        spark._jvm.System.setProperty("derby.stream.error.file", f"{directory}.log")
        return cls(f"jdbc:derby:{directory};create=true")

    def connection(self, table: str) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        batch_options = {"batchsize": JDBC_FETCH_SIZE, "fetchsize": JDBC_FETCH_SIZE}
        return {**batch_options, **self.options, "url": self.url, "dbtable": table}

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute one SQL statement in its own transaction."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as conn:
            conn.createStatement().execute(statement)

    def columns(self, spark: SparkSession, table: str) -> dict[str, StructField]:
        """Return a table's schema fields, keyed by lowercase column name."""
        schema = spark.read.load(format="jdbc", **self.connection(table)).schema
        return {column.name.lower(): column for column in schema}


def append_events_jdbc(events: DataFrame, database: Database, table: str) -> None:
    """Append events, creating the table if it does not exist.

    A task that fails just after committing writes its rows again on retry. Tables created here
    therefore give every row a stable `load_id` and `row_id`, which the readers below use to drop
    retry duplicates while keeping repeated events. Their `event_time` is in epoch microseconds.

    An externally created table keeps its schema. Columns are matched by name, and a timestamp or
    string `event_time` is written in UTC. Rows are loaded into a staging table first, then
    inserted into the target in one transaction once the row count has been validated.
    """
    spark = events.sparkSession
    try:
        columns = database.columns(spark, table)
    except (Py4JJavaError, PySparkException):
        # The error for a missing table varies by database. Any other error recurs on write.
        columns = None
    if columns is None or "row_id" in columns:
        derived_columns = {
            "event_time": F.unix_micros("event_time"),
            "load_id": F.lit(secrets.randbits(63)).cast("long"),
            "row_id": F.monotonically_increasing_id(),
        }
        _write(materialize(events.withColumns(derived_columns)), database, table)
        return

    if missing_columns := [
        name for name in events.columns if name.lower() not in columns
    ]:
        raise SchemaMismatch(f"{table} has no columns {missing_columns}")
    time_type = columns["event_time"].dataType
    exprs = {n: f'"{n}"' for n in events.columns}
    if isinstance(time_type, NumericType):
        time_col = F.unix_micros("event_time")
        sql_type = "BIGINT"
    else:
        time_col = format_utc("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        sql_type = "VARCHAR(32)"
    if _is_sql_timestamp(time_type):
        exprs["event_time"] = 'CAST("event_time" AS TIMESTAMP)'
    target_columns = ", ".join(f'"{columns[name.lower()].name}"' for name in exprs)
    with _staging_table(
        events.withColumn("event_time", time_col), database, sql_type
    ) as staging:
        select_sql = f"SELECT {', '.join(exprs.values())} FROM {staging}"
        database.execute(spark, f"INSERT INTO {table} ({target_columns}) {select_sql}")


def scan_events_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Sequence[str] = EVENT_COLUMNS,
    condition: Column | None = None,
) -> DataFrame:
    """Read an event table in parallel range partitions, with column and predicate pushdown.

    Externally created tables are also supported: they may lack row IDs and store `event_time` as
    a UTC timestamp or string. Strings cannot be range-partitioned, and timestamps are fetched as
    strings to avoid local time zone conversion, so such tables are partitioned by `product_id`.
    """

    def read_query(query: str, **options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc", **database.connection(f"({query}) t"), **options
        )

    table_columns = database.columns(spark, table)
    exprs = {name: f'"{column.name}"' for name, column in table_columns.items()}
    time_type = table_columns["event_time"].dataType
    if _is_sql_timestamp(time_type):
        exprs["event_time"] = f"CAST({exprs['event_time']} AS VARCHAR(40))"
    partition_col = "event_time" if isinstance(time_type, NumericType) else "product_id"
    bounds = read_query(
        f"SELECT MIN({exprs[partition_col]}) AS lo, MAX({exprs[partition_col]}) AS hi FROM {table}"
    )
    lower, upper = (bound or 0 for bound in bounds.first())
    range_options = dict(
        lowerBound=lower, upperBound=upper, numPartitions=database.connections
    )
    aliased_exprs = ", ".join(f'{expr} AS "{name}"' for name, expr in exprs.items())
    projection = (
        "*"
        if all(expr == f'"{name}"' for name, expr in exprs.items())
        else aliased_exprs
    )
    events = read_query(
        f"SELECT {projection} FROM {table}",
        partitionColumn=partition_col,
        **range_options,
    )

    events = events.withColumn(
        "event_time", _to_utc_timestamp(F.col("event_time"), time_type)
    )
    if condition is not None:
        events = events.filter(condition)
    if "row_id" in events.columns:
        events = events.select(*columns, "load_id", "row_id").distinct()
    return events.select(*columns)


def scan_purchases_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Read the events whose type is exactly `purchase`.

    Databases may ignore case or trailing spaces, so the pushed-down predicate is only a prefilter.
    Spark then applies an exact binary comparison, which it cannot push down.
    """
    event_type = F.col("event_type")
    is_purchase = event_type.startswith(PURCHASE) & (
        event_type.cast("binary") == F.lit(PURCHASE.encode())
    )
    return scan_events_jdbc(spark, database, table, columns, is_purchase)


def _write(rows: DataFrame, database: Database, table: str, **options: str) -> None:
    jdbc_options = database.connection(table) | {"numPartitions": database.connections}
    rows.write.save(format="jdbc", **{"mode": "append", **jdbc_options, **options})


@contextmanager
def _staging_table(
    rows: DataFrame, database: Database, time_type: str
) -> Iterator[str]:
    """Load a new staging table, validate its row count and yield its name. Drop it on exit."""
    spark = rows.sparkSession
    staging = f"staged_{secrets.token_hex(8)}"
    column_types = f"event_time {time_type}"
    _write(
        rows.limit(0),
        database,
        staging,
        mode="error",
        createTableColumnTypes=column_types,
    )
    try:
        _write(rows, database, staging)
        count_options = database.connection(f"(SELECT COUNT(*) AS n FROM {staging}) t")
        if spark.read.load(format="jdbc", **count_options).first()[0] != rows.count():
            raise RuntimeError(
                "A retried task wrote rows twice. Nothing was appended; run again"
            )
        yield staging
    finally:
        database.execute(spark, f"DROP TABLE {staging}")


def _is_sql_timestamp(data_type: DataType) -> bool:
    return not isinstance(data_type, (NumericType, StringType))


def _to_utc_timestamp(time_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, NumericType):
        return F.timestamp_micros(time_col.cast("long"))
    has_timezone = time_col.rlike(r":\d\d(\.\d+)? ?(UTC|Z|[+-][\d:]+)$")
    return (
        F.when(has_timezone, time_col)
        .otherwise(F.concat(time_col, F.lit(" UTC")))
        .cast("timestamp")
    )

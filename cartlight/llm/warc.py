"""Read WARC archives and assemble their records into one nested row per capture."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlight.llm.warc_format import WARC_MAGIC, RECORD_SCHEMA, parse_records
from cartlight.llm.workers import map_batches
from cartlight.operators.graphs import connected_components
from cartlight.operators.joins import salted_join
from cartlight.workspace import materialize_as_table

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 2 << 10


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files at `path` into one `RECORD_SCHEMA` row per record.

    `payload_bytes` and `payload_digest` (a base32 SHA-1) are computed from the bytes actually read.
    If `payloads` is false, the payload is then dropped. Each file is read by a single task:
    compressed files are streamed, and uncompressed files are loaded fully into memory. A corrupt
    file raises an error.
    """
    file_path = F.col("_metadata.file_path").alias("file")
    compressed_df = spark.read.text(
        path, lineSep=WARC_MAGIC, pathGlobFilter="*.warc.gz"
    )
    uncompressed_df = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc"
    )
    chunks_df = compressed_df.select(
        file_path, F.col("value").cast("binary").alias("piece")
    ).union(uncompressed_df.select(file_path, "content"))
    return map_batches(
        chunks_df,
        partial(_parse_record_batches, payloads),
        from_arrow_schema(RECORD_SCHEMA).toDDL(),
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per `capture_id`, with `response`, `requests` and `metadata`.

    `response` is a response, revisit or resource record; the other two are arrays. A request or
    metadata record is matched to a response if either references the other in WARC-Concurrent-To
    or, failing that, if they are linked transitively through any number of such records. Records
    may be in any order and span files. A record that matches several captures is assigned to the
    lowest id. An unmatched record gets its own row with a null response.

    Records are deduplicated by record id across all files. Other record types, such as warcinfo,
    are dropped. Empty input returns no rows.
    """
    record_type = F.col("record.record_type")
    record = F.col("record")
    records = materialize_as_table(records.select(*RECORD_SCHEMA.names)).select(
        "record_id", "concurrent_to", F.struct(*RECORD_SCHEMA.names).alias("record")
    )
    responses = records.where(record_type.isin(*CAPTURE_TYPES))
    companions = records.where(record_type.isin(*COMPANION_TYPES))

    def collect_records(type_name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(record_type == type_name, record)))

    return (
        companions.groupBy("record_id")
        .agg(F.min(record).alias("record"))
        .join(_resolve_capture_ids(responses, companions), "record_id", "left")
        .unionByName(responses.drop("concurrent_to"), allowMissingColumns=True)
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.min(F.when(record_type.isin(*CAPTURE_TYPES), record)).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )


def resolve_revisits(
    captures: DataFrame, refers_to: str = "response.refers_to"
) -> DataFrame:
    """Add an `original` struct holding all columns of the capture that each revisit refers to.

    `original` is null for non-revisits and when the referenced capture is not in `captures`. The
    join is salted to handle skew, since one payload, such as an error page, may have many revisits.
    """
    captures = materialize_as_table(captures.drop("original"))
    keyed_df = captures.select(F.struct("*"), refers_to).toDF("row", "wanted")
    originals = captures.select("capture_id", F.struct("*")).toDF("wanted", "original")
    revisits = salted_join(
        keyed_df.where(F.col("wanted").isNotNull()), originals, ["wanted"], "left"
    )
    non_revisits = keyed_df.where(F.col("wanted").isNull())
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "row.*", "original"
    )


def metadata_field(name: str) -> Column:
    """Return the first value of field `name` in a capture's `metadata` records, or null."""
    fields = F.flatten(F.array_compact(F.col("metadata.fields")))
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _resolve_capture_ids(responses: DataFrame, companions: DataFrame) -> DataFrame:
    """Map each linked `record_id` to its `capture_id`.

    Links are joined only against distinct ids, using salted joins, so duplicate records cause no
    join fan-out.
    """

    def explode_links(records: DataFrame) -> DataFrame:
        return records.select("record_id", F.explode("concurrent_to").alias("other"))

    def select_distinct_ids(records: DataFrame) -> DataFrame:
        return records.select(F.col("record_id").alias("other")).distinct()

    capture_id = F.col("capture_id")
    captures = select_distinct_ids(responses).withColumn("capture_id", F.col("other"))
    linked_records = materialize_as_table(
        salted_join(explode_links(companions), captures, ["other"], "left")
        .select("record_id", "capture_id", F.when(capture_id.isNull(), F.col("other")))
        .union(explode_links(responses).select("other", "record_id", F.lit(None)))
        .toDF("record_id", "capture_id", "other")
        .groupBy("record_id")
        .agg(_min_capture_id(), F.collect_set("other").alias("concurrent_to"))
    )
    direct_matches = linked_records.where(capture_id.isNotNull()).drop("concurrent_to")
    if explode_links(linked_records).isEmpty():
        return direct_matches
    companion_links = salted_join(
        explode_links(linked_records),
        select_distinct_ids(companions),
        ["other"],
        "left_semi",
    )
    return direct_matches.unionByName(
        _resolve_chained_records(materialize_as_table(companion_links), direct_matches)
    )


def _resolve_chained_records(links: DataFrame, direct_matches: DataFrame) -> DataFrame:
    """Assign each connected component of unmatched records its lowest adjacent `capture_id`."""
    edge_cols = ["record_id", "other"]
    undirected_edges = links.select(edge_cols).union(links.select(edge_cols[::-1]))
    unmatched_edges = salted_join(
        undirected_edges, direct_matches.select("record_id"), ["record_id"], "left_anti"
    )
    unmatched_edges = materialize_as_table(
        salted_join(
            unmatched_edges,
            direct_matches.withColumnRenamed("record_id", "other"),
            ["other"],
            "left",
        )
    )
    components = connected_components(
        unmatched_edges.where(F.col("capture_id").isNull()).select(edge_cols)
    )
    members = materialize_as_table(
        unmatched_edges.groupBy("record_id")
        .agg(_min_capture_id())
        .join(components.toDF("record_id", "chain"), "record_id", "left")
        .withColumn("chain", F.coalesce("chain", "record_id"))
    )
    component_captures = members.groupBy("chain").agg(_min_capture_id())
    return salted_join(members.drop("capture_id"), component_captures, ["chain"]).drop(
        "chain"
    )


def _min_capture_id() -> Column:
    return F.min("capture_id").alias("capture_id")


def _parse_record_batches(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    rows, buffered_bytes = [], 0
    for file_path, file_chunks in groupby(chunks, itemgetter(0)):
        for row in parse_records(
            file_path, _restore_separators(chunk for _, chunk in file_chunks)
        ):
            if not payloads:
                row.pop("payload", None)
            rows.append(row)
            buffered_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _restore_separators(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield a file's chunks, restoring the `lineSep` delimiter that Spark's text source strips."""
    for i, chunk in enumerate(chunks):
        yield WARC_MAGIC.encode() + chunk if i else chunk

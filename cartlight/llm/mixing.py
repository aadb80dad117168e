"""Interleave sources to match target weights with Pfair scheduling, using only DataFrame functions.

Each source is shuffled and split into blocks, and the mixed stream takes one block per slot. For a
source with weight w, block j (zero-based) is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. No
deadline is ever missed, so after any t slots each source is less than one block away from w * t
(Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation", 1996).

Weights are integer shares of a period, after which the schedule repeats. When they are derived from
source sizes, the period spans the entire stream. The schedule is computed in parallel chunks, each
initialized with the exact state that a sequential scheduler would have at the chunk's first slot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlight.llm.corpus import evaluate_once
from cartlight.operators.joins import adaptive_lookup_join
from cartlight.operators.ranking import with_running_totals
from cartlight.workspace import materialize, materialize_as_table

# Size limits for the broadcast tables: the sources, and the schedule for explicit weights.
MAX_SOURCES = 4_096
MAX_PERIOD = 10_000

_SLOTS_PER_CHUNK = 1_024
_DEADLINES_PER_TASK = 10_000_000
_MIN_BUCKET_BITS = 10
_ROWS_PER_BUCKET = 50_000


@dataclass(frozen=True)
class MixtureConfig:
    """Mixing configuration: target weights, documents per block and the shuffle seed.

    If `weights` is set, the values are relative and the stream ends as soon as a weighted source is
    exhausted. Otherwise, sources up to the mean size are used in full, and a source r times the
    mean is downsampled to `r ** flattening` times the mean. Each source's weight is then its exact
    fraction of all selected blocks.
    """

    weights: Mapping[str | None, float] | None = None
    flattening: float = 0.5
    block_documents: int = 8
    seed: int = 42


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Add `target_weight`, `block`, `slot`, `position` and `in_mixture` columns to every row.

    The mixed stream consists of the rows where `in_mixture` is true, ordered by `position`. No row
    is used twice. Excluded rows keep the slot they would have had, or null if their source has no
    weight.

    A null `source` is treated as a separate source, and a source's last block may be partial. The
    shuffle depends only on the seed and `doc_id`; rows with duplicate or null IDs are adjacent and
    ordered by text hash. Existing columns with the same names are replaced, and empty input returns
    an empty result.
    """
    scheduled_df = _schedule_documents(docs, config)
    added_cols = scheduled_df.drop("row").columns
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return scheduled_df.select(*passthrough_cols, *added_cols)


def build_mixed_stream(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the rows selected by `mix_sources`, in stream order and with the input schema."""
    return (
        _schedule_documents(docs, config)
        .filter("in_mixture")
        .orderBy("position")
        .select("row.*")
    )


def with_stored_positions(stream_df: DataFrame) -> DataFrame:
    """Add each row's zero-based `position` to a stream that was read back from Parquet.

    A scan does not guarantee file order, so the position is derived from the part file number and
    the row index within the file. It is null for rows not read directly from Parquet. Duplicate
    rows get distinct positions, and an existing `position` column is replaced.
    """
    try:
        metadata = stream_df.metadataColumn("_metadata")
        rows_df = stream_df.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        )
    except AnalysisException:
        return stream_df.withColumn("position", F.lit(None).cast("long"))
    rows_df = rows_df.toDF("row", "file", "place")
    part_number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    file_counts_df = rows_df.groupBy("file").count().withColumn("number", part_number)
    end_offsets_df = with_running_totals(
        file_counts_df, ["number", "file"], {"end": F.col("count")}
    )
    start_offsets_df = end_offsets_df.select(
        "file", (F.col("end") - F.col("count")).alias("start")
    )
    row_with_position = F.col("row").withField(
        "position", F.col("start") + F.col("place")
    )
    return (
        adaptive_lookup_join(rows_df, start_offsets_df, ["file"])
        .select(row_with_position.alias("row"))
        .select("row.*")
    )


def build_pfair_schedule(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Assign each `slot` of one period to a source. The period is the sum of the positive `shares`.

    `number` is the assigned source's index in `shares`, and `turn` is the zero-based index of the
    slot among that source's slots. Deadline ties go to the lower source index.
    """
    period = F.lit(sum(shares)).cast("long")
    shares_array = F.col("shares")

    def deadline_if_released(share: Column, lag: Column) -> Column:
        return F.when(lag + share > 0, _ceil_div(period - lag, share))

    def earliest_deadline_index(deadlines: Column) -> Column:
        return (F.array_position(deadlines, F.array_min(deadlines)) - 1).cast("int")

    def schedule_next_slot(state: Column, _: Column) -> Column:
        def assign_slot(selected_index: Column) -> Column:
            def update_lag(lag: Column, index: Column) -> Column:
                return (
                    lag
                    + shares_array[index]
                    - F.when(index == selected_index, period).otherwise(0)
                )

            assignment = F.struct(
                selected_index.alias("number"),
                state["lags"][selected_index].alias("lag"),
            )
            assignments = F.concat(state["order"], F.array(assignment)).alias("order")
            return F.struct(
                F.transform(state["lags"], update_lag).alias("lags"), assignments
            )

        deadlines = F.zip_with(shares_array, state["lags"], deadline_if_released)
        return evaluate_once(
            evaluate_once(deadlines, earliest_deadline_index), assign_slot
        )

    initial_state = F.struct("lags", F.array()).cast(
        "struct<lags: array<long>, order: array<struct<number: int, lag: long>>>"
    )
    steps = F.sequence(
        F.lit(1), F.least(period - F.col("start"), F.lit(_SLOTS_PER_CHUNK))
    )
    assignments = F.aggregate(steps, initial_state, schedule_next_slot)["order"]
    slot = F.col("start") + F.col("step")
    source_index = F.col("served.number")
    turn = _floor_div(
        _widen_long(slot) * shares_array[source_index] - F.col("served.lag"), period
    )
    return (
        _split_period_into_chunks(spark, shares)
        .select("start", "shares", F.posexplode(assignments).alias("step", "served"))
        .select(source_index.alias("number"), turn.alias("turn"), slot.alias("slot"))
    )


def _split_period_into_chunks(spark: SparkSession, shares: Sequence[int]) -> DataFrame:
    """Return each chunk's `start` slot, with all `shares` and their `lags` at that slot.

    A lag is the number of blocks by which a source trails its target, multiplied by the period. At
    any slot, a source has at most one open block (released earlier and due later), which may
    already have been scheduled.

    The backlog, or number of released blocks still pending, depends only on the weights. An open
    block's `room` is the minimum backlog since its release, which is an upper bound on how many
    blocks at least that old can still be pending. Under earliest-deadline-first scheduling, the
    pending blocks are those with the latest deadlines that fit within this bound.
    """
    period = F.lit(sum(shares)).cast("long")
    start = F.col("start")
    shares_array = F.from_json(F.lit(str(list(shares))), "array<long>")
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, sum(shares) // _SLOTS_PER_CHUNK + 1),
        sum(shares) * len(shares) // _DEADLINES_PER_TASK,
    )

    def compute_backlog(lookback: Column) -> Column:
        remainders = F.zip_with(
            shares_array,
            "lags",
            lambda share, lag: F.pmod(lookback * share - lag, period),
        )
        return _floor_div(
            F.aggregate(remainders, F.lit(0).cast("long"), lambda acc, x: acc + x),
            period,
        )

    def classify_open_block(state: Column, block: Column) -> Column:
        free_positions = state["free"]
        scheduled_sources = state["served"]
        backlog_position = F.array_max(
            F.filter(free_positions, lambda position: position <= block["room"])
        )
        pending_state = state.withField(
            "free", F.array_remove(free_positions, backlog_position)
        )
        scheduled_state = state.withField(
            "served", F.array_append(scheduled_sources, block["number"])
        )
        return F.when(
            F.get(free_positions, 0) <= block["room"], pending_state
        ).otherwise(scheduled_state)

    def finalize_lags(state: Column) -> Column:
        def adjust_lag(lag: Column, index: Column) -> Column:
            return F.when(
                F.array_contains(state["served"], index), lag - period
            ).otherwise(lag)

        return F.transform(pending_lags, adjust_lag)

    pending_lags = F.transform(
        shares_array, lambda share: (_widen_long(start) * share % period).cast("long")
    )
    backlogs = F.transform(
        F.sequence(F.lit(0), F.lit(_SLOTS_PER_CHUNK - 1)), compute_backlog
    )
    share = shares_array[F.col("number")]
    lag = F.col("lag")
    age = _ceil_div(lag, share)
    min_recent_backlog = F.array_min(
        F.slice("backlogs", 1, F.least(age, F.lit(_SLOTS_PER_CHUNK)).cast("int"))
    )
    since_release_window = Window.partitionBy("number", "release").orderBy("start")
    open_block = F.when(
        F.col("release") < start, F.struct("deadline", "number", "room")
    )
    initial_state = F.struct(F.sequence(F.lit(1), F.lit(len(shares))), F.array()).cast(
        "struct<free: array<int>, served: array<int>>"
    )
    lags = F.aggregate("open", initial_state, classify_open_block, finalize_lags)
    return (
        spark.range(0, sum(shares), _SLOTS_PER_CHUNK, num_partitions)
        .toDF("start")
        .withColumn("lags", pending_lags)
        .withColumn("backlogs", backlogs)
        .select(start, "backlogs", F.posexplode("lags").alias("number", "lag"))
        .select(
            start,
            "number",
            (start - age).alias("release"),
            (start + _ceil_div(period - lag, share)).alias("deadline"),
            min_recent_backlog.alias("room"),
        )
        .withColumn("room", F.min("room").over(since_release_window))
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(F.sort_array(F.collect_list(open_block), asc=False).alias("open"))
        .select(start, shares_array.alias("shares"), lags.alias("lags"))
    )


def _schedule_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    rows_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        F.xxhash64(F.lit(config.seed), "doc_id").alias("draw"),
        (F.xxhash64("text") if "text" in docs.columns else F.lit(0)).alias("tie"),
    )
    source_sizes_df = materialize(rows_df.groupBy("source").count())
    num_sources, max_source_rows = source_sizes_df.agg(
        F.count("*"), F.max("count")
    ).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(
            f"Cannot mix {num_sources} sources; group them into at most {MAX_SOURCES}"
        )

    block_size = F.lit(config.block_documents)
    rank = F.col("rank")
    num_blocks = _ceil_div(F.col("count"), block_size).alias("blocks")
    block_counts_df = source_sizes_df.coalesce(1).select("source", num_blocks)
    if config.weights is None:
        shares_df = _shares_from_flattened_sizes(block_counts_df, config.flattening)
    else:
        shares_df = _shares_from_weights(block_counts_df, config.weights)
    shares_df = materialize(_add_source_index(shares_df))
    shares = [
        share for _, share in sorted(shares_df.select("number", "share").collect())
    ]
    schedule_df = materialize_as_table(build_pfair_schedule(docs.sparkSession, shares))
    if sum(shares) <= MAX_PERIOD:
        schedule_df = F.broadcast(schedule_df)
    share, period = F.col("share"), F.lit(sum(shares))

    def with_slots(blocks_df: DataFrame) -> DataFrame:
        turns_df = blocks_df.withColumn("turn", F.col("block") % share)
        slot = _floor_div(F.col("block"), share) * period + F.col("slot")
        return turns_df.join(schedule_df, ["number", "turn"], "left").withColumn(
            "slot", slot
        )

    if config.weights is None:
        end_slot = sum(shares)
    else:
        (end_slot,) = (
            with_slots(shares_df.withColumnRenamed("blocks", "block"))
            .agg(F.min("slot"))
            .first()
        )

    slot = F.col("slot")
    return (
        _rank_within_source(rows_df, max_source_rows or 0)
        .join(F.broadcast(shares_df), "source", "left")
        .withColumn("block", _floor_div(rank, block_size))
        .transform(with_slots)
        .select(
            "row",
            F.coalesce(F.try_divide(share, period), F.lit(0.0)).alias("target_weight"),
            "block",
            slot.alias("slot"),
            (slot * block_size + rank % block_size).alias("position"),
            F.coalesce(slot < F.lit(end_slot).cast("long"), F.lit(False)).alias(
                "in_mixture"
            ),
        )
    )


def _shares_from_weights(
    block_counts_df: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Reduce weights to the smallest integer shares. An empty source ends the stream immediately."""
    if min(weights.values(), default=-1) < 0 or not any(weights.values()):
        raise ValueError("Weights cannot be negative, and one must be positive")
    rational_weights = {
        name: Fraction(weight).limit_denominator()
        for name, weight in weights.items()
        if weight
    }
    weight_gcd = Fraction(
        math.gcd(*(weight.numerator for weight in rational_weights.values())),
        math.lcm(*(weight.denominator for weight in rational_weights.values())),
    )
    if (
        not all(rational_weights.values())
        or sum(rational_weights.values()) > MAX_PERIOD * weight_gcd
    ):
        raise ValueError(
            f"Round the weights to whole parts of a total of at most {MAX_PERIOD}"
        )
    share_structs = (
        F.struct(
            F.struct(F.lit(name).cast("string").alias("name")).alias("source"),
            F.lit(int(weight / weight_gcd)).cast("long").alias("share"),
        )
        for name, weight in rational_weights.items()
    )
    return (
        block_counts_df.sparkSession.range(1)
        .select(F.inline(F.array(*share_structs)))
        .join(block_counts_df, "source", "left")
        .fillna({"blocks": 0})
    )


def _shares_from_flattened_sizes(
    block_counts_df: DataFrame, flattening: float
) -> DataFrame:
    """Compute each source's `share` as the number of blocks it contributes after flattening."""
    (mean_blocks,) = block_counts_df.agg(
        F.coalesce(F.avg("blocks"), F.lit(1.0))
    ).first()
    quota = F.least(
        "blocks",
        F.floor(mean_blocks * F.pow(F.col("blocks") / mean_blocks, flattening) + 1e-9),
    )
    return block_counts_df.select("source", F.greatest(quota, F.lit(1)).alias("share"))


def _add_source_index(shares_df: DataFrame) -> DataFrame:
    """Add a zero-based index column, `number`, ordered by source name."""
    other_cols = [name for name in shares_df.columns if name != "source"]
    sorted_df = shares_df.agg(
        F.sort_array(F.collect_list(F.struct("source", *other_cols))).alias("all")
    )
    return sorted_df.select(F.posexplode("all").alias("number", "own")).select(
        "number", "own.*"
    )


def _rank_within_source(df: DataFrame, max_source_rows: int) -> DataFrame:
    """Assign a zero-based `rank` within each source, ordered by the shuffle hash `draw`.

    The hash's leading bits split a source of any size into evenly sized buckets. Each rank is the
    row's index within its bucket plus the total size of the preceding buckets.
    """
    bucket_bits = max(
        _MIN_BUCKET_BITS, (max_source_rows // _ROWS_PER_BUCKET).bit_length()
    )
    df = df.withColumn("bucket", F.shiftright("draw", 64 - bucket_bits))
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("bucket"))
    bucket_counts_df = df.groupBy("source", "bucket").count()
    offsets_df = bucket_counts_df.select(
        "source", "bucket", (running_count - F.col("count")).alias("start")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("source", "bucket").orderBy("draw", "tie")
    )
    return (
        df.withColumn("within", rank_in_bucket - 1)
        .join(offsets_df, ["source", "bucket"])
        .select("row", "source", (F.col("start") + F.col("within")).alias("rank"))
    )


def _widen_long(value: Column) -> Column:
    """Cast a long to decimal so that multiplying it by another long cannot overflow."""
    return value.cast("decimal(19, 0)")


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)

"""Near-duplicate detection using SimHash fingerprints and an inverted index of their bytes.

Fingerprints within Hamming distance `d` have equal bytes in at least `8 - d` of their eight
positions. An inverted index maps each (position, byte) to its fingerprints. Scanning the posting
lists counts the bytes each pair shares, and the exact distance is computed only for pairs that
reach that minimum.

There are only 2,048 posting lists, so a single index would enumerate a constant fraction of all
pairs. The index is therefore split into shards of bounded size, such that every matching pair
shares at least one shard. Each task emits a spanning forest rather than all of its matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlight.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from cartlight.llm.corpus import sanitize_text
from cartlight.llm.words import find_byte_runs, concat_utf8
from cartlight.llm.workers import map_batches, make_text_udf, slice_by_size
from cartlight.operators.graphs import connected_components
from cartlight.operators.joins import adaptive_lookup_join
from cartlight.operators.merge import union_batches
from cartlight.workspace import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 2048
SEED = 42

_FINGERPRINT_BYTES = 8
_MAX_COUNTS_PER_BATCH = 1 << 20
_MAX_SHINGLES_PER_BATCH = 1 << 13
_UINT64_MASK = (1 << 64) - 1
_NORMALIZE_BYTE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_NON_SPACE_TABLE = bytes(byte != ord(" ") for byte in range(256))

# A shard contains the fingerprints that equal `fixed_bits` outside the `free_bits` mask.
_SHARD_KEYS = ["free_bits", "fixed_bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, the 64-bit `fingerprint` of its full text, and `component_id`.

    Fingerprints match when their Hamming distance is at most `max_distance`, and `component_id` is
    the lowest `doc_id` in the connected component. Null, empty and blank texts have fingerprint 0,
    which is matched like any other. A bit set by exactly half the shingles is 0. Duplicate rows
    are preserved. Rows with a null id are matched as usual, and a group of only such rows has a
    null `component_id`. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = materialize_as_table(
        docs.select("doc_id", _simhash_column(docs, shingle_words))
    )
    representatives_df = _get_group_representatives(
        fingerprints_df, F.col("doc_id"), max_distance, shard_size
    )
    return adaptive_lookup_join(
        fingerprints_df, representatives_df, ["fingerprint"], "left"
    ).select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with columns unchanged.

    The row with the lowest `doc_id` is kept, with nulls ordered last. Ties on id are broken by a
    hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    null_id_sentinel = F.lit(np.iinfo(np.int64).max)
    row_key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), null_id_sentinel).alias("id"),
        F.xxhash64(sanitize_text()).alias("digest"),
    ).alias("identity")
    fingerprints_df = materialize_as_table(
        docs.select(row_key, _simhash_column(docs, shingle_words))
    )
    representatives_df = _get_group_representatives(
        fingerprints_df, F.col("identity"), max_distance, shard_size
    )
    duplicate_keys_df = materialize_as_table(
        adaptive_lookup_join(fingerprints_df, representatives_df, ["fingerprint"])
        .groupBy("identity", (F.col("identity") == F.col("first")).alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
    )
    keyed_df = docs.select(F.struct("*").alias("row"), row_key)
    deduped_df = adaptive_lookup_join(
        keyed_df, duplicate_keys_df.select("identity"), ["identity"], "left_anti"
    )
    tied_keys_df = duplicate_keys_df.filter("is_first").select("identity")
    if not tied_keys_df.isEmpty():
        tied_rows_df = adaptive_lookup_join(
            keyed_df, tied_keys_df, ["identity"], "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            tied_rows_df.groupBy("identity").agg(F.first("row").alias("row"))
        )
    return deduped_df.select("row.*")


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash, setting the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    text_bytes, offsets = concat_utf8(texts)
    text_bytes = text_bytes.translate(_NORMALIZE_BYTE_TABLE)
    starts, ends = find_byte_runs(text_bytes, _NON_SPACE_TABLE)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    # Keep exactly one space after each word so that every shingle is a contiguous slice.
    byte_values = np.frombuffer(text_bytes, np.uint8)
    keep_mask = byte_values != ord(" ")
    keep_mask[ends] = True
    data = byte_values[keep_mask].tobytes()
    word_offsets = sizes_to_offsets(ends - starts + 1)

    shingle_widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_widths + 1
    shingle_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    text_indices = sizes_to_parent_indices(shingle_counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(shingle_starts), _MAX_SHINGLES_PER_BATCH):
        batch_starts = shingle_starts[i : i + _MAX_SHINGLES_PER_BATCH]
        batch_text_indices = text_indices[i : i + _MAX_SHINGLES_PER_BATCH]
        spans = zip(
            word_offsets[batch_starts].tolist(),
            (
                word_offsets[batch_starts + shingle_widths[batch_text_indices]] - 1
            ).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(data[start:end], SEED) for start, end in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        run_starts = find_run_starts(batch_text_indices)
        bit_counts[batch_text_indices[run_starts]] += np.add.reduceat(
            bits, run_starts, dtype=np.uint16
        )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Build edges between distinct `fingerprint`s with the same connectivity as all matching pairs."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Beyond 7 differing bits, two fingerprints need not share any byte"
        )
    sharded_df = assign_shards(fingerprints_df, max_distance, shard_size)
    sorted_df = sharded_df.repartition(*_SHARD_KEYS).sortWithinPartitions(*_SHARD_KEYS)
    return map_batches(
        sorted_df,
        partial(_build_spanning_forests, max_distance),
        "fingerprint long, other long",
    )


def assign_shards(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign distinct fingerprints to overlapping shards so that every matching pair shares one.

    The free bits of an oversized shard are split into `max_distance + 2` blocks. A matching pair
    agrees on at least two blocks, so each choice of two blocks defines a set of smaller shards.
    Dense clusters of near-duplicates are split recursively until they fit `shard_size` or have too
    few free bits left. Each split replicates rows 6 times for a distance of 2 and 10 times for 3,
    so this is best suited to small distances.
    """

    def explode_to_shards(df: DataFrame, masks: Column) -> DataFrame:
        fixed_bits = (
            F.col("fingerprint")
            .bitwiseAND(F.bitwise_not("free_bits"))
            .alias("fixed_bits")
        )
        exploded_df = df.select(F.explode(masks).alias("free_bits"), "fingerprint")
        return exploded_df.select("free_bits", fixed_bits, "fingerprint")

    if fingerprints_df.count() <= shard_size:
        return explode_to_shards(fingerprints_df, _masks_to_long_array([_UINT64_MASK]))
    masks = _split_mask(_UINT64_MASK, max_distance)
    pending_df = explode_to_shards(fingerprints_df, _masks_to_long_array(masks))
    finished_dfs = []
    while min(mask.bit_count() for mask in masks) >= max_distance + 2:
        shard_sizes_df = pending_df.groupBy(*_SHARD_KEYS).count()
        oversized_df = materialize_as_table(
            shard_sizes_df.filter(F.col("count") > shard_size)
        )
        if oversized_df.isEmpty():
            break
        flagged_df = adaptive_lookup_join(pending_df, oversized_df, _SHARD_KEYS, "left")
        finished_dfs.append(flagged_df.filter(F.col("count").isNull()).drop("count"))
        child_masks = [_split_mask(mask, max_distance) for mask in masks]
        child_mask_map = F.map_from_arrays(
            _masks_to_long_array(masks),
            F.array(*map(_masks_to_long_array, child_masks)),
        )
        pending_df = explode_to_shards(
            flagged_df.filter(F.col("count").isNotNull()),
            child_mask_map[F.col("free_bits")],
        )
        masks = sorted(set(chain(*child_masks)))
    return union_batches([*finished_dfs, pending_df])


def iter_candidate_pairs(
    shard_ids: np.ndarray,
    free_bits: np.ndarray,
    simhashes: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs within a shard that share at least `8 - max_distance` bytes.

    A shard's fixed bytes are equal in all its rows, so they count as matches without a scan.
    """
    is_indexed = free_bits.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) != 0
    # If the fixed bytes alone can qualify a pair, index one of them so that the pair is found.
    is_indexed[np.arange(len(simhashes)), is_indexed.argmin(axis=1)] |= (
        is_indexed.sum(axis=1) <= max_distance
    )
    min_matches = is_indexed.sum(axis=1) - max_distance

    rows, positions = np.nonzero(is_indexed)
    byte_values = simhashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        rows, positions
    ]
    keys = (shard_ids[rows] * _FINGERPRINT_BYTES + positions) << 8 | byte_values
    order = np.argsort(keys, kind="stable")
    postings = rows[order]
    posting_indices = np.argsort(order)
    successor_counts = (
        np.searchsorted(keys[order], keys, side="right") - posting_indices - 1
    )

    entry_offsets = sizes_to_offsets(is_indexed.sum(axis=1))
    for batch in slice_by_size(
        np.bincount(rows, successor_counts), _MAX_COUNTS_PER_BATCH
    ):
        entries = slice(entry_offsets[batch.start], entry_offsets[batch.stop])
        left = np.repeat(rows[entries], successor_counts[entries])
        right = postings[
            concat_ranges(posting_indices[entries] + 1, successor_counts[entries])
        ]
        pair_keys, match_counts = np.unique_counts(left * len(simhashes) + right)
        yield np.divmod(
            pair_keys[match_counts >= min_matches[pair_keys // len(simhashes)]],
            len(simhashes),
        )


def _simhash_column(docs: DataFrame, shingle_words: int) -> Column:
    compute_simhash = partial(fingerprints, shingle_words=shingle_words)
    return make_text_udf(docs.sparkSession, compute_simhash, "long")(
        sanitize_text()
    ).alias("fingerprint")


def _get_group_representatives(
    fingerprints_df: DataFrame, row_key: Column, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the group's lowest `row_key`, as `first`."""
    distinct_df = materialize_as_table(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(row_key).alias("first"), F.count("*").alias("rows")
        )
    )
    edges_df = build_fingerprint_edges(
        distinct_df.select("fingerprint"), max_distance, shard_size
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    grouped_df = materialize_as_table(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives_df = grouped_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    members_df = grouped_df.select("fingerprint", "component")
    return adaptive_lookup_join(members_df, representatives_df, ["component"]).select(
        "fingerprint", "first"
    )


def _split_mask(mask: int, max_distance: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    boundaries = [
        math.ceil(len(bits) * i / (max_distance + 2)) for i in range(max_distance + 3)
    ]
    blocks = [sum(bits[start:end]) for start, end in zip(boundaries, boundaries[1:])]
    return [sum(free_blocks) for free_blocks in combinations(blocks, max_distance)]


def _masks_to_long_array(masks: list[int]) -> Column:
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _build_spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in sorted shards and emit an edge from each non-root node to its root."""
    for free_bits, fixed_bits, simhashes in _rebatch_by_shard(batches):
        shard_sizes = np.diff(
            find_run_starts(free_bits, fixed_bits), append=len(simhashes)
        )
        nodes, node_indices = np.unique_inverse(simhashes)
        roots = np.arange(len(nodes))
        for left, right in iter_candidate_pairs(
            sizes_to_parent_indices(shard_sizes), free_bits, simhashes, max_distance
        ):
            is_match = (
                np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
                <= max_distance
            )
            roots = _union_trees(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"fingerprint": nodes[non_roots], "other": nodes[roots[non_roots]]}
        )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the three columns of sorted batches, rebatched so that no shard spans two batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        complete_shards, carryover = np.hsplit(
            columns, find_run_starts(*columns[:2])[-1:]
        )
        yield complete_shards
    yield carryover


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each pair, compressing paths so every node points to its lowest-index root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots

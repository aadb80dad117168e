"""Distributed divide-and-conquer BPE encoding, and decoding.

A long text is recursively halved at arbitrary characters, regardless of token boundaries. The leaf
chunks are distributed across the cluster, encoded independently and merged bottom-up. Each merge
re-encodes a window around the chunk boundary, doubling it until its tokens match both halves.

One matching token per side is sufficient. A token sequence is a text's encoding if and only if
every adjacent pair equals the encoding of its own bytes in that context. This depends only on the
bytes within `Vocabulary.reach`, so two encodings can be spliced at any shared token that is at
least that far from their cut points.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlight.llm.arrays import to_list_array, sizes_to_offsets
from cartlight.llm.corpus import repeat_rows, sanitize_text
from cartlight.llm.vocabulary import Vocabulary
from cartlight.llm.workers import SLICE_BYTES, map_batches, slice_by_size, slice_texts

MAX_LEAF_CHARS = 16_384

_INITIAL_WINDOW_TOKENS = 32

# (row slice, output values) pairs for a batch, with one output value per row in the slice.
type _Converted = Iterator[tuple[slice, pa.Array]]


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keys: Sequence[str] = ("doc_id",),
    leaf_chars: int = MAX_LEAF_CHARS,
    verify: bool = False,
) -> DataFrame:
    """Encode each row's `text`, returning its `keys` and `token_ids`.

    The result is identical to encoding the full text in a single pass. Texts of up to `leaf_chars`
    characters are encoded in their input partition; only longer ones are shuffled. Null and empty
    texts produce no tokens. Keys may be null or non-unique, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces an empty result.

    With `verify`, each task also decodes its token IDs and fails if they do not match the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keyed_docs = docs.select(
        F.struct(*keys).alias("key"), sanitize_text().alias("text")
    )
    is_long = F.length("text") > leaf_chars

    # Deduplicate rows within each input partition, keeping a count to restore them afterwards.
    tree_id = F.struct(
        F.sha2("text", 256).alias("digest"), F.spark_partition_id().alias("origin")
    )
    long_docs = keyed_docs.filter(is_long).select("key", tree_id.alias("tree"), "text")
    leaves = (
        _map_last_column(
            long_docs, partial(_split_batch, leaf_chars), "leaves array<string>"
        )
        .select("key", "tree", F.posexplode("leaves").alias("place", "text"))
        .groupBy("key", "tree", "place", "text")
        .agg(F.count("*").alias("copies"))
        .select("key", "tree", "copies", "place", "text")
    )
    encode_fn = partial(_encode_batch, shared, verify)
    token_ids_ddl = "token_ids array<int>"
    ordered_leaves = F.sort_array(F.collect_list(F.struct("place", "token_ids")))[
        "token_ids"
    ]
    trees = (
        _map_last_column(leaves, encode_fn, token_ids_ddl)
        .groupBy("key", "tree", "copies")
        .agg(ordered_leaves.alias("leaves"))
    )
    merged = _map_last_column(
        trees.drop("tree"), partial(_merge_batch, shared, verify), token_ids_ddl
    )
    return (
        _map_last_column(keyed_docs.filter(~is_long), encode_fn, token_ids_ddl)
        .unionByName(repeat_rows(merged, "copies"))
        .select("key.*", "token_ids")
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a `text` column, including special tokens, without a shuffle.

    Null and empty arrays decode to an empty string. Null and unknown IDs are skipped, and invalid
    UTF-8 becomes U+FFFD. Duplicate rows are preserved, and an existing `text` column is replaced.
    """
    shared = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)
    original_names = encoded_docs.drop("text").columns
    safe_names = (
        name if name == "token_ids" else f"column_{i}"
        for i, name in enumerate(original_names)
    )
    renamed_df = encoded_docs.drop("text").toDF(*safe_names)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(lengths + 1, SLICE_BYTES):
                sub_batch = batch[row_slice]
                yield sub_batch.append_column(
                    "text", shared.value.decode(sub_batch["token_ids"])
                )

    return map_batches(
        renamed_df, decode_batches, f"{renamed_df.schema.toDDL()}, text string"
    ).toDF(*original_names, "text")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Halve `text` into the leaves of a perfect binary tree, each at most `leaf_chars` long."""
    leaves = [text]
    while len(leaves[-1]) > leaf_chars:
        midpoints = [len(leaf) // 2 for leaf in leaves]
        leaves = [
            half
            for leaf, mid in zip(leaves, midpoints)
            for half in (leaf[:mid], leaf[mid:])
        ]
    return leaves


def merge_encoded_chunks(
    vocabulary: Vocabulary, chunks: Sequence[np.ndarray]
) -> np.ndarray:
    """Recursively merge the token IDs of consecutive chunks into the encoding of the full text."""
    if len(chunks) == 1:
        return chunks[0]
    mid = len(chunks) // 2
    left = merge_encoded_chunks(vocabulary, chunks[:mid])
    right = merge_encoded_chunks(vocabulary, chunks[mid:])
    return _reencode_boundary(vocabulary, np.concatenate([left, right]), len(left))


def _reencode_boundary(
    vocabulary: Vocabulary, ids: np.ndarray, boundary: int
) -> np.ndarray:
    """Re-encode the tokens around the `boundary` between two independently encoded chunks."""
    reach = vocabulary.reach
    lookbehind = _INITIAL_WINDOW_TOKENS
    lookahead = _INITIAL_WINDOW_TOKENS
    while True:
        start = max(boundary - lookbehind, 0)
        end = min(boundary + lookahead, len(ids))
        while start > 0 and not vocabulary.starts_character(ids[start]):
            start -= 1
        while end < len(ids) and not vocabulary.starts_character(ids[end]):
            end += 1
        old_ids = ids[start:end]
        new_ids = vocabulary.encode(vocabulary.to_bytes(old_ids).decode())

        old_offsets, new_offsets = sizes_to_offsets(
            vocabulary.sizes[old_ids]
        ), sizes_to_offsets(vocabulary.sizes[new_ids])
        old_to_new = (
            np.searchsorted(new_offsets[:-1], old_offsets[:-1], side="right") - 1
        )
        is_match = (new_offsets[old_to_new] == old_offsets[:-1]) & (
            new_ids[old_to_new] == old_ids
        )
        boundary_offset = old_offsets[boundary - start]
        left_matches, right_matches = (
            np.flatnonzero(
                is_match
                & (old_offsets[:-1] >= low + reach)
                & (old_offsets[1:] <= high - reach)
            )
            for low, high in ((0, boundary_offset), (boundary_offset, old_offsets[-1]))
        )
        if start > 0 and not len(left_matches):
            lookbehind *= 2
        elif end < len(ids) and not len(right_matches):
            lookahead *= 2
        else:
            old_start, new_start = (
                (left_matches[0], old_to_new[left_matches[0]])
                if len(left_matches)
                else (0, 0)
            )
            old_end, new_end = (
                (right_matches[0], old_to_new[right_matches[0]])
                if len(right_matches)
                else (len(old_ids), len(new_ids))
            )
            prefix = ids[: start + old_start]
            suffix = ids[start + old_end :]
            return np.concatenate([prefix, new_ids[new_start:new_end], suffix])


def _map_last_column(
    df: DataFrame, convert_fn: Callable[[pa.Array], _Converted], column_ddl: str
) -> DataFrame:
    """Replace the last column with the output of `convert_fn`, streamed in small batches.

    `column_ddl` declares the name and type of the new column.
    """
    passthrough_schema = df.schema[:-1]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, values in convert_fn(batch.columns[-1]):
                yield batch[row_slice].set_column(
                    len(passthrough_schema), column_ddl.split()[0], values
                )

    return map_batches(
        df, convert_batches, f"{passthrough_schema.toDDL()}, {column_ddl}"
    )


def _split_batch(leaf_chars: int, texts: pa.Array) -> _Converted:
    for row_slice in slice_texts(texts):
        yield row_slice, pa.array(
            [
                split_into_leaves(text, leaf_chars)
                for text in texts[row_slice].to_pylist()
            ]
        )


def _encode_batch(
    shared: Broadcast[Vocabulary], verify: bool, texts: pa.Array
) -> _Converted:
    for row_slice in slice_texts(texts):
        ids = to_list_array(
            [shared.value.encode(text) for text in texts[row_slice].to_pylist()]
        )
        if verify:
            _validate_round_trip(shared.value, ids, texts[row_slice])
        yield row_slice, ids


def _merge_batch(
    shared: Broadcast[Vocabulary], verify: bool, trees: pa.Array
) -> _Converted:
    for row_index, tree in enumerate(trees):
        leaves = [leaf.values.to_numpy() for leaf in tree]
        ids = to_list_array([merge_encoded_chunks(shared.value, leaves)])
        if verify:
            expected_text = shared.value.decode(to_list_array([np.concatenate(leaves)]))
            _validate_round_trip(shared.value, ids, expected_text)
        yield slice(row_index, row_index + 1), ids


def _validate_round_trip(
    vocabulary: Vocabulary, ids: pa.Array, texts: pa.Array
) -> None:
    if not pc.all(pc.equal(vocabulary.decode(ids), texts)).as_py():
        raise ValueError("Token ids do not decode to the text that they were made from")

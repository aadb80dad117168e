"""Tests that tree-merged BPE encoding matches single-pass encoding and round-trips losslessly."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlight.llm import queries
from cartlight.llm.bpe import (
    merge_encoded_chunks,
    decode_documents,
    encode_documents,
    split_into_leaves,
)
from cartlight.llm.corpus import read_documents
from cartlight.llm.vocabulary import Vocabulary
from cartlight.workspace import create_small_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_ROWS, with_conflicting_columns

# Fragments with context-dependent encodings, repeated enough times to exceed a merge window.
FRAGMENTS = (
    *"a0 \n\t'!=é中\U0001f600 ",
    "'ll",
    "'s",
    " the",
    "ing",
    "ab",
    "<|endoftext|>",
    "<|end",
)
repeated_fragments = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 150])
)
edge_case_texts = st.lists(repeated_fragments, min_size=20, max_size=120).map(
    lambda runs: "".join(fragment * repeats for fragment, repeats in runs)
)


def encode_by_tree_merge(vocabulary, text, leaf_chars):
    return merge_encoded_chunks(
        vocabulary,
        [vocabulary.encode(leaf) for leaf in split_into_leaves(text, leaf_chars)],
    )


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(edge_case_texts, st.sampled_from([3, 29, 200]))
def test_tree_merge_matches_single_pass_for_any_split(
    vocabulary, tokenizer, text, leaf_chars
):
    assert (
        encode_by_tree_merge(vocabulary, text, leaf_chars).tolist()
        == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize(
    "text",
    [
        "b" + "a" * 50_001,
        "\n" * 1_100_003 + "x",
        "7" * 30_001,
        "'s" * 9_001,
        "\U0001f600" * 5_001,
    ],
    ids=["letters", "line breaks", "digits", "contractions", "emoji"],
)
def test_merge_window_expands_when_text_has_no_safe_split_point(
    vocabulary, tokenizer, text
):
    assert (
        encode_by_tree_merge(vocabulary, text, len(text) // 7).tolist()
        == tokenizer.encode(text).ids
    )


@pytest.mark.usefixtures("keyed_plans")
def test_digests_match_reference_tokenizer(spark, sample_shop, tokenizer):
    def expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    docs = rows(read_documents(spark, sample_shop).select("doc_id", "text"))
    actual = rows(queries.token_round_trip(spark, sample_shop))
    assert_same_rows(actual, [expected_row(*doc) for doc in docs])


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_rows_round_trip(odd_docs, vocabulary, tokenizer):
    encoded_df = encode_documents(
        odd_docs, vocabulary, keys=("doc_id", "copies"), leaf_chars=300
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = [
        (doc_id, "theirs", tokenizer.encode(text).ids, text) for doc_id, text in texts
    ]
    assert_same_rows(rows(decode_documents(encoded_df, vocabulary)), expected)


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, tokenizer):
    truncated_emoji_ids = tokenizer.encode("a\U0001f600").ids[:-1]
    id_lists = [
        None,
        [],
        [64, 99_999, 65],
        truncated_emoji_ids,
        [64, None, -1],
        [50_256],
    ]
    encoded_df = create_small_df(spark, enumerate(id_lists), "n int, ids array<int>")
    encoded_df = (
        with_conflicting_columns(encoded_df)
        .drop("token_ids")
        .withColumnRenamed("ids", "token_ids")
    )
    texts = [
        text
        for _, text in rows(
            decode_documents(encoded_df, vocabulary).select("n", "text")
        )
    ]
    assert texts == [
        "",
        "",
        "ab",
        tokenizer.decode(truncated_emoji_ids),
        "a",
        "<|endoftext|>",
    ]


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    decoded_df = decode_documents(
        encode_documents(invalid_utf8_df, vocabulary), vocabulary
    )
    assert decoded_df.first().text == "a\ufffdb"


def test_verification_detects_lossy_vocabulary(spark, vocabulary):
    lossy_vocabulary = Vocabulary([*vocabulary.tokens[:-1], b"?"], vocabulary.special)
    docs_df = create_small_df(
        spark, [(1, "a<|endoftext|>")], "doc_id long, text string"
    )
    with pytest.raises(Exception, match="do not decode"):
        encode_documents(docs_df, lossy_vocabulary, verify=True).collect()


def test_empty_input_returns_no_tokens(no_docs, vocabulary):
    assert (
        rows(decode_documents(encode_documents(no_docs, vocabulary), vocabulary)) == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )

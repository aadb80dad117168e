"""Tests that vectorised word tokenization matches a reference regular expression."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlight.llm.words import TokenizedTexts
from cartlight.llm.workers import slice_by_size

edge_case_texts = st.lists(
    st.text("abB9 _.\n\x00éÉ“—中\U0001f600́", max_size=60), min_size=1
)


@settings(deadline=None, derandomize=True, database=None)
@given(edge_case_texts)
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    tokenized = TokenizedTexts(pa.array(texts))
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    texts = ["a" * 5000 + "b", "a" * 5000 + "c", "aaaaaaaabbbbbbbb", "bbbbbbbbaaaaaaaa"]
    assert len(set(TokenizedTexts(pa.array(texts)).hashes)) == 4


def test_word_pairs_do_not_span_texts_and_inflections_share_a_stem():
    tokenized = TokenizedTexts(pa.array(["walker walking on", "", "walks on"]))
    assert tokenized.pairs(1)[0].tolist() == [0, 1, 3] and tokenized.pairs(2)[
        0
    ].tolist() == [0]
    positions, stems = tokenized.stems(4)
    assert positions.tolist() == [0, 1, 3] and len(set(stems)) == 1


def test_slices_respect_size_limit_unless_a_single_item_exceeds_it():
    batches = slice_by_size(np.array([3, 3, 50, 0, 4, 6, 1]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]

"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.workspace import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "Score",
    "predicted",
    "row",
    "key",
    "digest",
    "fingerprint",
    "identity",
    "slot",
    "bucket",
    "rank",
    "count",
    "copies",
    "place",
    "term",
    "secrets",
    "token_ids",
    "label",
    "payload",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = ("ta", "re", "on", "mi", "ü", "sch", "lo", "é", "an", "ku")
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    full_rows = (
        (
            doc_id,
            text,
            None if text is None else "xx",
            *(source or ["web"]),
            len(text or ""),
        )
        for doc_id, text, *source in rows
    )
    return create_small_df(spark, full_rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c ", "web"),
    (4, "One", "web"),
    (5, "TWO  Wörds ÄÖ", "books"),
    (6, "\U0001f600\U0001f600 中文 \x00 <|endoftext|> it's   İ", "books"),
    (7, generate_text(7, 80), "web"),
    (7, generate_text(7, 80), "web"),
    (8, generate_text(7, 80), "books"),
    (9, generate_text(9, 60), None),
    (9, generate_text(10, 60), "web"),
    (None, generate_text(11, 70), "web"),
    (None, None, None),
    (-5, "x" * 100_000, "web"),
    (2**62, generate_text(12, 60_000), "books"),
    (2**62, generate_text(12, 60_000), "books"),
]

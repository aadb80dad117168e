"""Bootstrap training data for the secret scanner until reviewed findings are available.

The corpus provides findings that can be labelled by pattern alone. Randomly generated fake
credentials in common formats, along with benign look-alikes, train the network on cases that the
rules do not cover.
"""

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlight.llm.corpus import sanitize_text
from cartlight.llm.secret_candidates import RULE_NAMES, find_candidates
from cartlight.llm.workers import map_batches, slice_texts
from cartlight.workspace import create_small_df

NUM_GENERATED_EXAMPLES = 12_000

_FIELDS = ("kind", "before", "value", "after")
_CANDIDATE_SCHEMA = ", ".join(f"{name} string" for name in _FIELDS)

# Matches hostnames, paths, versions and dates: short words or numbers joined by separators.
_PLAIN_NAME_PATTERN = (
    r"^[/_.-]*+(?:(?:[A-Za-z][a-z]*+)?+\d{0,4}+[/_.-]++){1,12}+[a-z]*+\d{0,4}+$"
)

# Templates for the context around a value in configuration, code, logs and prose.
_SENSITIVE_TEMPLATES = (
    'pwd = "{}"',
    "pass: {}",
    "PASSPHRASE={}",
    "auth='{}'",
    '"credentials": "{}",',
    "key={}",
    "ACCESS_KEY = {}",
    'private_key: "{}"',
    'password = "{}"',
    "DB_PASSWORD={}",
    "secret: {}",
    'token = "{}"',
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com",
    "https://user:{}@example.org/",
)
_NEUTRAL_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    '"{}"',
    "({})",
    "value={}",
    "jo@{}",
    "id: {}",
)

# Access token alphabets and prefixes, and the placeholders that replace tokens in documentation.
_BASE62 = string.ascii_letters + string.digits
_ALPHABETS = (
    _BASE62,
    _BASE62,
    f"{_BASE62}+/",
    f"{_BASE62}-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
)
_PREFIXES = (
    "",
    "",
    "",
    "",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "eyJ",
    "hf_",
)
_PLACEHOLDERS = (
    "${{{upper}}}",
    "${upper}",
    "<your-{lower}>",
    "[{upper}]",
    "{{{{{lower}}}}}",
    "%({lower})s",
    "{masked}",
    "{masked}",
    "config.get({lower})",
    "self.{lower}",
    "{lower}",
    "{lower},",
)


def bootstrap_findings(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Return the union of `shape_labelled_findings` and `generate_synthetic_findings`."""
    return shape_labelled_findings(docs).union(
        generate_synthetic_findings(docs.sparkSession, seed=seed)
    )


def shape_labelled_findings(docs: DataFrame) -> DataFrame:
    """Return the documents' rule matches with `label` 1 and plain names with `label` 0."""

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            for row_slice in slice_texts(texts):
                if rows := [
                    candidate[:4]
                    for candidates in find_candidates(texts[row_slice])
                    for candidate in candidates
                ]:
                    yield pa.record_batch(dict(zip(_FIELDS, map(list, zip(*rows)))))

    candidates_df = map_batches(
        docs.select(sanitize_text().alias("text")),
        extract_candidates,
        _CANDIDATE_SCHEMA,
    )
    is_plain_name = (F.col("kind") == "key") & F.col("value").rlike(_PLAIN_NAME_PATTERN)
    label = F.when(F.col("kind").isin(*RULE_NAMES), 1).when(is_plain_name, 0)
    return candidates_df.withColumn("label", label).filter(F.col("label").isNotNull())


def generate_synthetic_findings(
    spark: SparkSession, num_snippets: int = NUM_GENERATED_EXAMPLES, seed: int = 42
) -> DataFrame:
    """Return labelled candidates from random snippets, half of which contain a fake secret."""
    rng = random.Random(seed)
    labels = [i % 2 for i in range(num_snippets)]
    texts, spans = zip(*(_generate_snippet(rng, bool(label)) for label in labels))
    rows = [
        (
            *candidate[:4],
            int(label and candidate.value_start < end and start < candidate.end),
        )
        for candidates, label, (start, end) in zip(
            find_candidates(pa.array(texts)), labels, spans
        )
        for candidate in candidates
    ]
    return create_small_df(spark, rows, f"{_CANDIDATE_SCHEMA}, label int")


def _generate_snippet(
    rng: random.Random, is_secret: bool
) -> tuple[str, tuple[int, int]]:
    """Generate a templated value surrounded by random words. Return the text and the value's span."""
    has_sensitive_context = rng.random() < 0.45
    if is_secret:
        value = (
            _generate_password(rng)
            if has_sensitive_context and rng.random() < 0.6
            else _generate_token(rng)
        )
    else:
        value = (
            _generate_placeholder(rng)
            if has_sensitive_context and rng.random() < 0.7
            else _generate_name(rng)
        )
    prefix, suffix = rng.choice(
        _SENSITIVE_TEMPLATES if has_sensitive_context else _NEUTRAL_TEMPLATES
    ).split("{}")
    prefix = (
        "".join(
            _generate_filler(rng) + rng.choice("    \n")
            for _ in range(rng.randint(0, 5))
        )
        + prefix
    )
    suffix += "".join(
        rng.choice("    \n") + _generate_filler(rng) for _ in range(rng.randint(0, 3))
    )
    return prefix + value + suffix, (len(prefix), len(prefix) + len(value))


def _generate_token(rng: random.Random) -> str:
    alphabet = rng.choice(_ALPHABETS)
    num_segments = rng.choice((1, 1, 1, 1, 3))
    body = ".".join(
        "".join(rng.choices(alphabet, k=rng.randint(18, 48)))
        for _ in range(num_segments)
    )
    return rng.choice(_PREFIXES) + body + rng.choice(("", "", "", "", "=", "=="))


def _generate_password(rng: random.Random) -> str:
    special_chars = "!#$%&*?^~"
    if rng.random() < 0.6:
        return "".join(rng.choices(_BASE62 + special_chars, k=rng.randint(10, 20)))
    return f"{_generate_word(rng).title()}{rng.randint(1, 9999)}{rng.choice(special_chars)}{_generate_word(rng)[:4]}"


def _generate_placeholder(rng: random.Random) -> str:
    name = "_".join(_generate_word(rng) for _ in range(rng.randint(1, 3)))
    masked = rng.choice("**xX#.-") * rng.randint(6, 32)
    return rng.choice(_PLACEHOLDERS).format(
        lower=name, upper=name.upper(), masked=masked
    )


def _generate_name(rng: random.Random) -> str:
    """Generate a random identifier, hostname, path, version, timestamp or UUID."""
    words = [_generate_word(rng) for _ in range(rng.randint(2, 5))]
    year = rng.randint(1990, 2030)
    month = rng.randint(1, 12)
    day = rng.randint(0, 28)
    name = rng.choice(
        (
            words[0] + "".join(word.title() for word in words[1:]),
            "".join(word.title() for word in words) + str(day),
            f"{'_'.join(words)}_v{month}",
            f"{words[0]}{day}.{'.'.join(words[1:])}.{rng.choice(('com', 'org', 'net', 'io'))}",
            f"/{'/'.join(words)}/{year}/{month:02}/{day}.html",
            f"{'-'.join(words)}-{month}.{day}.{year % 10}",
            f"{year}-{month:02}-{day:02}T{month:02}-{day:02}Z",
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        )
    )
    return name.upper() if rng.random() < 0.15 else name


def _generate_filler(rng: random.Random) -> str:
    """Generate a context word. Punctuation and digits near a value must not cause false positives."""
    punctuation = rng.choice(string.punctuation) * rng.randint(1, 3)
    digits = str(rng.randint(0, 999))
    word = _generate_word(rng) + rng.choice(
        ("", "", "", "", "é", punctuation, punctuation, digits)
    )
    return rng.choice((word, word, word, word.title(), word.upper()))


def _generate_word(rng: random.Random) -> str:
    onsets = (*"bcdfghjklmnprstvwyz", "", "", "th", "st", "ch", "pr", "qu", "sch")
    endings = (*"nrstlmxdc", "", "", "", "", "", "ng", "nt")
    return "".join(map(rng.choice, (onsets, "aeeiou", endings) * rng.randint(1, 3)))

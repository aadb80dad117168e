"""Byte-level BPE vocabulary loaded from a `tokenizers` JSON file on any Spark-supported storage."""

import json
import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from cartlight.sources.filesystem import FileSystem

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex: contractions, then letters, digits and other symbols with an
# optional leading space, then whitespace. Whitespace is matched 256 characters at a time, because
# a run of millions would overflow the regex engine's stack.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?>\s{256})*\s+(?!\S)|\s+"
)

# A split point depends on at most five characters (up to four bytes each) on either side.
_PATTERN_LOOKAHEAD_BYTES = 5 * 4


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id, and a mapping from special token text to id."""

    tokens: list[bytes]
    special: dict[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

        Truncation and padding settings are ignored. Raises `ValueError` unless the tokenizer is
        plain byte-level BPE.
        """
        if path is None:
            path = "file://" + os.path.abspath(
                f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
            )
        config = json.loads(FileSystem(spark).read_text(path))
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with ids in merge order"
            )
        byte_decoder = _build_byte_decoder()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token_text.translate(byte_decoder).encode("latin-1")
            for token_text, token_id in config["model"]["vocab"].items()
            if token_text not in special_tokens
        } | {token_id: text.encode() for text, token_id in special_tokens.items()}
        return cls(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids without chunking. Special token text maps to its token id."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        token_lists = type(id_lists).from_arrays(
            id_lists.offsets, self._token_array.take(ids)
        )
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def to_bytes(self, ids: np.ndarray) -> bytes:
        """Concatenate the bytes of the given tokens. All ids must be in the vocabulary."""
        return b"".join([self.tokens[token_id] for token_id in ids.tolist()])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return np.array([len(token) for token in self.tokens])

    @cached_property
    def reach(self) -> int:
        """The maximum distance in bytes at which a text's start or end can affect a split point."""
        return _PATTERN_LOOKAHEAD_BYTES + max(
            (len(text.encode()) for text in self.special), default=0
        )

    def starts_character(self, token_id: int) -> bool:
        """Return whether the token starts on a UTF-8 character boundary."""
        return self.tokens[token_id][0] & 0xC0 != 0x80

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: rank
            for rank, token in enumerate(self.tokens)
            if token and rank not in special_ids
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            t[key]
            for t in config["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    prefixes = {text[:i] for text in special_tokens for i in range(1, len(text))}
    may_overlap = any(
        text[i:] in prefixes for text in special_tokens for i in range(1, len(text))
    )
    if (
        any(unsupported_options)
        or may_overlap
        or tokenizer_type != ("BPE", "ByteLevel", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_byte_decoder() -> dict[int, int]:
    """Map code points from U+0100 back to the space and non-printable bytes they encode, in order.

    Other Latin-1 bytes are stored as themselves and need no entry.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(remapped_bytes)}

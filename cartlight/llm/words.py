"""Vectorized word tokenization and hashing for batches of texts.

A word is a maximal run of Unicode letters, marks and digits, converted to lowercase.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlight.llm.arrays import splitmix64, sizes_to_offsets, sizes_to_parent_indices

_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]+"
_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class TokenizedTexts:
    """The words in a batch of non-null texts, in order of occurrence.

    `hashes` holds each word's 64-bit hash, `owners` the index of the text containing each word,
    and `counts` the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
        )
        data, offsets = concat_utf8(normalized)
        self._starts, ends = find_byte_runs(data, _WORD_BYTE_TABLE)
        self._sizes = ends - self._starts
        self._eight_bytes_at = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        self.counts = np.diff(np.searchsorted(self._starts, offsets))
        self.owners = sizes_to_parent_indices(self.counts)
        self.hashes = self._hash_words()

    def pairs(self, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and a hash for each pair `distance` apart within a text."""
        first_indices = np.flatnonzero(
            self.owners[:-distance] == self.owners[distance:]
        )
        hashes = splitmix64(
            self.hashes[:-distance] * (2 * distance + 1) + self.hashes[distance:]
        )
        return first_indices, hashes[first_indices]

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and prefix hash of each word that is at least `prefix_bytes` long."""
        word_indices = np.flatnonzero(self._sizes >= prefix_bytes)
        starts = self._starts[word_indices]
        offsets = range(0, prefix_bytes, 8)
        return word_indices, ~sum(
            self._hash_piece(starts + offset, prefix_bytes - offset)
            for offset in offsets
        )

    def _hash_words(self) -> np.ndarray:
        """Hash words of any length by summing the hashes of their 8-byte chunks."""
        chunk_counts = (self._sizes + 7) >> 3
        first_chunks = sizes_to_offsets(chunk_counts)[:-1]
        word_indices = sizes_to_parent_indices(chunk_counts)
        offsets = 8 * (np.arange(len(word_indices)) - first_chunks[word_indices])
        hashes = self._hash_piece(
            self._starts[word_indices] + offsets, self._sizes[word_indices] - offsets
        )
        return np.add.reduceat(hashes, first_chunks)

    def _hash_piece(
        self, starts: np.ndarray, remaining_bytes: np.ndarray | int
    ) -> np.ndarray:
        remaining = np.asarray(remaining_bytes, np.uint64)
        return splitmix64(
            splitmix64(
                self._eight_bytes_at[starts] << (64 - 8 * np.minimum(remaining, 8))
            )
            + remaining
        )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8 with a space after each. Return the bytes and start offsets."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    return b" ".join([*parts, b""]), sizes_to_offsets([len(part) + 1 for part in parts])


def find_byte_runs(data: bytes, byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of runs of bytes mapped to 1 by the 0/1 `byte_table`."""
    mask = np.frombuffer(data.translate(byte_table), bool)
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()

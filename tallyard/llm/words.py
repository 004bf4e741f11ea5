"""Whitespace tokenization. A word is a maximal run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    lit,
    regexp_count,
    replace,
    split,
)
from xxhash import xxh3_64_intdigest

from tallyard.llm.arrays import concat_ranges, scrambled

_WHITE_SPACE = r"\x20\x09-\x0D"
_MAX_SHORT_WORD_BYTES = 15
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITE_SPACE}]+")), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim `text` and collapse whitespace to single spaces. Null becomes an empty string."""
    normalized = coalesce(text, lit(""))
    for char in "\t\n\v\f\r":
        normalized = replace(normalized, lit(char), lit(" "))
    return concat_ws(" ", array_remove(split(normalized, " "), ""))


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Return the UTF-8 bytes of each text. Null becomes empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one contiguous byte array, along with their offsets into it."""
    binary = as_bytes(texts)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of `data` between consecutive `offsets`, which must be ascending."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at word `offsets[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = concat_bytes(texts)
        is_word_byte = ~is_white_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def keys(self) -> np.ndarray:
        """Return a (2, num_words) array of integer keys. Within a batch, keys match if and only if the words do.

        Short words pack their bytes and length. Long words use a hash and an index into a long-word dictionary.
        """
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        keys = np.empty((2, len(lengths)), np.uint64)
        keys[0] = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        keys[1] = lengths << 56
        overflow_idx = np.flatnonzero(lengths > 8)
        keys[1, overflow_idx] |= uint64_view[
            self.starts[overflow_idx] + 8
        ] & _LOW_BYTE_MASKS.take(lengths[overflow_idx] - 8, mode="clip")

        long_word_idx = overflow_idx[lengths[overflow_idx] > _MAX_SHORT_WORD_BYTES]
        dict_encoded = self.spelled(long_word_idx).dictionary_encode()
        keys[1, long_word_idx] = dict_idx = dict_encoded.indices.to_numpy()
        keys[0, long_word_idx] = np.fromiter(
            map(xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(False)), np.uint64
        )[dict_idx]
        return keys

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        key_low, key_high = self.keys()
        key_high[key_high < 1 << 56] = 0
        return scrambled(scrambled(key_low) + key_high)

    def spelled(self, word_indices: np.ndarray) -> pa.LargeBinaryArray:
        """Return the bytes of the words at `word_indices`, which must be ascending."""
        boundaries = np.full(2 * len(word_indices) + 1, len(self.data))
        boundaries[:-1:2], boundaries[1::2] = (
            self.starts[word_indices],
            self.ends[word_indices],
        )
        return split_at_offsets(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each sliding window. Windows never span texts."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )

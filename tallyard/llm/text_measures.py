"""Text metrics used by quality rules. Each maps a batch of texts to one integer per text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import segment_counts, label_equal_windows
from tallyard.llm.words import Words, as_bytes, is_white_space, concat_bytes

Measure = Callable[[pa.Array], np.ndarray]

_SYMBOLS = b"#*$%&|<>"
_PHRASE_WORDS = 3


def n_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    return Words(texts).counts


def word_chars(texts: pa.Array) -> np.ndarray:
    """Count non-whitespace code points."""
    data, offsets = concat_bytes(texts)
    is_continuation_byte = (data & 0xC0) == 0x80
    return np.diff(offsets) - segment_counts(
        is_white_space(data) | is_continuation_byte, offsets
    )


def n_symbols(texts: pa.Array) -> np.ndarray:
    """Count symbols typical of markup, tables and spam."""
    data, offsets = concat_bytes(texts)
    return segment_counts(
        np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), offsets
    )


def n_letter_words(texts: pa.Array) -> np.ndarray:
    """Count words containing at least one Unicode letter."""
    words = Words(texts)
    first_bytes = words.data[words.starts] | 0x20
    has_letter = (first_bytes >= ord("a")) & (first_bytes <= ord("z"))
    fallback_indices = np.flatnonzero(~has_letter)
    has_letter[fallback_indices] = pc.match_substring_regex(
        words.spelled(fallback_indices).view(pa.large_string()), r"\pL"
    )
    return segment_counts(has_letter, words.offsets)


def n_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines, splitting on LF."""
    return np.array([len(lines) for lines in _iter_nonblank_lines(texts)])


def n_dup_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line."""
    return np.array(
        [len(lines) - len(set(lines)) for lines in _iter_nonblank_lines(texts)]
    )


def n_repeat_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by a trigram that repeats within the text, including its first occurrence."""
    words = Words(texts)
    starts, _ = words.windows(_PHRASE_WORDS)
    phrase_ids = label_equal_windows(
        np.vstack([words.keys(), words.owners().view(np.uint64)]), starts, _PHRASE_WORDS
    )
    repeated_starts = starts[np.bincount(phrase_ids)[phrase_ids] > 1]
    is_covered = np.zeros(len(words.starts), bool)
    for shift in range(_PHRASE_WORDS):
        is_covered[repeated_starts + shift] = True
    return segment_counts(is_covered, words.offsets)


def _iter_nonblank_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in as_bytes(texts).to_pylist():
        yield [line for line in text.split(b"\n") if line.strip()]


MEASURES: dict[str, Measure] = {
    measure.__name__: measure
    for measure in (
        n_words,
        word_chars,
        n_symbols,
        n_letter_words,
        n_lines,
        n_dup_lines,
        n_repeat_words,
    )
}

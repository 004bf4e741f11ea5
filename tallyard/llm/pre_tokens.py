"""Pre-tokenization regex aligned with tiktoken's Unicode tables.

The `regex` module may use a newer Unicode version than tiktoken. A letter recognised by only one
library would end a pre-token in the other, changing the surrounding token ids.
"""

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

from tallyard.llm.arrays import run_bounds

# The split pattern that the rank files were trained with. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SURROGATES = range(0xD800, 0xE000)


@cache
def pre_token_pattern() -> regex.Pattern:
    """Compile `SPLIT_PATTERN` with its letter and number classes adjusted to match tiktoken's exactly."""
    all_chars = "".join(
        map(
            chr,
            [*range(_SURROGATES.start), *range(_SURROGATES.stop, sys.maxunicode + 1)],
        )
    )
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        regex_chars = set(regex.findall(category, all_chars))
        tiktoken_chars = _matched_by_tiktoken(category, all_chars)
        shared_class = (
            f"[{category}--{_class_of(regex_chars - tiktoken_chars)}]"
            if regex_chars - tiktoken_chars
            else category
        )
        pattern = pattern.replace(
            category,
            (
                f"[{shared_class}{_class_of(tiktoken_chars - regex_chars)}]"
                if tiktoken_chars - regex_chars
                else shared_class
            ),
        )
    return regex.compile(pattern, regex.VERSION1)


def _matched_by_tiktoken(category: str, characters: str) -> set[str]:
    """Return the characters tiktoken matches for `category`. With a byte-only vocabulary, ids are the matched bytes."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    return set(bytes(encoding.encode_ordinary(characters)).decode())


def _class_of(characters: set[str]) -> str:
    """Build a character class that checks its overall range first, rejecting most text in one comparison."""
    codepoints = np.array(sorted(map(ord, characters)))
    bounds = run_bounds(codepoints - np.arange(len(codepoints)))
    ranges = "".join(
        map(
            _format_codepoint_range, codepoints[bounds[:-1]], codepoints[bounds[1:] - 1]
        )
    )
    return f"[[{_format_codepoint_range(codepoints[0], codepoints[-1])}]&&[{ranges}]]"


def _format_codepoint_range(first: int, last: int) -> str:
    return rf"\U{first:08X}-\U{last:08X}"

"""Byte-level BPE encoding and decoding of documents, matching the output of tiktoken.

Tokenization requires no shuffle. Each task splits its texts at word boundaries, encodes each distinct
word once with `BacktrackingEncoder`, and concatenates the words' token IDs for each text.
"""

import os
from array import array
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame

from tallyard.llm.arrays import segment_counts
from tallyard.llm.bpe_encoder import BacktrackingEncoder
from tallyard.llm.pre_tokens import pre_token_pattern
from tallyard.llm.tasks import Columns, repartition_small_input, with_computed_columns
from tallyard.llm.words import split_at_offsets, is_white_space, concat_bytes

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_MAX_RANK_FILE_BYTES = 32 * 1024 * 1024
_MAX_CACHE_BYTES = 48 * 1024 * 1024
_BYTES_PER_CACHE_ENTRY = 140
# U+3000 is the highest Unicode whitespace code point.
_MAY_END_WHITE_SPACE = np.isin(
    range(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def encode_texts(
    docs_df: DataFrame, rank_file: str | None = None, carry: Sequence[str] | None = None
) -> DataFrame:
    """Add a `token_ids` column encoding the full `text`, without special tokens.

    `rank_file` defaults to the multilingual vocabulary in the TOKENIZER_DIR directory.
    `carry` lists the input columns to pass through (default: all). Null or empty text yields no tokens.
    Rows are encoded independently, regardless of their IDs. Empty input returns an empty DataFrame.
    """
    tokenizer = broadcast_tokenizer(docs_df, rank_file)

    def encode(texts: pa.Array) -> Columns:
        return [tokenizer.value.encode(texts)]

    return with_computed_columns(
        repartition_small_input(docs_df),
        ["text"],
        encode,
        "token_ids array<int>",
        carry,
    )


def decode_tokens(
    encoded_df: DataFrame,
    rank_file: str | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A partial token sequence may end mid-character.

    An empty list decodes to empty bytes. The result is null if the list is null or has a null or unknown ID.
    """
    tokenizer = broadcast_tokenizer(encoded_df, rank_file)

    def decode(token_ids: pa.ListArray) -> Columns:
        return [tokenizer.value.decode(token_ids)]

    return with_computed_columns(
        encoded_df, ["token_ids"], decode, "decoded binary", carry
    )


def broadcast_tokenizer(df: DataFrame, rank_file: str | None) -> "Broadcast[Tokenizer]":
    """Validate the rank file's size and broadcast its tokenizer. The file only needs to exist on the driver."""
    if rank_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a rank file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_RANK_FILE}."
        )
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    if os.path.getsize(path) > _MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return _broadcast_once(df.sparkSession.sparkContext, path, os.path.getmtime(path))


@lru_cache(maxsize=4)
def _broadcast_once(
    context: SparkContext, path: str, _modified_at: float
) -> "Broadcast[Tokenizer]":
    return context.broadcast(Tokenizer(BacktrackingEncoder.from_file(path)))


def split_into_chunks(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts at word boundaries detectable from two bytes. Return the chunks and each text's chunk offset.

    A boundary is whitespace after non-whitespace, or an ASCII non-letter after an ASCII letter.
    Pre-tokenization never matches or looks across these boundaries, so chunks can be encoded independently.
    """
    data, text_offsets = concat_bytes(texts)
    whitespace_indices = np.flatnonzero(is_white_space(data))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[
        whitespace_indices[~_MAY_END_WHITE_SPACE[data[whitespace_indices - 1]]]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_at_offsets(data, boundaries), np.searchsorted(boundaries, text_offsets)


class Tokenizer:
    """Batch BPE encoder and decoder with a size-bounded cache of encoded chunks."""

    def __init__(self, encoder: BacktrackingEncoder) -> None:
        self.pre_token = pre_token_pattern()
        self._encoder = encoder
        self._memo: dict[bytes, bytes] = {}
        self._older_memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        chunks, chunk_offsets = split_into_chunks(texts)
        packed_ids, byte_offsets = concat_bytes(self._packed_ids_of(chunks))
        return pa.ListArray.from_arrays(
            byte_offsets[chunk_offsets] // 4, packed_ids.view(np.int32)
        )

    def count(self, chunks: pa.LargeBinaryArray) -> np.ndarray:
        """Return the number of tokens in each chunk."""
        return pc.binary_length(self._packed_ids_of(chunks)).to_numpy() // 4

    def count_one(self, pre_token: str) -> int:
        """Return the number of tokens in a single pre-token."""
        return len(self._packed_ids(pre_token.encode())) // 4

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains an unknown ID."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        token_offsets = np.append(
            0, np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
        )
        data, byte_offsets = concat_bytes(tokens)
        all_known = (
            segment_counts(
                tokens.is_null().to_numpy(zero_copy_only=False), token_offsets
            )
            == 0
        )
        return pc.if_else(
            pc.and_(token_ids.is_valid(), all_known),
            split_at_offsets(data, byte_offsets[token_offsets]),
            None,
        )

    def _packed_ids_of(self, chunks: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        dict_encoded = chunks.dictionary_encode()
        packed_ids = map(
            self._packed_ids, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return pa.array(list(packed_ids), pa.large_binary()).take(dict_encoded.indices)

    def _packed_ids(self, chunk: bytes) -> bytes:
        """Return a chunk's packed IDs. The two-generation cache only evicts entries unused for a full generation."""
        packed_ids = self._memo.get(chunk)
        if packed_ids is None:
            packed_ids = self._older_memo.pop(chunk, None) or self._encoded_anew(chunk)
            if self._memo_bytes > _MAX_CACHE_BYTES:
                self._older_memo, self._memo, self._memo_bytes = self._memo, {}, 0
            self._memo[chunk] = packed_ids
            self._memo_bytes += _BYTES_PER_CACHE_ENTRY + len(chunk) + len(packed_ids)
        return packed_ids

    def _encoded_anew(self, chunk: bytes) -> bytes:
        if not chunk.removeprefix(b" ").isalpha():
            pre_tokens = self.pre_token.findall(chunk.decode(errors="surrogateescape"))
            if len(pre_tokens) > 1:
                return b"".join(
                    [
                        self._packed_ids(pre_token.encode(errors="surrogateescape"))
                        for pre_token in pre_tokens
                    ]
                )
        return array("i", self._encoder.encode(chunk)).tobytes()

    @cached_property
    def _tokens(self) -> pa.LargeBinaryArray:
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self._encoder.ranks.items()
        }
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

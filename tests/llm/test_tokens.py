import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.bpe_encoder import BacktrackingEncoder
from tallyard.llm.tokens import decode_tokens, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import by_key, frame

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    "aest'l rv \n\t\r\x0b\x1c\x85  　éàß東😀019.-!", max_size=60
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none()
        | EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs"])),
        max_size=5,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(
    tokenizer, library_ids, texts
):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_encoding_of_new_unicode_letters_and_numbers_matches_reference(
    tokenizer, library_ids
):
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    texts = [
        f"{char}'s a{char}1 {char}."
        for char in regex.findall(r"[\p{L}\p{N}]", unassigned)
    ]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_tiktoken_on_random_vocabularies(seed):
    rng, ranks = random.Random(seed), dict(BYTE_VOCAB)

    def encode_with_tiktoken(text: str) -> list[int]:
        return tiktoken.Encoding(
            "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary(text)

    for _ in range(40):
        ids = encode_with_tiktoken("".join(rng.choices("aab", k=40)))
        index = rng.randrange(len(ids) - 1)
        tokens = list(ranks)
        ranks.setdefault(tokens[ids[index]] + tokens[ids[index + 1]], len(ranks))
    ranks[b"xyz"] = len(ranks)
    encoder = BacktrackingEncoder(ranks)
    for text in [
        "xyz",
        "xyza",
        *("".join(rng.choices("aab", k=length)) for length in range(1, 90)),
    ]:
        assert encoder.encode(text.encode()) == encode_with_tiktoken(text)


def test_encodes_very_long_pre_tokens_in_linear_time(tokenizer, library_ids):
    texts = [
        "a" * 200_000,
        " " * 50_000 + "x",
        "".join(random.Random(1).choices("etaoinsr", k=200_000)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="256 bytes"):
        BacktrackingEncoder({b"a": 0})
    with pytest.raises(ValueError, match="order of their merges"):
        BacktrackingEncoder(BYTE_VOCAB | {b"abc": 256, b"ab": 257})


def test_round_trips_edge_case_rows_and_conflicting_columns(spark, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "<|endoftext|>"),
        (1, "twice"),
        (1, "twice"),
        (9, random_text(1, 700_000)),
    ]
    actual = decode_tokens(
        encode_texts(with_conflicting_columns(documents(spark, rows)))
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.token_ids, row.decoded, row.c0) == (
            library_ids(row.text),
            (row.text or "").encode(),
            "c0",
        )


def test_invalid_token_ids_decode_to_null(spark, library_ids):
    rows = list(enumerate([library_ids("fine"), None, [], [5, None], [-1], [10**6]]))
    decoded = by_key(
        decode_tokens(frame(spark, "doc_id long, token_ids array<int>", rows)),
        "doc_id",
        "decoded",
    )
    assert decoded == {0: b"fine", 1: None, 2: b"", 3: None, 4: None, 5: None}


def test_handles_empty_input(spark):
    assert decode_tokens(encode_texts(documents(spark, []))).collect() == []

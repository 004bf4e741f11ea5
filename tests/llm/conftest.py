import base64
import os
from pathlib import Path

import pytest
import tiktoken

from tallyard.llm.bpe_encoder import BacktrackingEncoder
from tallyard.llm.pre_tokens import SPLIT_PATTERN
from tallyard.llm.tokens import DEFAULT_RANK_FILE, Tokenizer


@pytest.fixture(scope="session")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)


@pytest.fixture(scope="session")
def tokenizer(rank_file) -> Tokenizer:
    return Tokenizer(BacktrackingEncoder.from_file(str(rank_file)))


@pytest.fixture(scope="session")
def library_ids(rank_file):
    """Return a function that encodes text into reference token IDs using tiktoken."""
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

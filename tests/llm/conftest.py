"""Vocabulary and reference tokenizer fixtures."""

import base64
from pathlib import Path

import pytest
import tiktoken
from hypothesis import settings

from roadledger.llm.characters import SPLIT_PATTERN
from roadledger.llm.defaults import load_multilingual_vocabulary
from roadledger.llm.tables import get_tokenizer_path

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a function that encodes text with tiktoken, treating null as an empty string."""
    lines = (
        Path(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")

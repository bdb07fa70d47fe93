"""Fixtures for the public tokenizers used as reference implementations."""

import base64

import pytest
import tiktoken
from tokenizers import Tokenizer

from reelwise.llm import jobs
from reelwise.llm.pieces import SPLIT_PATTERN
from reelwise.llm.tokenizing import build_document_encoder, resolve_tokenizer_path


@pytest.fixture(scope="session")
def document_ids():
    """Return a function that encodes text with the reference tokenizer and appends the EOS id."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TRAINING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def encoder(spark):
    return build_document_encoder(
        spark, resolve_tokenizer_path(jobs.TRAINING_TOKENIZER), end_id=1
    )


@pytest.fixture(scope="session")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="session")
def tiktoken_for():
    def load_encoder(name: str):
        with open(resolve_tokenizer_path(name), "rb") as file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, file)
            }
        return tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    return load_encoder

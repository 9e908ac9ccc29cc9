"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` must point to the folder containing the SentencePiece model."""

import os

import pytest
import sentencepiece

from riskframe.llm.tokenization import DEFAULT_MODEL, Tokenizer


@pytest.fixture(scope="session")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}", pytrace=False
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="session")
def tokenizer(spark, model_file):
    return Tokenizer.load(spark, model_file)

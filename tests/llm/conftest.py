"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from newstide.llm.bpe_model import BpeModel, load_model


@pytest.fixture(scope="session")
def model() -> BpeModel:
    return load_model()


@pytest.fixture(scope="session")
def library(model) -> Tokenizer:
    return Tokenizer.from_str(model.definition)

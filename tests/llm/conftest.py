"""Fixtures for the corpus operators. Set TOKENIZER_DIR to the vocabulary file directory."""

from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    settings({"spark.sql.shuffle.partitions": "3"})

"""Shared corpus and model fixtures for the corpus operator tests."""

import random

import pytest

from earshot.llm.bpe import Tokenizer
from tests.llm.corpus import write_corpus


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def shuffled_joins(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

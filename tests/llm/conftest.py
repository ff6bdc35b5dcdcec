"""Shared corpus and tokenizer fixtures."""

import pytest

from cartlake.llm.tables import SENTENCEPIECE, WORD_BPE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus(shop_exports) -> str:
    return shop_exports


@pytest.fixture(scope="session")
def sentencepiece_model() -> str:
    return resolve_tokenizer_path(SENTENCEPIECE)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_BPE)


@pytest.fixture
def like_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )

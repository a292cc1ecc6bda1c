"""Fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from ticketlake.llm.queries import get_standard_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    """Load the standard tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(get_standard_tokenizer_path())


@pytest.fixture
def small_batches(settings):
    """Force many Arrow batches, many partitions and shuffle joins so small inputs behave as they would at scale."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
        }
    )

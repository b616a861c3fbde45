import pytest
from tokenizers import Tokenizer

from pricelake.llm.queries import resolve_tokenizer_path
from pricelake.llm.tokens import Vocabulary


@pytest.fixture
def small_batches(configure):
    """Use multiple partitions, tiny Arrow batches and no broadcasts to test boundary handling."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2, by_words=True
    )


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that computes a document's token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]

import os

import pytest
from tokenizers import Tokenizer

from fraudsieve.llm.tokens import TOKENIZER_FILE


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )


@pytest.fixture(scope="session")
def tokenizer():
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer

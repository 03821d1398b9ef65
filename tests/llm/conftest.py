import os

import pytest
import sentencepiece
import tokenizers


@pytest.fixture(scope="session")
def spark(spark):
    """A session with few partitions, since these operators run many small jobs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    return session


@pytest.fixture(scope="session")
def divided(spark):
    """A session with AQE disabled, so small shuffle partitions are not coalesced."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def library_ids():
    """A function that encodes whole texts to reference token IDs with the tokenizer's library."""

    def encode(filename: str, texts) -> list[list[int]]:
        path, texts = os.path.join(os.environ["TOKENIZER_DIR"], filename), [
            t or "" for t in texts
        ]
        if filename.endswith(".model"):
            return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return encode

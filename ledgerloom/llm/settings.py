"""Configuration shared by the corpus jobs and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from ledgerloom.llm.tokens import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CONTEXT_TIERS = (1024, 2048, 4096)
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.98
WINDOW_WORDS = 20
SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the training vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )


def held_out() -> Column:
    """Return a predicate for the 25% holdout set, whose labels are used for evaluation and never for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2

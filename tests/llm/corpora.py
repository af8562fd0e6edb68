"""Small synthetic corpora, plus reference token ids computed by calling the tokenizer directly."""

import random
from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, spark_partition_id
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ledgerloom.llm import settings

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key document node digest keep_id kept score chunk stream lot bucket rank slot position shard size unit count part "
    "start sequence_id tier spans toxic text_hash component_id vector family _slice _range dotted.name"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate text from random words. Texts with different seeds have negligible overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiouéklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


# A null id; null, empty and blank texts; a duplicate row; two texts sharing an id; extreme ids; and a very long text.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, prose(903, 40)),
    (903, prose(903, 40)),
    (904, "one id"),
    (904, "two texts"),
    (-(2**62), "Ünïcode stays 😀 é ~ <|endoftext|> İ"),
    (2**62, prose(905, 60_000)),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source[, lang]]) tuples, adding n_chars and the conflicting columns."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).withColumn("n_chars", length("text"))
    return with_conflicting_columns(docs_df).coalesce(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    return max(
        Counter(
            row[0] for row in df.select(spark_partition_id(), "*").collect()
        ).values()
    )


def sort_by_id(rows: Sequence[tuple]) -> list[tuple]:
    """Sort by id with nulls first, breaking ties with a hash of the id and text chained as in Spark's xxhash64."""

    def sort_key(row: tuple) -> tuple:
        doc_id, text = row[:2]
        seed = (
            42
            if doc_id is None
            else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        )
        return doc_id is not None, doc_id, xxh64_intdigest((text or "").encode(), seed)

    return sorted(rows, key=sort_key)


def true_ids(text: str | None) -> list[int]:
    return [
        *tokenizer(settings.load_vocabulary().path)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def min_reachable_ids(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum id in each row's connected component, found by flood fill over the adjacency matrix."""
    min_id_by_row = {}
    for start_row in range(len(ids)):
        if start_row not in min_id_by_row:
            component = {start_row}
            while (
                expanded := component
                | set(np.flatnonzero(adjacency[list(component)].any(axis=0)).tolist())
            ) != component:
                component = expanded
            min_id_by_row |= dict.fromkeys(
                component,
                min(
                    (ids[row] for row in component if ids[row] is not None),
                    default=None,
                ),
            )
    return [min_id_by_row[row] for row in range(len(ids))]

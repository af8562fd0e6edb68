"""Score documents for toxicity using the clause grammar."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.abuse_grammar import ClauseMatcher, Lexicon
from ledgerloom.llm.corpus import decodable_text, select_id_and_text
from ledgerloom.llm.tasks import (
    Batches,
    ColumnBatches,
    map_batches,
    ship_package,
    split_text_batches,
)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's doc_id, score (0 to 1) and matched `clauses` with their start, end and weight.

    The score depends only on the text. Texts with no matched clause, including empty and null texts, get the minimum
    score, which is below 0.01. Rows are scored independently without a shuffle, so duplicate rows and null ids need no
    special handling.
    """
    schema = "doc_id long, score double, clauses array<struct<start: long, end: long, weight: double>>"
    return map_batches(
        select_id_and_text(documents), partial(_score_texts, lexicon), schema
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon, threshold: float) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    ship_package(documents.sparkSession)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.judge(text.as_py()).score for text in texts], pa.float64()
            )

    return documents.filter(score(decodable_text()) < threshold)


def _score_texts(lexicon: Lexicon, batches: Batches) -> ColumnBatches:
    matcher = ClauseMatcher(lexicon)
    for batch in split_text_batches(batches):
        scores, clauses = zip(*map(matcher.judge, batch["text"].to_pylist()))
        yield batch["doc_id"], scores, clauses

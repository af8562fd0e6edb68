"""Pipeline that turns raw documents into training sequences: filter, deduplicate, mix and pack.

Each stage takes the full output of the previous one, and all but the last preserve the input columns, whatever they
are named. Null text is treated as empty, a null source is treated as a separate source, and empty input gives empty
output. Duplicate rows pass through the first stage and are deduplicated in the second.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import settings
from ledgerloom.llm.corpus import read_corpus_table
from ledgerloom.llm.digest_index import DigestIndex
from ledgerloom.llm.lexicon_learning import learn_lexicon
from ledgerloom.llm.mixing import (
    select_scheduled_documents,
    schedule_documents,
    build_temperature_mixture,
)
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.toxicity import drop_toxic
from ledgerloom.runtime.scratch import materialize, scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the clause grammar flags as toxic, using a lexicon learned from the labelled ones in `sf_dir`."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~settings.held_out())
    lexicon = learn_lexicon(read_corpus_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(docs, lexicon, settings.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, including empty text, keeping the row with the highest doc_id."""
    return DigestIndex(spark, scratch_path(spark, "digest-index")).drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the lowest doc_id in each cluster."""
    return drop_near_duplicates(docs, settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights until one is exhausted, and drop the remaining documents."""
    return select_scheduled_documents(
        schedule_documents(docs, build_temperature_mixture(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token_ids and its position in the packed sequences and steps."""
    return pack_documents(
        docs, settings.load_vocabulary(), settings.CONTEXT_TIERS
    ).manifest(with_token_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

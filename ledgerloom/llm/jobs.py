"""Job entry points that each run one operator over the corpus in a data directory and return row-level results.

Large outputs are reported as digests. Any files a job creates are written to the checkpoint directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from ledgerloom.llm import settings
from ledgerloom.llm.corpus import read_corpus_table, text_or_empty
from ledgerloom.llm.digest_index import DigestIndex
from ledgerloom.llm.embedding_dedup import group_similar_embeddings
from ledgerloom.llm.lexicon_learning import learn_lexicon
from ledgerloom.llm.mixing import schedule_documents, build_temperature_mixture
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.simhash import group_by_simhash
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.token_files import TokenFiles
from ledgerloom.llm.toxicity import score_toxicity
from ledgerloom.runtime.scratch import scratch_path


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and checksum."""
    token_files = TokenFiles(spark, scratch_path(spark, "token-files"))
    token_files.write(_documents(spark, data_dir), settings.load_vocabulary())
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a temperature-scaled source mixture and whether it is within the cutoff."""
    documents = _documents(spark, data_dir).select("doc_id", "source")
    schedule = schedule_documents(documents, build_temperature_mixture(documents))
    return schedule.select("document.*", "*").drop("document")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_documents(
        _documents(spark, data_dir), settings.load_vocabulary(), settings.CONTEXT_TIERS
    ).manifest()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training split of the labels."""
    documents = _documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~settings.held_out()
    )
    return score_toxicity(documents, learn_lexicon(documents, train_labels)).select(
        "doc_id",
        settings.held_out().alias("held_out"),
        "score",
        (col("score") >= settings.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into a new digest index and map each document to the canonical doc_id for its text."""
    results = DigestIndex(spark, scratch_path(spark, "digest-index")).add(
        _documents(spark, data_dir)
    )
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as `kind:start:end`, with counts and a digest of the pattern-based findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return scan_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count, its component and whether deduplication keeps it."""
    groups = group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), settings.MIN_COSINE
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicate passages and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _documents(spark, data_dir), settings.WINDOW_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one may reassign any document."""
    assignment = assign_shards(
        _documents(spark, data_dir),
        settings.SHARD_DIMENSIONS,
        shards=settings.SHARDS,
        payload=crc32(text_or_empty()),
    )
    return assignment.select(
        "doc_id",
        "size",
        col("payload").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate component."""
    groups = group_by_simhash(
        _documents(spark, data_dir), settings.SHINGLE_WORDS, settings.MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")

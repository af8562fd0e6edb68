"""An exact edit-distance self-join that avoids comparing all pairs within a block.

Texts are compared only if they share a signature, which any pair within the distance is guaranteed to do.
There are two kinds of signature:

* Segments (Li, Deng, Wang and Feng, 2011). If a text is split into k + 1 segments, k edits leave one intact and near
  its original position. This produces few signatures, but a segment such as a common first name matches many texts.
* Deletion neighborhoods (Bocek, Hunt and Stiller, 2007). Two texts within k edits become equal after deleting at
  most k characters from each. This produces many signatures, but they match only similar texts.

Texts that share a rare segment are compared directly. Those that share a frequent one use deletion neighborhoods.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from ledgerloom.operators.frames import frequencies, shuffle_partitions
from ledgerloom.operators.joins import is_broadcastable, skew_safe_join
from ledgerloom.runtime.scratch import materialize

# A segment is frequent if its text count exceeds this multiple of the text length, as longer texts have more deletions.
TEXTS_PER_CHARACTER = 4

_JOIN_KEYS = ["signature", "block"]


def find_similar_texts(
    df: DataFrame,
    block_col: str,
    text_col: str,
    max_edits: int,
    texts_per_character: float = TEXTS_PER_CHARACTER,
) -> DataFrame:
    """Find the unique pairs of distinct texts in the same block that are at most `max_edits` apart.

    Returns the block, text_a, text_b and their Levenshtein distance. Rows with a null block or text are ignored.
    """
    texts = (
        df.select(col(block_col).alias("block"), col(text_col).alias("text"))
        .dropna()
        .distinct()
    )
    texts = _repartition_texts(materialize(texts, "texts"))
    segments = _segment_signatures(texts, max_edits)
    probes = _probe_signatures(texts, max_edits)
    segment_counts = frequencies(
        segments, [*_JOIN_KEYS, F.length("text").alias("size")], "texts"
    )
    frequent_segments = materialize(
        segment_counts.filter(col("texts") > col("size") * texts_per_character).select(
            _JOIN_KEYS
        ),
        "pieces",
    )

    rare_segments = skew_safe_join(segments, frequent_segments, _JOIN_KEYS, "left_anti")
    # Spark estimates the signatures' size from the source file and would otherwise broadcast millions of them.
    segment_candidates = skew_safe_join(
        _rename_text_column(probes, "text_b"),
        _rename_text_column(rare_segments, "text_a"),
        _JOIN_KEYS,
        may_broadcast=False,
    )

    fallback_texts = (
        skew_safe_join(probes, frequent_segments, _JOIN_KEYS, "left_semi")
        .select("block", "text")
        .distinct()
    )
    variants = _deletion_neighborhood(_repartition_texts(fallback_texts), max_edits)
    # Force a sort-merge join: Spark underestimates the size of exploded rows and would broadcast them.
    deletion_candidates = _rename_text_column(variants, "text_a").join(
        _rename_text_column(variants, "text_b").hint("merge"), _JOIN_KEYS
    )

    a, b = col("text_a"), col("text_b")
    return (
        segment_candidates.unionByName(deletion_candidates)
        .filter((F.length(a) < F.length(b)) | ((F.length(a) == F.length(b)) & (a < b)))
        .select(
            col("block").alias(block_col),
            a,
            b,
            levenshtein(a, b, max_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition before generating signatures, which are much larger than the texts and need more partitions."""
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(
        parallelism if is_broadcastable(texts) else shuffle_partitions(texts),
        "text",
        "block",
    )


def _rename_text_column(signatures: DataFrame, new_name: str) -> DataFrame:
    return signatures.withColumnRenamed("text", new_name)


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Split each text into `max_edits` + 1 segments and return their signatures."""
    segments = _with_segment_bounds(
        texts.withColumn("size", F.length("text")), max_edits
    )
    return segments.select("block", "text", _hash_segment(shift=lit(0)))


def _probe_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return signatures for all substrings that could be an intact segment of a text of equal or shorter length.

    Some intact segment i has at most i edits before it and `max_edits` - i after it, which bounds its
    shift relative to either end of the text.
    """
    segment_index = col("piece")
    shift = col("shift")
    length = F.length("text")
    candidate_lengths = sequence(greatest(length - max_edits, lit(0)), length)
    length_diff = length - col("size")
    return (
        _with_segment_bounds(
            texts.withColumn("size", explode(candidate_lengths)), max_edits
        )
        .withColumn("shift", explode(sequence(-segment_index, segment_index)))
        .filter(F.abs(length_diff - shift) <= max_edits - segment_index)
        .select("block", "text", _hash_segment(shift))
    )


def _with_segment_bounds(texts: DataFrame, max_edits: int) -> DataFrame:
    def get_boundary(segment_index: Column) -> Column:
        return floor(col("size") * segment_index / (max_edits + 1)).cast("int")

    segments = texts.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
    return segments.withColumns(
        {"start": get_boundary(col("piece")), "end": get_boundary(col("piece") + 1)}
    )


def _hash_segment(shift: Column) -> Column:
    segment_text = substring(
        "text", col("start") + shift + 1, col("end") - col("start")
    )
    return xxhash64("size", "piece", segment_text).alias("signature")


def _deletion_neighborhood(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return signatures for all variants of each text with up to `max_edits` characters deleted, left to right.

    Deleting the position just past the end is a no-op, which produces the variants with fewer deletions.
    """
    variants = texts.select(
        "block", "text", col("text").alias("variant"), lit(1).alias("position")
    )
    for _ in range(max_edits):
        positions = explode(sequence("position", F.length("variant") + 1)).alias(
            "position"
        )
        variants = variants.select("block", "text", "variant", positions).withColumn(
            "variant", overlay("variant", lit(""), "position", 1)
        )
    return variants.select("block", "text", xxhash64("variant").alias("signature"))

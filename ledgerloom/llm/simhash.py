"""Near-duplicate detection with SimHash (Charikar, 2002), using Hamming distance between 64-bit fingerprints.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared exhaustively, using XOR and popcount,
unless their popcounts already differ by more than the radius. To keep the number of tile pairs proportional to the
corpus size, tiles are built within cells (LSH buckets): fingerprints within radius r match in at least one of any
r + 1 disjoint bit bands, so they share a cell. This produces no false negatives.
"""

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerloom.llm.corpus import (
    decodable_text,
    document_id,
    deduplicate_by_key,
    text_or_empty,
)
from ledgerloom.llm.linking import assign_component_ids, reduce_to_star_edges
from ledgerloom.llm.tasks import Batches, ColumnBatches, map_batches, split_text_batches
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.runtime.scratch import materialize

HASH_SEED = 42

# Number of tile rows compared at a time, so that the XOR results fit in the CPU cache.
_CHUNK_ROWS = 64


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 1024,
    cell_size: int = 8192,
) -> DataFrame:
    """Return each row's doc_id, text_hash, fingerprint (as a signed long) and component_id.

    The component_id is the minimum doc_id in the row's connected component. Texts with no words have fingerprint zero
    and are matched normally. Rows with null ids are matched too, but a component_id is null only if every id in the
    component is. Exact duplicates are compared only once. `tile_size` and `cell_size` are the expected number of
    fingerprints per tile and per cell; they affect performance but not the result.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("a shingle needs a word, and the radius must be from 0 to 63")
    texts = documents.select(document_id(), _text_hash(), decodable_text())
    hashed = map_batches(
        texts,
        partial(_fingerprint_texts, shingle_words),
        "doc_id long, text_hash long, node long",
    )
    hashed = materialize(hashed, "fingerprints")
    nodes = materialize(
        hashed.groupBy("node").agg(F.min("doc_id").alias("least_id")),
        "different-fingerprints",
    )

    pairs = tile_pairs(nodes, radius, tile_size, cell_size)
    edges = map_batches(pairs, partial(_compare_tiles, radius), "a long, b long")
    grouped = skew_safe_join(hashed, assign_component_ids(nodes, edges), ["node"])
    return grouped.select(
        "doc_id", "text_hash", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each group. Rows with the same id and text are returned once."""
    groups = group_by_simhash(documents, shingle_words, radius)
    keep_keys = groups.filter(col("doc_id").eqNullSafe(col("component_id"))).select(
        struct("doc_id", "text_hash")
    )
    return deduplicate_by_key(documents, struct(document_id(), _text_hash()), keep_keys)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text: the bits set in over half of its shingles' XXH64 hashes, counting duplicates.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than `shingle_words` is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little")


def tile_pairs(
    nodes: DataFrame, radius: int, tile_size: int, cell_size: int
) -> DataFrame:
    """Return pairs of fingerprint arrays, `tile` and `partner`, that cover every `node` pair within the radius.

    A skewed (cell, popcount) group is split into several tiles, with one row per tile pair, to distribute its
    comparisons across the cluster. Pairs are selected from the counts alone, before any tile is shuffled.
    """
    binned = nodes.select(
        "node",
        bit_count("node").alias("ones"),
        _explode_cells(nodes.count(), radius, cell_size),
    )
    tile_counts = binned.groupBy("cell", "ones").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tile_index = pmod(xxhash64("node"), "tiles").alias("number")
    tiles = skew_safe_join(binned, tile_counts, ["cell", "ones"]).groupBy(
        "cell", "ones", tile_index
    )
    tiles = materialize(tiles.agg(collect_list("node").alias("tile")), "tiles")

    join_key = ["cell", "ones", "number"]
    start = when(col("partner_ones") == col("ones"), col("number")).otherwise(0)
    partner_key = [
        "cell",
        col("partner_ones").alias("ones"),
        explode(sequence(start, "last")).alias("number"),
    ]
    rekeyed = (
        tiles.join(_partner_tile_ranges(tiles, radius), join_key)
        .select("*", inline("partners"))
        .select(*partner_key, "tile")
    )
    return rekeyed.join(tiles.withColumnRenamed("tile", "partner"), join_key).select(
        "tile", "partner"
    )


def _partner_tile_ranges(tiles: DataFrame, radius: int) -> DataFrame:
    """For each tile, list its cell's popcounts from its own to `radius` higher, each with its last tile index."""
    last_tiles = tiles.groupBy("cell", col("ones").alias("partner_ones")).agg(
        F.max("number").alias("last")
    )
    in_radius = last_tiles.withColumn(
        "ones", explode(sequence(col("partner_ones") - radius, "partner_ones"))
    )
    ranges = in_radius.groupBy("cell", "ones").agg(
        collect_list(struct("partner_ones", "last")).alias("partners"),
        F.max(when(col("partner_ones") == col("ones"), col("last"))).alias("own_last"),
    )
    return ranges.select(
        "cell",
        "ones",
        explode(sequence(lit(0), "own_last")).alias("number"),
        "partners",
    )


def _explode_cells(node_count: int, radius: int, cell_size: int) -> Column:
    """Explode a fingerprint into one row per cell, keyed by enough bits of one band to target `cell_size`."""
    band_bits = 64 // (radius + 1)
    key_bits = min(band_bits, math.ceil(math.log2(max(node_count / cell_size, 1))))
    keys = [
        shiftrightunsigned("node", band * band_bits).bitwiseAND((1 << key_bits) - 1)
        + (band << key_bits)
        for band in range(radius + 1 if key_bits else 1)
    ]
    return explode(array(*keys)).alias("cell")


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _fingerprint_texts(shingle_words: int, batches: Batches) -> ColumnBatches:
    for batch in split_text_batches(batches):
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield batch["doc_id"], batch["text_hash"], np.array(
            fingerprints, np.uint64
        ).view(np.int64)


def _compare_tiles(radius: int, batches: Batches) -> ColumnBatches:
    for batch in batches:
        for tile, partner in zip(batch["tile"], batch["partner"]):
            tile, partner = tile.values.to_numpy(), partner.values.to_numpy()
            chunks = (
                tile[start : start + _CHUNK_ROWS, None]
                for start in range(0, len(tile), _CHUNK_ROWS)
            )
            distances = np.concatenate(
                [
                    np.bitwise_count((chunk ^ partner).view(np.uint64))
                    for chunk in chunks
                ]
            )
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(partner))
            src, dst = reduce_to_star_edges(tile[rows], partner[columns])
            if len(src):
                yield src, dst

"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from milemarker.llm.batches import (
    MEGABYTE,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rebatch_by_size,
    split_words,
)
from milemarker.llm.components import label_components
from milemarker.llm.gray_index import LEAF_SIZE, Bands, find_hamming_edges
from milemarker.llm.tables import (
    ROW_KEY_SCHEMA,
    ScratchStorage,
    row_key,
    unique_column_name,
    text_or_empty,
)
from milemarker.operators.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``row_key`` and 64-bit SimHash ``fingerprint`` of each document.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting
    duplicates. A text shorter than ``shingle_words`` is treated as a single shingle, and a text
    with no words has fingerprint zero.
    """
    return docs.select(row_key(docs), text_or_empty(docs)).mapInArrow(
        partial(_fingerprint_batches, shingle_words),
        f"{ROW_KEY_SCHEMA}, fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components by the Hamming distance of their fingerprints.

    Two fingerprints share an edge if they differ in at most ``max_distance`` bits. Every input
    row, including duplicates, is returned with its ``doc_id``, ``row_key`` and ``fingerprint``,
    and its group's ``root`` fingerprint and ``component_id``. The component id is the group's
    smallest id, and is null only if all its ids are null. Null and empty texts form one group.
    Identical fingerprints are deduplicated before the search.
    """
    scratch = ScratchStorage(docs.sparkSession, "simhash")
    fingerprints = scratch.store(compute_fingerprints(docs, shingle_words))
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = scratch.store(nodes.agg(F.min("row_key.doc_id").alias("first_id")))
    bands = Bands.cheapest(max_distance, leaves=nodes.count() / LEAF_SIZE)
    edges = scratch.store(find_hamming_edges(nodes, bands, scratch))
    components = label_components(nodes, edges, scratch).withColumnRenamed(
        "node", "fingerprint"
    )
    labeled = salted_join(
        fingerprints, components, ["fingerprint"], spread_by="row_key"
    )
    return labeled.select(
        "row_key.doc_id", "row_key", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    A row with a null id is kept only if every id in its group is null. Exact duplicates are
    reduced to a single row.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    join_key = unique_column_name(docs, "row_key")
    representative_keys = (
        min_id_rows.groupBy("root")
        .agg(F.min("row_key").alias(join_key))
        .select(join_key)
    )
    representatives = representative_keys.join(
        docs.withColumn(join_key, row_key(docs)), join_key
    )
    return representatives.dropDuplicates([join_key]).drop(join_key)


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, MEGABYTE):
        words = split_words(batch["text"])
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
        doc_indices = owners(lengths_to_offsets(n_shingles))
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        shingles = words.phrases(
            starts, np.minimum(starts + shingle_words, words.bounds[doc_indices + 1])
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(doc_indices)
        )
        fingerprints = _majority_bits(hashes, doc_indices, n_shingles)
        yield pa.record_batch(
            {"row_key": batch["row_key"], "fingerprint": fingerprints}
        )


def _majority_bits(
    hashes: np.ndarray, doc_indices: np.ndarray, n_shingles: np.ndarray
) -> np.ndarray:
    """Return the bits set in more than half of each document's hashes, counting byte by byte."""
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(n_shingles)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()

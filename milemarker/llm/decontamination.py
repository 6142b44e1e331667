"""Detect benchmark passages in documents using a prefix-filtered set similarity join.

A *window* is a run of consecutive words from a benchmark item, represented as the set of its
shingles and their offsets. If a document span must contain ``t`` of a window's ``n`` shingles, it
contains at least one of any ``n - t + 1`` of them. Only that many of each window's rarest shingles
(its *prefix*) are therefore joined to the corpus; full containment needs just one. Length and
position filters prune impossible spans, and the remaining candidates are verified word by word.

The benchmark can be arbitrarily large: only a bounded-size bitmap is broadcast, which filters out
most non-matching shingles before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.llm import batches
from milemarker.llm.tables import (
    ROW_KEY_SCHEMA,
    ScratchStorage,
    row_key,
    unique_column_name,
    text_or_empty,
)
from milemarker.operators.joins import salted_join

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated when at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20
MAX_BITMAP_BITS = 1 << 27

_WORD_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Measure how much of each document overlaps with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter
    than ``window_words`` forms one window, and an item with null text or no words has none. A
    window matches a span of equal length if at least the fraction ``containment`` of its shingles
    appear there at the same offsets.

    Returns one row per input row, including duplicates, with ``doc_id``, ``row_key``, ``n_words``,
    ``n_hit`` (words covered by matches), the sorted matching ``item_ids`` and ``contaminated``. Null
    text has no words. An item with a null ``item_id`` counts towards ``n_hit`` but is not listed.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and be at most 1")
    scratch = ScratchStorage(docs.sparkSession, "decontamination")
    corpus = docs.select(row_key(docs), text_or_empty(docs))
    items = scratch.store(_build_item_windows(benchmark, window_words))
    windows = items.drop("item_id").distinct()
    widths = [row.width for row in items.select("width").distinct().collect()]

    prefixes = scratch.store(
        _select_prefix_shingles(windows, corpus, widths, containment)
    )
    build_probes = partial(
        _build_probe_batches, _broadcast_shingle_bitmap(prefixes), widths, window_words
    )
    probe_schema = (
        "n_words long, shingle long, position long, context_start long, context string"
    )
    probes = scratch.store(
        corpus.mapInArrow(build_probes, f"{ROW_KEY_SCHEMA}, {probe_schema}")
    )
    matches = scratch.store(
        _verify_matches(probes.filter(F.col("shingle").isNotNull()), prefixes)
    )

    matched_items = _join_matched_items(matches, items)
    item_ids = matched_items.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("ids")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        probes.filter(F.col("shingle").isNull())
        .join(
            _count_matched_words(matches).join(item_ids, "row_key"), "row_key", "left"
        )
        .select(
            "row_key.doc_id",
            "row_key",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows with null or empty text are kept."""
    overlap = compute_benchmark_overlap(docs, benchmark, window_words, containment)
    join_key = unique_column_name(docs, "row_key")
    contaminated = overlap.filter("contaminated").select(
        F.col("row_key").alias(join_key)
    )
    contaminated = ScratchStorage(docs.sparkSession, "contaminated").store(contaminated)
    return docs.join(contaminated, row_key(docs) == F.col(join_key), "left_anti")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item window, with its ``passage`` text and ``shingles`` of ``width`` words."""
    items = benchmark.select("item_id", text_or_empty(benchmark))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, passage string, width long, shingles array<long>"
    return items.mapInArrow(partial(_build_window_batches, window_words), schema)


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, widths: list[int], containment: float
) -> DataFrame:
    """Select each window's prefix: its ``size - needed + 1`` shingles that are rarest in the corpus."""
    size = F.size("shingles")
    shingles = windows.select(
        "passage",
        "width",
        size.alias("size"),
        F.ceil(F.round(size * containment, 9)).alias("needed"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    count_shingles = partial(
        _count_shingle_batches, _broadcast_shingle_bitmap(shingles), widths
    )
    partial_counts = corpus.mapInArrow(count_shingles, "shingle long, frequency long")
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("frequency").alias("frequency")
    )
    by_rarity = Window.partitionBy("passage").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        salted_join(shingles, frequencies, ["shingle"], spread_by="passage")
        .withColumn("rarity", F.row_number().over(by_rarity))
        .filter(F.col("rarity") <= F.col("size") - F.col("needed") + 1)
    )


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the ``start`` and ``stop`` of each window match."""
    length = F.col("size") + F.col("width") - 1
    start = F.col("position") - F.col("offset")
    joined = salted_join(
        probes, prefixes, ["shingle"], spread_by="row_key", how="inner"
    )
    max_start = F.col("n_words") - length
    candidates = joined.filter((max_start >= 0) & start.between(0, max_start))
    span = F.slice(F.split("context", " "), start - F.col("context_start") + 1, length)
    word_matches = F.zip_with(
        span, F.split("passage", " "), lambda actual, expected: actual == expected
    )

    def accumulate_matches(acc: Column, is_match: Column) -> Column:
        """Count a matching shingle whenever the run of matching words is at least ``width`` long."""
        run_length = F.when(is_match, acc.run + 1).otherwise(0)
        n_matched = acc.in_place + (run_length >= F.col("width")).cast("int")
        return F.struct(run_length.alias("run"), n_matched.alias("in_place"))

    initial_acc = F.struct(F.lit(0).alias("run"), F.lit(0).alias("in_place"))
    n_matched = F.when(
        start >= 0, F.aggregate(word_matches, initial_acc, accumulate_matches).in_place
    )
    verified = candidates.filter(n_matched >= F.col("needed"))
    span_cols = start.alias("start"), (start + length).alias("stop")
    return verified.select("row_key", "passage", *span_cols).distinct()


def _join_matched_items(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Join each document's distinct matched passages to the benchmark items that contain them.

    Passages are weighted by their join output size, so those shared by many items are salted sooner.
    """
    doc_passages = matches.select("row_key", "passage").distinct()
    passage_items = items.select("passage", "item_id").distinct()
    item_counts = passage_items.groupBy("passage").agg(F.count("*").alias("items"))
    passage_counts = (
        doc_passages.groupBy("passage").count().join(item_counts, "passage")
    )
    key_weights = passage_counts.select(
        "passage", (F.col("count") * F.col("items")).alias("rows")
    )
    return salted_join(
        doc_passages,
        passage_items,
        ["passage"],
        spread_by="row_key",
        census=key_weights,
        weight="rows",
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by each document's matches, counting overlaps once."""
    doc_window = Window.partitionBy("row_key").orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("stop") - F.greatest("start", max_previous_stop), F.lit(0)
    )
    increments = matches.select("row_key", new_words.alias("new_words"))
    return increments.groupBy("row_key").agg(F.sum("new_words").alias("n_hit"))


def _broadcast_shingle_bitmap(shingles: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the hash buckets containing a ``shingle``, capped at ``MAX_BITMAP_BITS``."""
    n_bits = min(1 << (256 * shingles.count() + 64).bit_length(), MAX_BITMAP_BITS)
    bucket = F.col("shingle").bitwiseAND(n_bits - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bucket % 64).cast("int")
    )
    nonzero_blocks = (
        shingles.groupBy(F.shiftright(bucket, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _hash_shingles(words: batches.WordBatch) -> dict[int, np.ndarray]:
    """Hash the shingle starting at each word for every width, ignoring text boundaries."""
    vocabulary, codes = words.distinct()
    word_hashes = batches.hash_values(vocabulary)[codes]
    hashes_by_width = {}
    combined_hashes = np.zeros_like(word_hashes)
    for width in range(1, SHINGLE_WORDS + 1):
        combined_hashes = combined_hashes * _HASH_MULTIPLIER + np.roll(
            word_hashes, 1 - width
        )
        hashes_by_width[width] = combined_hashes.view(np.int64)
    return hashes_by_width


def _filter_shingles(
    words: batches.WordBatch, bitmap: np.ndarray, widths: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hashes, text indexes and first-word indexes of shingles that pass the bitmap filter."""
    hashes_by_width = _hash_shingles(words)
    for width in widths:
        bucket = hashes_by_width[width] & (8 * len(bitmap) - 1)
        first_word = np.flatnonzero(
            bitmap[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1
        )
        text_index = np.searchsorted(words.bounds, first_word, side="right") - 1
        in_bounds = np.flatnonzero(first_word + width <= words.bounds[text_index + 1])
        for offset in range(0, len(in_bounds), batches.ROWS_PER_BATCH):
            chunk = in_bounds[offset : offset + batches.ROWS_PER_BATCH]
            yield hashes_by_width[width][first_word[chunk]], text_index[
                chunk
            ], first_word[chunk]


def _build_window_batches(
    window_words: int, items: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_size(items, batches.MEGABYTE):
        words = batches.split_words(batch["text"], _WORD_SEPARATORS)
        n_words = np.diff(words.bounds)
        lengths = np.minimum(n_words, window_words)
        for width, hashes in _hash_shingles(words).items():
            n_windows = (n_words - lengths + 1) * (
                np.minimum(lengths, SHINGLE_WORDS) == width
            )
            item_index = batches.owners(batches.lengths_to_offsets(n_windows))
            first_word = batches.concat_ranges(words.bounds[:-1], n_windows)
            n_shingles = lengths[item_index] - width + 1
            shingles = hashes[batches.concat_ranges(first_word, n_shingles)]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_index),
                    "passage": _to_string_array(
                        words.phrases(first_word, first_word + lengths[item_index])
                    ),
                    "width": np.full(len(item_index), width),
                    "shingles": pa.ListArray.from_arrays(
                        batches.lengths_to_offsets(n_shingles), shingles
                    ),
                }
            )


def _count_shingle_batches(
    bitmap: Broadcast, widths: list[int], docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_size(docs, 4 * batches.MEGABYTE):
        words = batches.split_words(batch["text"], _WORD_SEPARATORS)
        for shingles, _, _ in _filter_shingles(words, bitmap.value, widths):
            unique_shingles, frequency = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": unique_shingles, "frequency": frequency})


def _build_probe_batches(
    bitmap: Broadcast,
    widths: list[int],
    window_words: int,
    docs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit a null-shingle row per document, plus a row per candidate shingle with its context."""
    column_names = [
        "row_key",
        "n_words",
        "shingle",
        "position",
        "context_start",
        "context",
    ]
    for batch in batches.rebatch_by_size(docs, 4 * batches.MEGABYTE):
        words = batches.split_words(batch["text"], _WORD_SEPARATORS)
        keys = batch["row_key"]
        n_words = np.diff(words.bounds)
        nulls = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            [keys, n_words, nulls, nulls, nulls, nulls.cast("string")], column_names
        )
        for shingles, doc_index, first_word in _filter_shingles(
            words, bitmap.value, widths
        ):
            doc_start = words.bounds[doc_index]
            start = np.maximum(first_word - window_words + 1, doc_start)
            stop = np.minimum(first_word + window_words, words.bounds[doc_index + 1])
            context_cols = [
                first_word - doc_start,
                start - doc_start,
                _to_string_array(words.phrases(start, stop)),
            ]
            yield pa.record_batch(
                [keys.take(doc_index), n_words[doc_index], shingles, *context_cols],
                column_names,
            )


def _to_string_array(phrases: Iterator[bytes]) -> pa.Array:
    return pa.array(phrases, pa.binary()).view(pa.string())

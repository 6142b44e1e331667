"""Group turns into conversations, split into parts of bounded size.

Nearly every conversation fits in a single *part*. One that exceeds any model's context window, for
example because a logger gave a third of all turns the same id, is range-partitioned across tasks
and split at turn boundaries. Each part records the position of its first token, so no data is lost
and no single row has to hold an oversized conversation.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from milemarker.functions.arithmetic import integer_divide
from milemarker.llm.batches import rows_to_batches, batches_to_rows
from milemarker.llm.chat_template import (
    MAX_MARKER_TOKENS,
    MAX_TOKENS_PER_BYTE,
    ChatTokenizer,
    Turn,
)
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.joins import salted_join
from milemarker.operators.ranking import add_running_total

TOKENS_PER_PART = 131_072


def split_conversations(
    turns_df: DataFrame, model: bytes, tokens_per_part: int = TOKENS_PER_PART
) -> DataFrame:
    """Split conversations into parts and return a materialized DataFrame with one row per part.

    Each row has ``conv_id``, ``first_position``, ``is_last`` and the ordered ``turns`` that start
    in the same range of ``tokens_per_part`` positions. Its ``history`` is a 128-bit digest of all
    preceding turns, or null if there are none.
    """
    scratch = ScratchStorage(turns_df.sparkSession, "conversations")
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in Turn._fields
    )
    message = F.struct(role.alias("role"), text.alias("text")).alias("said")
    num_bytes = F.octet_length(role).cast("long") + F.octet_length(text)
    entries_df = turns_df.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", message).alias(
            "entry"
        ),
        (MAX_TOKENS_PER_BYTE * num_bytes + MAX_MARKER_TOKENS).alias("most_tokens"),
    )
    sizes_df = entries_df.groupBy("conversation").agg(
        F.sum("most_tokens").alias("most_tokens")
    )
    oversized_df = scratch.store(
        sizes_df.where(F.col("most_tokens") > tokens_per_part).select("conversation")
    )
    if oversized_df.isEmpty():
        parts_df = _build_single_parts(entries_df)
    else:
        token_counts_df = _with_token_counts(
            entries_df.join(oversized_df, "conversation", "left_semi"), model
        )
        split_df = _split_into_parts(scratch.store(token_counts_df), tokens_per_part)
        parts_df = _build_single_parts(
            entries_df.join(oversized_df, "conversation", "left_anti")
        ).unionByName(split_df)
    parts_df = scratch.store(parts_df)
    scratch.keep_only(parts_df)
    return parts_df


def aggregate_parts(
    parts_df: DataFrame,
    counts: Mapping[str, Column],
    texts: Mapping[str, Column],
    joined: Sequence[str] = (),
) -> DataFrame:
    """Aggregate parts by ``conv_id``, summing ``counts`` and hashing ``texts`` with SHA-256.

    Single-part conversations are hashed without a shuffle. SHA-256 must be computed sequentially,
    so multi-part conversations stream in order through one task, which holds only a few parts in
    memory at a time. The ``joined`` columns are short strings that are concatenated in order.
    """
    is_single_part = (F.col("first_position") == 0) & F.col("is_last")
    projected_df = parts_df.select(
        "conv_id",
        "first_position",
        "is_last",
        *joined,
        *(count.cast("long").alias(name) for name, count in counts.items()),
        *(
            F.when(is_single_part, F.sha2(text, 256)).otherwise(text).alias(name)
            for name, text in texts.items()
        ),
    )
    projected_df = ScratchStorage(parts_df.sparkSession, "digests").store(projected_df)
    single_part_df = projected_df.where(is_single_part).select(
        "conv_id", *counts, *joined, *texts
    )
    multi_part_df = projected_df.where(~is_single_part).repartition("conv_id")
    sorted_df = multi_part_df.sortWithinPartitions("conv_id", "first_position")
    schema = to_arrow_schema(single_part_df.schema)
    summarize_partition = partial(
        _summarize_batches, list(counts), list(texts), joined, schema
    )
    return single_part_df.union(
        sorted_df.mapInArrow(summarize_partition, single_part_df.schema)
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_list("entry"))["said"].alias("turns")


def _build_single_parts(entries_df: DataFrame) -> DataFrame:
    """Build one part per conversation, for conversations known to fit in a single part."""
    conversations_df = entries_df.groupBy(
        F.col("conversation.conv_id").alias("conv_id")
    ).agg(_collect_sorted_turns())
    return conversations_df.withColumns(
        {
            "first_position": F.lit(0).cast("long"),
            "is_last": F.lit(True),
            "history": F.lit(None).cast("array<long>"),
        }
    )


def _with_token_counts(entries_df: DataFrame, model: bytes) -> DataFrame:
    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ChatTokenizer(model)
        for batch in batches:
            encoded = (
                tokenizer.encode(Turn(**message.as_py()), first=False)
                for message in batch
            )
            yield pa.array((len(tokens) for tokens, _ in encoded), pa.int64())

    # The source partition id is a tiebreaker that lets the sort spread duplicate turns over tasks.
    return entries_df.withColumns(
        {"n_tokens": count_tokens("entry.said"), "origin": F.spark_partition_id()}
    )


def _split_into_parts(token_counts_df: DataFrame, tokens_per_part: int) -> DataFrame:
    """Split conversations of any length into parts using one global running total of tokens."""
    running_total_df = add_running_total(
        token_counts_df, "n_tokens", ["conversation", "entry", "origin"]
    )
    end_offset = F.col("running_total")
    start_offset = end_offset - F.col("n_tokens")
    bounds_df = running_total_df.groupBy("conversation").agg(
        F.min(start_offset).alias("start"), F.max(end_offset).alias("end")
    )
    # The BOS token belongs to the first turn and shifts every later turn by one position.
    position = (
        start_offset - F.col("start") + (start_offset > F.col("start")).cast("long")
    )
    with_bounds_df = salted_join(
        running_total_df, bounds_df, ["conversation"], spread_by="running_total"
    )
    grouped_by_part = with_bounds_df.groupBy(
        "conversation", integer_divide(position, tokens_per_part).alias("part")
    )
    hash_exprs = {
        f"half{n}": F.bit_xor(F.xxhash64(F.lit(n), position, "entry.said"))
        for n in (0, 1)
    }
    preceding_window = Window.partitionBy("conversation").orderBy("part")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    digest = F.array(*(F.bit_xor(name).over(preceding_window) for name in hash_exprs))
    history_df = grouped_by_part.agg(
        *(expr.alias(name) for name, expr in hash_exprs.items())
    ).select("conversation", "part", F.when(F.col("part") > 0, digest).alias("history"))
    parts_df = grouped_by_part.agg(
        F.min(position).alias("first_position"),
        F.bool_or(end_offset == F.col("end")).alias("is_last"),
        _collect_sorted_turns(),
    )
    return parts_df.join(history_df, ["conversation", "part"]).select(
        "conversation.conv_id", "first_position", "is_last", "history", "turns"
    )


def _summarize_batches(
    counts: Sequence[str],
    texts: Sequence[str],
    joined: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def summarize_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        sums = dict.fromkeys(counts, 0)
        digests = {name: hashlib.sha256() for name in texts}
        fragments = {name: [] for name in joined}
        for part in parts:
            for name in counts:
                sums[name] += part[name]
            for name in texts:
                digests[name].update(part[name].encode())
            for name in joined:
                fragments[name].append(part[name])
        return {
            "conv_id": conv_id,
            **sums,
            **{name: digests[name].hexdigest() for name in texts},
            **{name: "".join(fragments[name]) for name in joined},
        }

    conversations = groupby(batches_to_rows(batches), itemgetter("conv_id"))
    return rows_to_batches(
        (summarize_conversation(conv_id, parts) for conv_id, parts in conversations),
        schema,
    )

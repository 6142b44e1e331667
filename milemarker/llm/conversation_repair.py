"""Repair conversations into an optional system turn followed by alternating user and assistant turns.

Faults are detected with DataFrame functions. Only a conversation's shape (one letter per row) is
passed to ``edit_weights`` to find the minimum-cost edits, so the text never leaves the JVM.

Nearly every conversation fits in one *part* and needs one shuffle. Longer ones are range-sorted and
split into parts, each of which independently computes its best transition between every pair of
states. A shortest-path pass over these small summaries then assigns each part its start and end
state, so the result is identical to repairing the unsplit conversation.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from milemarker.functions.arithmetic import integer_divide
from milemarker.functions.columns import case_when, null_as_false, make_struct
from milemarker.llm import edit_weights
from milemarker.llm.batches import rows_to_batches, batches_to_rows
from milemarker.llm.edit_weights import (
    DOOMED,
    FINAL_STATE,
    NOTHING,
    OTHER_ROLE,
    NUM_RANKS,
)
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.ranking import add_running_total

FAULT_TYPES = ("blank", "duplicate", "truncated")
TURNS_PER_PART = 1024

# When sizing a part, a long turn counts as one extra turn per this many bytes.
_TURN_BYTES = 4096
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PART_KEY = ["conversation", "part"]
_SINGLE_PART_DEFAULTS = {
    "first_position": 0,
    "first_turn": 0,
    "entry": NOTHING,
    "goal": FINAL_STATE,
}

_TURN_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_EDITS_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("entry", "goal", "weight", "turns"), pa.int64()))
)


def repair_conversations(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Validate and repair rows of ``conv_id``, ``turn``, ``role`` and ``text``; return one row per part.

    A row's fault is the first that applies of ``blank`` (whitespace only), ``duplicate`` (same role
    and text as an earlier row) and ``truncated`` (no closing ``.``, ``!`` or ``?``). Each part
    reports counts of these faults, of ``gaps`` in its turn numbers and of ``illegal`` role
    transitions. Roles are compared by their first letter.

    Keeping a row costs 0, reassigning it to the expected role 3, deleting it 4 and inserting an
    empty turn 3. Blank and duplicate rows must be deleted, and retaining a truncated row costs an
    extra 3. Each part has the minimum edit ``cost``, the edits' initials as ``audit`` (ties are
    broken alphabetically) and the repaired ``turns``, numbered from 0. A conversation with more
    than ``part_turns`` rows is split into parts ordered by ``first_position``, the final one
    flagged ``is_last``. Sum their counts and concatenate their audits for the whole conversation.

    A null role or text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is
    never truncated. Rows with a null ``conv_id`` form one conversation. Null turn numbers sort
    first, ties are broken by role and text, and a repeated row counts as a duplicate. Other columns
    are ignored regardless of name, and empty input produces no parts.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    n_bytes = F.octet_length(role).cast("long") + F.octet_length(text)
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        make_struct(conv_id=F.col("conv_id").cast("long")).alias("conversation"),
        make_struct(
            turn=F.col("turn").cast("long"), said=make_struct(role=role, text=text)
        ).alias("row"),
        (integer_divide(n_bytes, _TURN_BYTES) + 1).alias("size"),
    )
    scratch = ScratchStorage(turns.sparkSession, "repair")
    sizes = rows.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized = scratch.store(
        sizes.where(F.col("size") > part_turns).select("conversation")
    )
    if oversized.isEmpty():
        return _repair_parts(_build_single_parts(rows))
    split_parts = _split_into_parts(
        rows.join(oversized, "conversation", "left_semi"), part_turns, scratch
    )
    return _repair_parts(
        _build_single_parts(
            rows.join(oversized, "conversation", "left_anti")
        ).unionByName(split_parts)
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired parts into one row per turn, with the same columns as the input table."""
    return parts.select("conv_id", F.inline("turns"))


def _collect_sorted_rows() -> Column:
    return F.sort_array(F.collect_list("row")).alias("rows")


def _build_single_parts(rows: DataFrame) -> DataFrame:
    """Build one part per conversation, for conversations known to fit in a single part."""
    is_first = F.transform(
        "said", lambda message, index: F.array_position("said", message) > index
    )
    previous = _row_header(F.get("rows", -1)).alias("previous")
    return (
        rows.groupBy("conversation")
        .agg(_collect_sorted_rows())
        .withColumn("said", F.col("rows.said"))
        .select("conversation", "rows", _detect_faults(is_first), previous)
        .withColumns(
            {
                name: F.lit(value).cast("long")
                for name, value in _SINGLE_PART_DEFAULTS.items()
            }
        )
    )


def _split_into_parts(
    rows: DataFrame, part_turns: int, scratch: ScratchStorage
) -> DataFrame:
    """Split conversations of any length into parts, each with the context it needs from the others."""
    # Salt the sort key with the source partition id so identical rows can spread across tasks.
    salted = scratch.store(rows.withColumn("origin", F.spark_partition_id()))
    with_totals = add_running_total(salted, "size", ["conversation", "row", "origin"])
    part = integer_divide(F.col("running_total") - 1, part_turns).alias("part")
    grouped = scratch.store(
        with_totals.groupBy("conversation", part).agg(_collect_sorted_rows())
    )
    scratch.discard(salted)
    with_first_occurrences = grouped.join(
        _find_first_occurrences(grouped), _PART_KEY, "left"
    )
    is_first = F.transform(
        "rows", lambda _, index: null_as_false(F.array_contains("firsts", index))
    )
    parts = scratch.store(
        with_first_occurrences.select(*_PART_KEY, "rows", _detect_faults(is_first))
    )
    scratch.discard(grouped)

    @F.arrow_udf(from_arrow_type(_TRANSITIONS_TYPE))
    def compute_transitions(shapes: pa.Array) -> pa.Array:
        return pa.array(
            map(edit_weights.crossings, shapes.to_pylist()), _TRANSITIONS_TYPE
        )

    summaries = parts.select(
        *_PART_KEY,
        F.size("rows").alias("n_rows"),
        _row_header(F.element_at("rows", -1)).alias("last"),
        compute_transitions(_encode_shape()).alias("ways"),
    )
    part_window = Window.partitionBy("conversation").orderBy("part")
    transition = F.col("ways")[0]

    def sum_preceding(count: Column) -> Column:
        return F.sum(count).over(part_window) - count

    best_transitions = _scan_summaries(
        summaries.repartition("conversation"), F.desc("part"), _select_best_transitions
    )
    context = _scan_summaries(best_transitions, F.asc("part"), _trace_best_path).select(
        *_PART_KEY,
        F.lag("last").over(part_window).alias("previous"),
        sum_preceding(F.col("n_rows")).alias("first_position"),
        sum_preceding(transition["turns"]).alias("first_turn"),
        transition["entry"].alias("entry"),
        transition["goal"].alias("goal"),
    )
    return parts.join(context, _PART_KEY).drop("part")


def _find_first_occurrences(parts: DataFrame) -> DataFrame:
    """Return each part's ``firsts``: indexes of rows whose role and text are new to the conversation."""
    digest = F.array(*(F.sha2(f"row.said.{name}", 256) for name in ("role", "text")))
    return (
        parts.select(*_PART_KEY, F.posexplode("rows").alias("index", "row"))
        .groupBy("conversation", digest)
        .agg(F.min(F.struct("part", "index")).alias("first"))
        .groupBy("conversation", "first.part")
        .agg(F.collect_list("first.index").alias("firsts"))
    )


def _scan_summaries(
    summaries: DataFrame, order: Column, scan_fn: Callable
) -> DataFrame:
    """Apply ``scan_fn`` to each conversation's sorted summaries, which must be in one partition."""
    schema = to_arrow_schema(summaries.schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(batches_to_rows(batches), itemgetter("conversation"))
        return rows_to_batches(
            (part for _, parts in conversations for part in scan_fn(parts)), schema
        )

    sorted_summaries = summaries.sortWithinPartitions("conversation", order)
    return sorted_summaries.mapInArrow(scan_partition, summaries.schema)


def _select_best_transitions(last_to_first: Iterator[dict]) -> Iterator[dict]:
    """For each part and entry state, keep the transition minimizing the total weight to the end."""
    suffix_weights = {FINAL_STATE: 0}
    for part in last_to_first:
        feasible = (
            transition
            for transition in part["ways"]
            if transition["goal"] in suffix_weights
        )
        weighted = (
            (transition["weight"] + suffix_weights[transition["goal"]], transition)
            for transition in feasible
        )
        best = {
            transition["entry"]: (weight, transition)
            for weight, transition in sorted(weighted, reverse=True)
        }
        suffix_weights = {
            entry: weight - weight % NUM_RANKS for entry, (weight, _) in best.items()
        }
        yield part | {"ways": [transition for _, transition in best.values()]}


def _trace_best_path(first_to_last: Iterator[dict]) -> Iterator[dict]:
    state = NOTHING
    for part in first_to_last:
        (transition,) = (
            candidate for candidate in part["ways"] if candidate["entry"] == state
        )
        state = transition["goal"]
        yield part | {"ways": [transition]}


def _row_header(row: Column) -> Column:
    """Return a row's turn number and role initial, which are needed to validate the next row."""
    return make_struct(turn=row["turn"], initial=F.substring(row["said"]["role"], 1, 1))


def _detect_faults(first_occurrence_flags: Column) -> Column:
    def classify_fault(text: Column, is_first: Column) -> Column:
        checks = (
            text.rlike(f"[^{_WHITESPACE_CHARS}]"),
            is_first,
            text.rlike(rf"[.!?][{_WHITESPACE_CHARS}]*+\z"),
        )
        return case_when((~passed, name) for passed, name in zip(checks, FAULT_TYPES))

    return F.zip_with("rows.said.text", first_occurrence_flags, classify_fault).alias(
        "faults"
    )


def _encode_shape() -> Column:
    def encode_row(row: Column, fault: Column) -> Column:
        initial = _row_header(row)["initial"]
        role = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        return case_when(
            [(fault.isNull(), role), (fault == "truncated", F.upper(role))], DOOMED
        )

    return F.array_join(F.zip_with("rows", "faults", encode_row), "")


def _repair_parts(parts: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_EDITS_TYPE))
    def compute_edits(shapes: pa.Array, entries: pa.Array, goals: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (shapes, entries, goals))
        return pa.array(map(edit_weights.cheapest_edits, *columns), _EDITS_TYPE)

    def sum_adjacent_pairs(count_fn: Callable[[Column, Column], Column]) -> Column:
        counts = F.zip_with(
            F.array_prepend("headings", F.col("previous")), "headings", count_fn
        )
        return F.aggregate(
            F.array_compact(counts), F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_missing_turns(previous: Column, current: Column) -> Column:
        return F.greatest(current["turn"] - previous["turn"] - 1, F.lit(0))

    def flag_invalid_transition(previous: Column, current: Column) -> Column:
        return (
            ~F.concat(previous["initial"], current["initial"]).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).cast("int")

    def count_faults(fault_type: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    def build_repaired_turn(turn: Column, index: Column) -> Column:
        message = F.get("rows", turn["source"])["said"]
        return make_struct(
            turn=F.col("first_turn") + index,
            role=F.coalesce(turn["role"], message["role"]),
            text=F.coalesce(message["text"], F.lit("")),
        )

    derived_cols = {
        "headings": F.transform("rows", _row_header),
        "edits": compute_edits(_encode_shape(), "entry", "goal"),
    }
    return parts.withColumns(derived_cols).select(
        "conversation.conv_id",
        "first_position",
        (F.col("goal") == FINAL_STATE).alias("is_last"),
        sum_adjacent_pairs(count_missing_turns).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        sum_adjacent_pairs(flag_invalid_transition).alias("illegal"),
        "edits.cost",
        "edits.audit",
        F.transform("edits.turns", build_repaired_turn).alias("turns"),
    )

"""Tests for conversation repair against a brute-force reference. All turns are synthetic."""

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from milemarker.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from milemarker.llm.edit_weights import cheapest_edits
from milemarker.llm.queries import compute_repair_digests
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import row_multiset, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"


def brute_force_repair(
    turns: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Search all edit sequences for the minimum-cost valid repair, with ties broken by audit."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((4, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty, text = 3 * bool(faults[position]), turns[position][1]
                edits.append((penalty, "K", 1, [turns[position]]))
                edits += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, emitted in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def expected_digest(rows: list[tuple]) -> tuple:
    """Return expected ``compute_repair_digests`` output for a conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    turns = [row[2:] for row in sorted_rows]
    turn_numbers = {n for has_number, n, *_ in sorted_rows if has_number}

    def detect_fault(index: int, text: str) -> str | None:
        if not text.strip(WHITESPACE):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    faults = [detect_fault(index, text) for index, (_, text) in enumerate(turns)]
    cost, audit, repaired = brute_force_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def test_cheapest_edits_matches_brute_force_on_all_short_sequences():
    fault_by_symbol = {
        "x": "blank",
        "U": "truncated",
        "A": "truncated",
        "S": "truncated",
    }
    for sequence in (
        symbols for length in range(5) for symbols in product("suaoSUAx", repeat=length)
    ):
        cost, audit, _ = brute_force_repair(
            [(symbol.lower(), "") for symbol in sequence],
            list(map(fault_by_symbol.get, sequence)),
        )
        actual = cheapest_edits("".join(sequence))
        assert (actual["cost"], actual["audit"]) == (cost, audit), sequence


def test_repairs_conversation_with_multiple_faults(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Locked?"),
        (1, 1, "user", "Locked?"),
        (1, 4, "user", "Yes.\n"),
        (1, 5, "assistant", " \t"),
        (1, 6, "usher", "Thank y"),
        (1, 7, "assistant", "Welcome!"),
    ]
    parts = repair_conversations(
        with_conflicting_columns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    )
    assert parts.drop("turns").collect() == [(1, 0, True, 2, 1, 1, 1, 2, 14, "KKDRDKK")]
    assert [row[1:] for row in explode_repaired_turns(parts).collect()] == [
        (0, "system", "Be brief."),
        (1, "user", "Locked?"),
        (2, "assistant", "Yes.\n"),
        (3, "usher", "Thank y"),
        (4, "assistant", "Welcome!"),
    ]


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_edge_case_repairs_match_reference_regardless_of_part_size(spark, part_turns):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 3 + ["system", "tool", "User", "", None]
    edge_case_texts = [None, "", " \x0b", "\xa0", "ok.", "ok", "🚗?\r\n", "a. b"]

    def generate_conversation(n_turns: int) -> list[tuple]:
        unique_texts = [f"Turn {n}{rng.choice('...!,')}" for n in range(n_turns)]
        turn_numbers = [None, *range(-2, n_turns)]
        return [
            (
                rng.choice(turn_numbers),
                rng.choice(roles),
                rng.choice([text, text, rng.choice(edge_case_texts)]),
            )
            for text in unique_texts
        ]

    conversations = {n: generate_conversation(n % 12) for n in range(120)} | {
        None: generate_conversation(9),
        -1: generate_conversation(150),
    }
    conversations[-2] = [(0, "user", "long " * 600_000 + "?")] * 2
    conversations[-3] = [(n, "user", " ") for n in range(7)] + [(7, "system", "Late.")]
    turns = create_local_dataframe(
        spark,
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
        TURNS_SCHEMA,
    )
    conv_ids = create_local_dataframe(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )

    actual = compute_repair_digests(
        with_conflicting_columns(turns), conv_ids, part_turns=part_turns
    ).collect()

    assert len(actual) == len(conversations)
    assert {row[0]: row[1:] for row in actual} == {
        conv_id: expected_digest(rows) for conv_id, rows in conversations.items()
    }


def test_long_valid_conversation_is_unchanged_and_split_into_bounded_parts(spark):
    role = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(6000, numPartitions=3).select(
        F.lit(7), "id", role, F.format_string("Turn %d.", "id")
    )
    turns = turns.toDF("conv_id", "turn", "role", "text")
    parts = repair_conversations(turns).checkpoint()
    assert parts.agg(F.max(F.size("turns")), F.sum("cost")).first() == (1024, 0)
    assert row_multiset(explode_repaired_turns(parts), "*") == row_multiset(turns, "*")


def test_empty_input_produces_no_parts(spark):
    assert (
        repair_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA)).collect()
        == []
    )

"""Round-trip tests for chat trees. All conversations are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milemarker.llm import chat_template
from milemarker.llm.chat_template import (
    ChatTokenizer,
    Turn,
    escape,
    parse_conversation,
    unescape,
)
from milemarker.llm.chat_trees import build_trees, get_part_links, decode_conversations
from milemarker.llm.queries import compute_chat_digests
from milemarker.llm.tables import tokenizer_file
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import prose, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TOKENS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "&#91;",
    "&",
    "#",
    "[",
    "▁",
    " ",
    "\n",
    "a",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer(model):
    return ChatTokenizer(model.read_bytes())


@pytest.fixture
def in_one_task(spark):
    """Enable AQE partition coalescing so that trees are split only by their size limits."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


def table(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows[::-1], TURNS_SCHEMA)
    )


@given(st.lists(st.sampled_from(ADVERSARIAL_TOKENS)).map("".join) | st.text())
def test_text_and_role_cannot_inject_turns(tokenizer, text):
    assert unescape(escape(text)) == text
    turns = [Turn("user", text), Turn("assistant", text), Turn(text, text)]
    tokens = [
        token for turn in turns for token in tokenizer.encode(turn, turn is turns[0])[0]
    ]
    assert parse_conversation(tokenizer.decode(tokens)) == turns


@given(st.lists(st.sampled_from([*ADVERSARIAL_TOKENS, "&#"])).map("".join) | st.text())
def test_turn_token_count_is_within_upper_bound(tokenizer, text):
    tokens, _ = tokenizer.encode(Turn(text, text), first=True)
    max_content_tokens = chat_template.MAX_TOKENS_PER_BYTE * 2 * len(text.encode())
    assert len(tokens) <= max_content_tokens + chat_template.MAX_MARKER_TOKENS


@pytest.mark.usefixtures("in_one_task")
def test_shared_prefixes_are_deduplicated_and_paths_match_standalone_encoding(
    spark, model, tokenizer
):
    system = Turn("system", "Be brief.")
    question = Turn("user", "Is the car locked?")
    yes = Turn("assistant", "Yes.")
    no = Turn("assistant", "No.")
    thanks = Turn("user", "Thanks")
    conversations = {
        1: [system, question, yes, thanks],
        2: [system, question, no, thanks],
        3: [system, question],
        4: [system, question, no, thanks],
        5: [question],
    }
    (tree,) = build_trees(table(spark, conversations), model).collect()

    assert sorted(node.uses for node in tree.nodes) == [1, 1, 1, 2, 2, 4, 4]
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.end for node in tree.nodes[:-1]),
    ]
    for conv_id, *_, last_node in tree.conversations:
        spans = [*tree.nodes[last_node].ancestors, tree.nodes[last_node]]
        path_indices = [i for span in spans for i in range(span.start, span.end)]
        expected = [
            tokenizer.encode(turn, n == 0)
            for n, turn in enumerate(conversations[conv_id])
        ]
        assert [tree.token_ids[i] for i in path_indices] == [
            t for tokens, _ in expected for t in tokens
        ]
        assert [tree.loss_mask[i] for i in path_indices] == [
            m for _, mask in expected for m in mask
        ]
        assert [tree.position_ids[i] for i in path_indices] == list(
            range(len(path_indices))
        )


@pytest.mark.usefixtures("in_one_task")
@pytest.mark.parametrize("part_tokens", [10_000, 30])
def test_nodes_match_reference_trie_and_links_cover_all_ancestors(
    spark, model, tokenizer, part_tokens
):
    rng = random.Random(4)
    turn_pool = [Turn("user", "a"), Turn("user", "b"), Turn("assistant", "a")]
    conversations = {
        n: rng.choices(turn_pool, [8, 1, 1], k=rng.randint(1, 12)) for n in range(60)
    }
    trie = Counter(
        tuple(turns[: n + 1])
        for turns in conversations.values()
        for n in range(len(turns))
    )

    def encode_turns(turns) -> tuple[int, ...]:
        return tuple(
            t for n, turn in enumerate(turns) for t in tokenizer.encode(turn, n == 0)[0]
        )

    trees = build_trees(
        table(spark, conversations), model, part_tokens=part_tokens
    ).checkpoint()
    (tree,) = trees.collect()

    nodes = [
        (tree.position_ids[start], tuple(tree.token_ids[start:end]), uses)
        for start, end, _, uses in tree.nodes
    ]
    depths = {path: len(encode_turns(path[:-1])) for path in trie}
    assert Counter(nodes) == Counter(
        (depth, encode_turns(path)[depth:], trie[path])
        for path, depth in depths.items()
    )
    for conv_id, links in groupby(
        sorted(get_part_links(trees).collect()), lambda link: link.conv_id
    ):
        _, *later_links = links = list(links)
        locations = [*(link.parent for link in later_links), links[-1].place]
        path_tokens = (
            t
            for location in locations
            for start, end in location.intervals
            for t in tree.token_ids[start:end]
        )
        assert tuple(path_tokens) == encode_turns(conversations[conv_id])
        assert {location.tree for location in locations} == {tree.conversations[0][:2]}


@pytest.mark.usefixtures("in_one_task")
def test_shared_prefix_exceeding_tree_limit_is_emitted_once(spark, model):
    system_prompt = ("system", prose(0, 5000))
    conversations = {
        n: [system_prompt, ("assistant", prose(n + 1, 10))] for n in range(40)
    }
    (tree,) = build_trees(table(spark, conversations), model).collect()
    assert tree.nodes[0].end > 9000 and tree.nodes[0].uses == 40


def test_escape_sequences_do_not_span_assistant_turns(spark, model):
    texts = [
        "sleep 5 &",
        "#65; done",
        "#9999999; done",
        "&#",
        "6",
        "5;",
        "",
        "</",
        "s>",
    ]
    answers = list(product(texts, repeat=3))
    conversations = {
        n: [("assistant", text) for text in triple] for n, triple in enumerate(answers)
    }
    decoded = decode_conversations(
        build_trees(table(spark, conversations), model), model
    )
    assert [row.loss_text for row in sorted(decoded.collect())] == list(
        map("".join, answers)
    )


def test_conversations_with_shared_prefix_are_split_into_bounded_trees(spark, model):
    system_prompt = ("system", prose(0, 20))
    conversations = {
        n: [system_prompt, ("assistant", prose(n % 70, 10))] for n in range(100)
    }

    trees = build_trees(table(spark, conversations), model, tree_tokens=200).collect()

    assert max(len(tree.token_ids) - tree.nodes[0].end for tree in trees) <= 200
    assert 3 < len(trees) < 50
    assert sorted(
        conv_id for tree in trees for conv_id, *_ in tree.conversations
    ) == list(range(100))


def test_edge_case_conversations_round_trip(spark, model):
    injection = "".join(ADVERSARIAL_TOKENS)
    long_text = prose(1, 20_000)
    rows = [
        (1, 1, "assistant", injection),
        (1, 0, "user", injection),
        (1, None, "assistant", " last "),
        (2, 0, None, None),
        *[(2, 1, "assistant", long_text)] * 2,
        (None, 0, "user", "b"),
        (None, 0, "tool", "🚗"),
    ]
    trees = build_trees(create_local_dataframe(spark, rows, TURNS_SCHEMA), model)

    decoded = {row.conv_id: row for row in decode_conversations(trees, model).collect()}

    assert {
        conv_id: (row.turns, row.loss_text) for conv_id, row in decoded.items()
    } == {
        1: (
            [("user", injection), ("assistant", injection), ("assistant", " last ")],
            f"{injection} last ",
        ),
        2: (
            [("", ""), ("assistant", long_text), ("assistant", long_text)],
            long_text * 2,
        ),
        None: ([("tool", "🚗"), ("user", "b")], ""),
    }
    assert decoded[None].formatted == "<s>[ROLE]tool[TEXT]🚗[/ROLE][INST]b[/INST]"
    assert decoded[1].formatted.count("[INST]") == 1


def test_long_conversation_is_split_into_bounded_parts(spark, model, tokenizer):
    rows = [(7, n % 3, "assistant", prose(n % 150, 8)) for n in range(200)]
    conversation = [Turn(role, text) for _, _, role, text in sorted(rows)]
    token_counts = [
        len(tokenizer.encode(turn, n == 0)[0]) for n, turn in enumerate(conversation)
    ]
    part_groups = groupby(
        zip(accumulate(token_counts, initial=0), conversation),
        lambda pair: pair[0] // 500,
    )
    expected = [tuple(zip(*group)) for _, group in part_groups]
    turns = create_local_dataframe(
        spark, [*rows, (8, 0, "user", "short")], TURNS_SCHEMA
    )

    trees = build_trees(turns, model, tree_tokens=500, part_tokens=500)
    *parts, short = (
        decode_conversations(trees, model)
        .orderBy("conv_id", "first_position")
        .collect()
    )

    assert [(part.first_position, part.turns) for part in parts] == [
        (positions[0], list(part_turns)) for positions, part_turns in expected
    ]
    assert [part.is_last for part in parts] == [False] * (len(parts) - 1) + [True]
    assert (short.first_position, short.is_last, short.turns) == (
        0,
        True,
        [("user", "short")],
    )
    assert trees.agg(F.max(F.size("token_ids"))).first()[0] < 500 + max(token_counts)


def test_digests_cover_all_parts_in_order(spark):
    long_conversation = [
        (("user", "assistant")[n % 2], f"{prose(n % 4, 9)} </s>🚗") for n in range(40)
    ]
    conversations = {
        1: long_conversation,
        2: long_conversation,
        None: long_conversation[1:],
        3: long_conversation[:2],
        4: [("user", "")],
    }

    def compute_expected_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        role_markers = {"user": "[INST][/INST]", "assistant": "[ANSWER]</s>"}
        formatted_length = len("<s>") + sum(
            len(role_markers[role] + escape(text)) for role, text in turns
        )
        return len(turns), transcript_hash, len(loss_text), loss_hash, formatted_length

    actual = compute_chat_digests(
        table(spark, conversations), part_tokens=200
    ).collect()

    assert len(actual) == len(conversations)
    assert {row.conv_id: row[1:] for row in actual} == {
        conv_id: compute_expected_digests(turns)
        for conv_id, turns in conversations.items()
    }


def test_invalid_utf8_bytes_are_replaced(spark, model):
    invalid_utf8 = F.unhex(F.lit("61FF")).cast("string")
    turns = table(spark, {1: [("assistant", "")]}).withColumn("text", invalid_utf8)
    assert (
        decode_conversations(build_trees(turns, model), model).first().loss_text
        == "a\ufffd"
    )


def test_empty_input_produces_no_trees(spark, model):
    assert (
        decode_conversations(build_trees(table(spark, {}), model), model).collect()
        == []
    )

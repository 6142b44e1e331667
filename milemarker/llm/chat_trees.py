"""Pack conversations into prefix trees so that training computes shared prefixes only once.

Each tree is one training sequence whose nodes are turns in depth-first order. Position ids are
relative to the start of a token's own conversation, and a node attends causally to itself and to
its ancestors' intervals. When a very long conversation continues in another tree,
``get_part_links`` identifies the tree and intervals of the preceding part. Each conversation
therefore has exactly the same attention context as it would without packing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milemarker.functions.columns import make_struct
from milemarker.llm.batches import rows_to_batches, batches_to_rows
from milemarker.llm.chat_parts import TOKENS_PER_PART, split_conversations
from milemarker.llm.chat_template import (
    ChatTokenizer,
    Turn,
    parse_conversation,
    unescape,
)

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 1024
# A new tree repeats the shared prefix, so amortize it over this many times its length first.
TOKENS_PER_SHARED_TOKEN = 3

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_PART_FIELDS = {
    "conv_id": pa.int64(),
    "first_position": pa.int64(),
    "is_last": pa.bool_(),
}
_PER_TOKEN_COLUMNS = ("token_ids", "position_ids", "loss_mask")
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int64()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(
            pa.struct(
                _INTERVAL_FIELDS
                | {
                    "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS)),
                    "uses": pa.int32(),
                }
            )
        ),
        "conversations": pa.list_(pa.struct(_PART_FIELDS | {"last_node": pa.int32()})),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        **_PART_FIELDS,
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "formatted": pa.string(),
        "loss_text": pa.string(),
    }
)


def build_trees(
    turns: DataFrame,
    model_path: str | Path,
    tree_tokens: int = MAX_TREE_TOKENS,
    part_tokens: int = TOKENS_PER_PART,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` and return one row per tree.

    Each tree has ``token_ids``, ``position_ids``, ``loss_mask``, ``nodes`` and ``conversations``.
    A node holds its interval, its ``ancestors``' intervals and the number of conversations that
    share it (``uses``). Each ``conversations`` entry references that conversation's last node.

    Conversations are range-partitioned and sorted by their turns, which gives depth-first order,
    and a tree is emitted once it is full. A common system prompt is therefore repeated across many
    trees and tasks. The prefix shared with the next conversation does not count towards
    ``tree_tokens``, and a long prefix raises the limit, so prefixes of any length can be shared.
    Conversations longer than ``part_tokens`` are split into parts, the final one flagged
    ``is_last``. A part's position ids continue from ``first_position``, and parts with the same
    history also share prefixes. Individual turns are never split.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    repeated turns. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored regardless of
    name, and empty input produces no trees.
    """
    model = Path(model_path).read_bytes()
    parts = split_conversations(turns, model, part_tokens)
    path = F.transform("turns", lambda turn: F.xxhash64(turn, "history"))
    partitioned = parts.withColumn("path", path).repartitionByRange("path", "conv_id")
    sorted_parts = partitioned.sortWithinPartitions("path", "conv_id").drop("path")
    return sorted_parts.mapInArrow(
        partial(_build_tree_batches, model, tree_tokens),
        from_arrow_schema(_TREE_SCHEMA),
    )


def get_part_links(trees: DataFrame) -> DataFrame:
    """Return the token location of each conversation part and of the part preceding it.

    A location (``place``) consists of a ``tree``, identified by the ``conv_id`` and
    ``first_position`` of its first entry, and ``intervals`` within that tree. A part attends to all
    tokens at its ``parent`` location and, transitively, to those of all earlier parts. The first
    part has a null ``parent``.
    """
    first_entry = F.col("conversations")[0]
    tree_key = F.struct(
        *(first_entry[name].alias(name) for name in ("conv_id", "first_position"))
    )

    def locate_part(entry: Column) -> Column:
        node = F.col("nodes")[entry.last_node]
        node_interval = F.struct(*(node[name].alias(name) for name in _INTERVAL_FIELDS))
        location = make_struct(
            tree=tree_key, intervals=F.array_append(node.ancestors, node_interval)
        )
        return make_struct(
            conv_id=entry.conv_id, first_position=entry.first_position, place=location
        )

    part_window = Window.partitionBy("conv_id").orderBy("first_position")
    locations = trees.select(F.inline(F.transform("conversations", locate_part)))
    return locations.withColumn("parent", F.lag("place").over(part_window))


def decode_conversations(trees: DataFrame, model_path: str | Path) -> DataFrame:
    """Reconstruct each conversation's model input from only its tokens and attention intervals.

    Each row has ``conv_id``, ``turns``, the ``formatted`` text and the ``loss_text`` selected by
    the loss mask. A conversation that spans several trees has one row per part, each with its
    ``first_position`` and ``is_last``.
    """
    decode_batches = partial(_decode_tree_batches, Path(model_path).read_bytes())
    return trees.select(*_TREE_SCHEMA.names).mapInArrow(
        decode_batches, from_arrow_schema(_CONVERSATION_SCHEMA)
    )


class _PrefixTree:
    """A prefix tree built incrementally from conversations in depth-first order."""

    def __init__(self, tokenizer: ChatTokenizer, max_tokens: int) -> None:
        self.members: list[dict] = []
        self._tokenizer = tokenizer
        self._max_tokens = max_tokens
        self._nodes: list[dict] = []
        self._runs: list[tuple[np.ndarray, ...]] = []
        self._size = 0
        self._history: list[int] | None = None
        self._turns: list[Turn] = []
        self._path: list[int] = []

    def add(self, part: dict) -> bool:
        """Add a conversation part if it fits and return whether it did; an empty tree always accepts."""
        turns = [Turn(**turn) for turn in part["turns"]]
        is_first_part = part["first_position"] == 0
        previous_turns = self._turns if part["history"] == self._history else []
        n_shared_turns = sum(takewhile(bool, map(Turn.__eq__, turns, previous_turns)))
        new_nodes = [
            self._tokenizer.encode(turns[n], first=is_first_part and n == 0)
            for n in range(n_shared_turns, len(turns))
        ]
        n_shared_tokens = sum(
            self._nodes[n]["end"] - self._nodes[n]["start"]
            for n in self._path[:n_shared_turns]
        )
        n_unshared_tokens = (
            self._size - n_shared_tokens + sum(len(tokens) for tokens, _ in new_nodes)
        )
        overflows = new_nodes and n_unshared_tokens > max(
            self._max_tokens, TOKENS_PER_SHARED_TOKEN * n_shared_tokens
        )
        if len(self.members) >= MAX_TREE_CONVERSATIONS or (self.members and overflows):
            return False
        self._history, self._turns, self._path = (
            part["history"],
            turns,
            self._path[:n_shared_turns],
        )
        for tokens, mask in new_nodes:
            self._append_node(tokens, mask, part["first_position"])
        for node in self._path:
            self._nodes[node]["uses"] += 1
        self.members.append(
            {name: part[name] for name in _PART_FIELDS} | {"last_node": self._path[-1]}
        )
        return True

    def as_row(self) -> dict:
        """Return the tree as a row matching ``_TREE_SCHEMA``."""
        token_columns = dict(
            zip(_PER_TOKEN_COLUMNS, map(np.concatenate, zip(*self._runs)))
        )
        return token_columns | {"nodes": self._nodes, "conversations": self.members}

    def _append_node(
        self, tokens: np.ndarray, mask: np.ndarray, first_position: int
    ) -> None:
        ancestors = (
            _get_attention_intervals(self._nodes[self._path[-1]]) if self._path else []
        )
        position = first_position + sum(
            interval["end"] - interval["start"] for interval in ancestors
        )
        start, self._size = self._size, self._size + len(tokens)
        self._path.append(len(self._nodes))
        self._nodes.append(
            {"start": start, "end": self._size, "ancestors": ancestors, "uses": 0}
        )
        self._runs.append((tokens, position + np.arange(len(tokens)), mask))


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the intervals of a node and its ancestors, merging adjacent ones."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _build_tree_batches(
    model: bytes, max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(
        _pack_into_trees(ChatTokenizer(model), max_tokens, batches_to_rows(batches)),
        _TREE_SCHEMA,
    )


def _pack_into_trees(
    tokenizer: ChatTokenizer, max_tokens: int, parts: Iterator[dict]
) -> Iterator[dict]:
    tree = _PrefixTree(tokenizer, max_tokens)
    for part in parts:
        while not tree.add(part):
            yield tree.as_row()
            tree = _PrefixTree(tokenizer, max_tokens)
    if tree.members:
        yield tree.as_row()


def _decode_tree_batches(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = ChatTokenizer(model)
    trees = (tree for batch in batches for tree in batch.to_struct_array())
    return rows_to_batches(
        (row for tree in trees for row in _decode_tree(tokenizer, tree)),
        _CONVERSATION_SCHEMA,
    )


def _decode_tree(tokenizer: ChatTokenizer, tree: pa.StructScalar) -> Iterator[dict]:
    tokens, positions, mask = (
        tree[name].values.to_numpy(zero_copy_only=False) for name in _PER_TOKEN_COLUMNS
    )
    nodes = tree["nodes"].as_py()
    for part in tree["conversations"].as_py():
        intervals = _get_attention_intervals(nodes[part["last_node"]])
        token_indices = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        if not np.array_equal(
            positions[token_indices],
            part["first_position"] + np.arange(len(token_indices)),
        ):
            raise ValueError(
                f"conversation {part['conv_id']} has gaps in its position ids"
            )
        formatted = tokenizer.decode(tokens[token_indices])
        # Unescape each response separately so that no escape sequence can form across two of them.
        loss_indices = token_indices[mask[token_indices]]
        responses = np.split(
            tokens[loss_indices], np.flatnonzero(np.diff(loss_indices) > 1) + 1
        )
        yield {
            **{name: part[name] for name in _PART_FIELDS},
            "turns": [turn._asdict() for turn in parse_conversation(formatted)],
            "formatted": formatted,
            "loss_text": "".join(
                unescape(tokenizer.decode(response)) for response in responses
            ),
        }

"""Shuffle billions of small integer records as packed rows.

One Spark row per record would take several times the corpus size on disk. Instead, all records
from one group to another are varint-encoded into a single row, a *message*. Record order is
preserved, so a response needs no keys: it aligns with the request by position.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.llm.batches import flatten_bytes, lengths_to_offsets, to_binary_array
from milemarker.operators.frames import union_all

MESSAGE_SCHEMA = "kind string, sender long, receiver long, payload binary, amount long"
GROUPS_PER_TASK = 4
MAX_TASKS = 1 << 16


def build_messages(
    kind: str, sender: int, receivers: np.ndarray, records: pa.Array
) -> pa.Table:
    """Concatenate binary records into one row per receiver; ``receivers`` must be ascending."""
    data, offsets = flatten_bytes(records)
    group_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    payloads = to_binary_array(
        data, offsets[np.append(group_starts, len(receivers))]
    ).cast(pa.binary())
    return _build_message_table(kind, sender, receivers[group_starts], payloads, None)


def encode_messages(
    kind: str, sender: int, receivers: np.ndarray | int, *columns: np.ndarray
) -> pa.Table:
    """Encode records of non-negative integer ``columns`` as one message per receiver."""
    receivers = np.broadcast_to(receivers, len(columns[0]))
    order = get_send_order(receivers)
    data, offsets = _encode_varints(
        np.column_stack([column[order] for column in columns]).ravel()
    )
    return build_messages(
        kind, sender, receivers[order], to_binary_array(data, offsets[:: len(columns)])
    )


def get_send_order(receivers: np.ndarray) -> np.ndarray:
    """Return the order in which records are sent, which is also the order of their responses."""
    return np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )


def counter_message(kind: str, amount: int) -> pa.Table:
    """Build a message with one group's contribution to a corpus-wide counter."""
    return _build_message_table(
        kind, 0, np.zeros(1, np.int64), pa.nulls(1, pa.binary()), int(amount)
    )


def sum_counters(messages: DataFrame) -> Counter[str]:
    """Sum the counter messages by kind; missing kinds count as zero."""
    counters = messages.filter(F.col("amount").isNotNull())
    return Counter(dict(counters.groupBy("kind").sum("amount").collect()))


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(F.col("kind").isin(*kinds))


def return_to_senders(messages: DataFrame) -> DataFrame:
    """Swap the sender and receiver of each message."""
    return messages.withColumns(
        {"sender": F.col("receiver"), "receiver": F.col("sender")}
    )


class Inbox:
    """All messages for one receiver, read in sender order."""

    def __init__(self, messages: pa.Table) -> None:
        self.owner: int = messages["receiver"][0].as_py()
        self._mail = messages

    def raw(self, kind: str) -> tuple[np.ndarray, pa.Array]:
        """Return the sender and undecoded payload of each message of a kind."""
        messages = self._mail.filter(pc.equal(self._mail["kind"], kind)).sort_by(
            "sender"
        )
        return messages["sender"].to_numpy(), messages["payload"].combine_chunks()

    def requests(self, kind: str, num_columns: int) -> tuple[np.ndarray, ...]:
        """Return the sender of each record of a kind, followed by the decoded columns."""
        senders, payloads = self.raw(kind)
        data, offsets = flatten_bytes(payloads)
        values, last_byte_indices = _decode_varints(data)
        record_counts = (
            np.diff(np.searchsorted(last_byte_indices, offsets)) // num_columns
        )
        return np.repeat(senders, record_counts), *values.reshape(-1, num_columns).T

    def read(self, kind: str, num_columns: int = 1) -> np.ndarray:
        """Decode the records of a kind into ``num_columns`` columns."""
        return (
            _decode_varints(flatten_bytes(self.raw(kind)[1])[0])[0]
            .reshape(-1, num_columns)
            .T
        )

    def answers(
        self, kind: str, receivers: np.ndarray, num_columns: int = 1
    ) -> np.ndarray:
        """Return the response columns, aligned with the request records sent to ``receivers``."""
        columns = np.empty((num_columns, len(receivers)), np.int64)
        columns[:, get_send_order(receivers)] = self.read(kind, num_columns)
        return columns


MessageHandler = Callable[[Inbox], Iterable[pa.Table]]


def dispatch_messages(
    messages: Iterable[DataFrame],
    handler: MessageHandler,
    num_groups: int,
    schema: str = MESSAGE_SCHEMA,
    per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Group the messages by receiver and apply ``handler`` to each group.

    The roughly ``num_groups`` receivers are assigned to tasks round-robin; hash-partitioning so few
    keys would give some tasks several times their share. A task holds one group in memory at a
    time, and gets fewer than ``per_task`` groups if cores would otherwise sit idle.
    """

    def handle_group(group: pa.Table) -> pa.Table:
        return pa.concat_tables(handler(Inbox(group)))

    bucketed = union_all(messages).withColumn(
        "turn", (F.col("receiver") % num_groups).cast("int")
    )
    num_cores = bucketed.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_groups, num_cores * ceil(num_groups / (num_cores * per_task)), MAX_TASKS
    )
    grouped = bucketed.repartitionById(num_tasks, "turn").groupBy("turn", "receiver")
    return grouped.applyInArrow(handle_group, schema)


def _build_message_table(
    kind: str,
    sender: int,
    receivers: np.ndarray,
    payloads: pa.Array,
    amount: int | None,
) -> pa.Table:
    num_rows = len(receivers)
    return pa.table(
        {
            "kind": pa.repeat(kind, num_rows),
            "sender": np.full(num_rows, sender, np.int64),
            "receiver": receivers.astype(np.int64),
            "payload": payloads,
            "amount": pa.repeat(pa.scalar(amount, pa.int64()), num_rows),
        }
    )


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints; return the bytes and the value offsets."""
    max_value = int(values.max(initial=0))
    values = values.astype(np.min_scalar_type(max_value))
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, max_value.bit_length(), 7):
        byte_lengths += values >= 1 << bits
    offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints; return the values and the index of each value's last byte."""
    last_byte_indices = np.flatnonzero(data < 0x80)
    values = data[last_byte_indices].astype(np.int64)
    pending = np.flatnonzero(np.diff(last_byte_indices, prepend=-1) > 1)
    positions = last_byte_indices[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        remaining = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, last_byte_indices

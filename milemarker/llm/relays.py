"""Tree aggregation of keyed records and routing of replies, with bounded fan-in and fan-out.

If every sender wrote directly to every owner, the owner of a hot key would receive from all
senders, and messages would shrink to single records. Records therefore pass through as many levels
of *relays* (intermediate aggregators) as needed for each group to receive from, and send to, about
``fan_in`` others. A relay sums records by key and stores a return path (``trail``), which is later
used to scatter each reply to all requesters. The final sums do not depend on the number of relays.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from milemarker.llm import batches
from milemarker.llm.parcels import (
    Inbox,
    dispatch_messages,
    filter_by_kind,
    build_messages,
    return_to_senders,
    encode_messages,
    get_send_order,
)
from milemarker.llm.tables import ScratchStorage

FAN_IN = 4096

Keys = np.ndarray | tuple[np.ndarray, np.ndarray] | pa.Array

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AggregatedRecords(NamedTuple):
    """Sorted distinct ``keys`` with their ``sums``, plus each record's sender and key index."""

    keys: Keys
    sums: list[np.ndarray]
    senders: np.ndarray
    index: np.ndarray

    def reply(self, kind: str, owner: int, *values_by_key: np.ndarray) -> pa.Table:
        """Build messages that reply to every record with the values for its key."""
        return encode_messages(
            kind, owner, self.senders, *(column[self.index] for column in values_by_key)
        )


@dataclass(frozen=True)
class Route:
    """Routing for one kind of record with ``width`` values, partitioned across owners by id."""

    kind: str
    senders: int
    owners: int
    fan_in: int
    width: int = 1

    @property
    def relay_levels(self) -> int:
        """The number of relay levels between a sender and an owner."""
        levels = 0
        while self.senders > self.fan_in ** (levels + 1):
            levels += 1
        return levels

    def stops(self, sender: int, keys: Keys, level: int = 0) -> np.ndarray:
        """Return each key's next hop. A relay serves one sender group and one owner bucket."""
        owner_ids = self._homes(keys)
        if level == self.relay_levels:
            return owner_ids
        num_buckets = self.fan_in ** (level + 1)
        sender_group = sender // self.fan_in**level % -(-self.senders // num_buckets)
        return sender_group * num_buckets + owner_ids % num_buckets

    def post(
        self, sender: int, destinations: np.ndarray, keys: Keys, *values: np.ndarray
    ) -> pa.Table:
        """Build messages that send distinct keys and their values to their destinations."""
        return encode_messages(self.kind, sender, destinations, keys, *values)

    def receive(self, inbox: Inbox) -> AggregatedRecords:
        """Sum the records received by an owner or a relay, grouped by key."""
        keys, values, senders, index = self._open(inbox)
        return AggregatedRecords(
            keys, [sums(index, column) for column in values], senders, index
        )

    def relay(self, level: int, inbox: Inbox) -> Iterator[pa.Table]:
        """Forward the partial sums, and store the position of each input record's reply."""
        aggregated = self.receive(inbox)
        destinations = self.stops(inbox.owner, aggregated.keys, level)
        yield self.post(inbox.owner, destinations, aggregated.keys, *aggregated.sums)
        yield aggregated.reply(
            "trail", inbox.owner, invert_permutation(get_send_order(destinations))
        )

    def _homes(self, keys: Keys) -> np.ndarray:
        return keys % self.owners

    def _open(
        self, inbox: Inbox
    ) -> tuple[Keys, Sequence[np.ndarray], np.ndarray, np.ndarray]:
        senders, ids, *values = inbox.requests(self.kind, 1 + self.width)
        keys, index = factorize(ids)
        return keys, values, senders, index


class PairRoute(Route):
    """A route keyed by id pairs. Both ids are hashed, so a hot id is spread across all owners."""

    def post(
        self, sender: int, destinations: np.ndarray, keys: Keys, *values: np.ndarray
    ) -> pa.Table:
        return encode_messages(self.kind, sender, destinations, *keys, *values)

    def _homes(self, keys: Keys) -> np.ndarray:
        left, right = (ids.view(np.uint64) * _HASH_MULTIPLIER for ids in keys)
        hashes = (left + (right >> 29)) * _HASH_MULTIPLIER >> 32
        return (hashes * self.owners >> 32).view(np.int64)

    def _open(
        self, inbox: Inbox
    ) -> tuple[Keys, Sequence[np.ndarray], np.ndarray, np.ndarray]:
        senders, left, right, *values = inbox.requests(self.kind, 2 + self.width)
        (unique_left, left), (unique_right, right) = factorize(left), factorize(right)
        pairs, index = factorize(left * len(unique_right) + right)
        return (
            (
                unique_left[pairs // len(unique_right)],
                unique_right[pairs % len(unique_right)],
            ),
            values,
            senders,
            index,
        )


class WordRoute(Route):
    """A route keyed by space-terminated words."""

    def post(
        self, sender: int, destinations: np.ndarray, keys: Keys, *values: np.ndarray
    ) -> pa.Table:
        order = get_send_order(destinations)
        key_messages = build_messages(
            f"{self.kind} keys", sender, destinations[order], keys.take(order)
        )
        return pa.concat_tables(
            [key_messages, encode_messages(self.kind, sender, destinations, *values)]
        )

    def _homes(self, keys: Keys) -> np.ndarray:
        return (batches.hash_values(keys) % self.owners).astype(np.int64)

    def _open(
        self, inbox: Inbox
    ) -> tuple[Keys, Sequence[np.ndarray], np.ndarray, np.ndarray]:
        senders, *values = inbox.requests(self.kind, self.width)
        data, _ = batches.flatten_bytes(inbox.raw(f"{self.kind} keys")[1])
        offsets = np.append(0, np.flatnonzero(data == batches.SPACE_BYTE) + 1)
        words = batches.to_binary_array(data, offsets).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        return (
            words.dictionary.take(order),
            values,
            senders,
            invert_permutation(order)[words.indices.to_numpy()],
        )


class RelayAggregation:
    """Aggregates records through the relay levels. ``mail`` holds the messages for the owners."""

    def __init__(
        self, route: Route, messages: DataFrame, scratch: ScratchStorage
    ) -> None:
        kinds = route.kind, f"{route.kind} keys"
        self.mail = filter_by_kind(messages, *kinds)
        self._groups, self._trails = route.senders, []
        for level in range(1, route.relay_levels + 1):
            handler = partial(route.relay, level)
            relayed = scratch.store(
                dispatch_messages([self.mail], handler, self._groups)
            )
            self.mail = filter_by_kind(relayed, *kinds)
            self._trails.append(return_to_senders(filter_by_kind(relayed, "trail")))

    def answers(self, replies: DataFrame, kind: str) -> DataFrame:
        """Route the owners' replies of the given kind back to the original senders."""
        messages = filter_by_kind(replies, kind)
        for return_path in reversed(self._trails):
            messages = dispatch_messages(
                [return_path, messages], partial(_scatter_replies, kind), self._groups
            )
        return messages


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    position_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + position_bits > 63:
        return np.unique(values, return_inverse=True)
    # Sorting values with their position packed in the low bits is several times faster than argsort.
    packed = np.sort(values << position_bits | np.arange(len(values)))
    sorted_values = packed >> position_bits
    is_first = np.diff(sorted_values, prepend=-1) > 0
    index = np.empty(len(values), np.int64)
    index[packed & (1 << position_bits) - 1] = np.cumsum(is_first) - 1
    return sorted_values[is_first], index


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each index to its position in ``order``."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank


def sums(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` grouped by ``index``."""
    return np.bincount(index, values).astype(np.int64)


def _scatter_replies(kind: str, inbox: Inbox) -> Iterator[pa.Table]:
    senders, reply_index = inbox.requests("trail", 1)
    replies = inbox.read(kind).reshape(reply_index.max() + 1, -1)
    yield encode_messages(kind, inbox.owner, senders, *replies[reply_index].T)

"""Count all n-grams of a corpus and assign their ids, in groups of bounded size.

A *block* holds a few megabytes of documents, dictionary-encoded with its own vocabulary. A *shard*
holds a subset of the n-grams of one length, its *level*. Above unigrams, an n-gram is a pair of ids
from the level below: its *context*, without the last word, and its *parent*, without the first.
N-grams are hash-partitioned on both ids, so even the most frequent context spreads over all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from milemarker.llm import batches
from milemarker.llm.parcels import (
    GROUPS_PER_TASK,
    Inbox,
    build_messages,
    encode_messages,
    counter_message,
)
from milemarker.llm.relays import (
    PairRoute,
    Route,
    WordRoute,
    factorize,
    invert_permutation,
)

ROLES = ("context", "parent")
MIN_SHARDS = 4

_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64()}
)
# The boundary token ends every text and pads the context before its first word.
_BOUNDARY_TOKEN = pa.array([b" "], pa.large_binary())
# No level builds on the highest-order n-grams, so unseen ones share id 0 and singletons id 1.
_FIRST_REPEATED_ID = 2
_BLOCKS_PER_WORD_SHARD = 4


@dataclass(frozen=True)
class NgramSharder:
    """The sharding scheme for a corpus of ``size`` bytes, and the handlers that count its n-grams.

    ``partitions`` and ``blocks`` are estimates for the input; they only affect load balancing.
    """

    order: int
    size: int
    partitions: int
    blocks: int
    block_bytes: int
    fan_in: int

    def at(self, level: int) -> int:
        """Return the number of shards at a level."""
        return MIN_SHARDS + self.size // (self.block_bytes * _blocks_per_shard(level))

    def per_task(self, level: int) -> int:
        """Return the shards per task, chosen so that tasks cover equal text at every level."""
        return GROUPS_PER_TASK // _blocks_per_shard(level)

    def from_blocks(self, level: int) -> Route:
        """Return the route that sends per-block counts to the shards of a level."""
        route_cls = WordRoute if level == 1 else PairRoute
        return route_cls("counted", self.blocks, self.at(level), self.fan_in)

    def to_shorter(self, level: int, kind: str, num_columns: int = 1) -> Route:
        """Return a route from the shards of a level to those of their contexts or parents."""
        return Route(kind, self.at(level), self.at(level - 1), self.fan_in, num_columns)

    def cut_blocks(self, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each block's words, most frequent first, and send counts to the word shards."""
        route = self.from_blocks(1)
        # Exceeds every partition id, and spreads block ids evenly modulo the block count.
        stride = self.partitions + self.blocks * (2**31 // self.blocks + 1)
        for batch_idx, batch in enumerate(
            batches.rebatch_by_size(docs, self.block_bytes)
        ):
            block_id = batch_idx * stride + TaskContext.get().partitionId()
            words = batches.split_words(batch["text"])
            vocab, tokens = words.distinct()
            tokens = np.insert(tokens, words.bounds[1:], len(vocab))
            vocab = pa.concat_arrays([vocab, _BOUNDARY_TOKEN])
            columns = [batch["doc_id"], batch["held_out"], np.diff(words.bounds) + 1]
            documents = pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)
            counts = np.bincount(
                tokens[_training_token_mask(documents)], minlength=len(vocab)
            )
            frequency_order = np.argsort(-counts, kind="stable")
            vocab = vocab.take(frequency_order)
            destinations = route.stops(block_id, vocab)
            serialized = pa.array([documents.serialize().to_pybytes()])
            for messages in (
                build_messages("documents", block_id, np.array([block_id]), serialized),
                encode_messages(
                    "tokens",
                    block_id,
                    block_id,
                    invert_permutation(frequency_order)[tokens],
                ),
                encode_messages("stops", block_id, block_id, destinations),
                route.post(block_id, destinations, vocab, counts[frequency_order]),
            ):
                yield from messages.to_batches()

    def number_words(self, inbox: Inbox) -> Iterator[pa.Table]:
        """Sum a word shard's counts and reply with word ids, giving frequent words small ids."""
        words = self.from_blocks(1).receive(inbox)
        (counts,) = words.sums
        frequency_order = np.argsort(-counts, kind="stable")
        yield words.reply(
            "ids 1",
            inbox.owner,
            invert_permutation(frequency_order) * self.at(1) + inbox.owner,
        )
        yield encode_messages(
            "counts", inbox.owner, inbox.owner, counts[frequency_order]
        )
        yield counter_message("tokens in all", counts.sum())
        yield counter_message("words in all", np.count_nonzero(counts))
        yield from _count_rare_ngrams(1, counts)

    def list_ngrams(self, level: int, inbox: Inbox) -> Iterator[pa.Table]:
        """Emit each distinct n-gram of a block with its training count, which may be zero."""
        block = NgramBlock(inbox, self, level)
        destinations = block.stops[level]
        counts = np.bincount(
            block.ngram[_training_token_mask(block.documents)],
            minlength=len(destinations),
        )
        yield self.from_blocks(level).post(
            inbox.owner, destinations, block.keys, counts
        )

    def number_ngrams(self, level: int, inbox: Inbox) -> Iterator[pa.Table]:
        """Sum a shard's counts, assign ids (repeated n-grams first) and emit singleton counts."""
        shard_id = inbox.owner
        ngrams = self.from_blocks(level).receive(inbox)
        (counts,) = ngrams.sums
        is_repeated = counts > 1
        if level == self.order:
            ids = np.where(
                is_repeated, np.cumsum(is_repeated) - 1 + _FIRST_REPEATED_ID, counts
            )
        else:
            sort_order = np.argsort(~is_repeated, kind="stable")
            ids = invert_permutation(sort_order) * self.at(level) + shard_id
            yield encode_messages("counts", shard_id, shard_id, counts[sort_order])
        yield ngrams.reply(f"ids {level}", shard_id, ids)
        yield encode_messages(
            "repeated",
            shard_id,
            shard_id,
            *(column[is_repeated] for column in (*ngrams.keys, counts)),
        )
        for role, lower_order_ids in zip(ROLES, ngrams.keys):
            route = self.to_shorter(level, f"{role} singles")
            distinct_ids, singleton_counts = np.unique(
                lower_order_ids[counts == 1], return_counts=True
            )
            yield route.post(
                shard_id,
                route.stops(shard_id, distinct_ids),
                distinct_ids,
                singleton_counts,
            )
        yield from _count_rare_ngrams(level, counts)

    def sum_singles(self, level: int, inbox: Inbox) -> Iterator[pa.Table]:
        """Count the next level's singletons that have each shard n-gram as context or as parent."""
        singleton_counts = np.zeros((len(ROLES), inbox.read("counts").size), np.int64)
        for role, column in zip(ROLES, singleton_counts):
            received = self.to_shorter(level + 1, f"{role} singles").receive(inbox)
            column[received.keys // self.at(level)] = received.sums[0]
        yield encode_messages("singles", inbox.owner, inbox.owner, *singleton_counts)


class NgramLinks(NamedTuple):
    """Each n-gram's context and parent, as indices into the block's distinct (n-1)-grams."""

    context: np.ndarray
    parent: np.ndarray


class NgramBlock:
    """A block's distinct n-grams up to ``max_level``, with ``links`` and ``stops`` by level.

    ``stops`` holds each n-gram's message destination. For each token, ``word`` is its vocabulary
    index and ``ngram`` indexes the ``max_level`` n-gram ending there, whose id pair is in ``keys``.
    """

    def __init__(self, inbox: Inbox, sharder: NgramSharder, max_level: int) -> None:
        serialized = inbox.raw("documents")[1][0].as_py()
        self.documents = pa.ipc.read_record_batch(serialized, _DOCUMENT_SCHEMA)
        self.firsts = batches.lengths_to_offsets(self.documents["n_tokens"].to_numpy())[
            :-1
        ]
        (self.word,) = inbox.read("tokens")
        self.stops = {1: inbox.read("stops")[0]}
        self.links = {}
        # Prepend a boundary token as the context of itself and of each text's first token, so
        # that no n-gram spans two texts.
        ngram = np.append(self.word[-1], self.word)
        for level in range(2, max_level + 1):
            (ids,) = inbox.answers(f"ids {level - 1}", self.stops[level - 1])
            context = np.append(ngram[0], ngram[:-1])
            context[self.firsts + 1] = ngram[0]
            pairs, ngram = factorize(context * len(ids) + ngram)
            self.links[level] = NgramLinks(*np.divmod(pairs, len(ids)))
            self.keys = tuple(ids[indices] for indices in self.links[level])
            self.stops[level] = sharder.from_blocks(level).stops(inbox.owner, self.keys)
        self.ngram = ngram[1:]


def _blocks_per_shard(level: int) -> int:
    return _BLOCKS_PER_WORD_SHARD if level == 1 else 1


def _training_token_mask(documents: pa.RecordBatch) -> np.ndarray:
    held_out = documents["held_out"].to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, documents["n_tokens"].to_numpy())


def _count_rare_ngrams(level: int, counts: np.ndarray) -> Iterator[pa.Table]:
    yield counter_message(f"seen once {level}", np.count_nonzero(counts == 1))
    yield counter_message(f"seen twice {level}", np.count_nonzero(counts == 2))

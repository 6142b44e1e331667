"""Per-shard and per-block computations of the distributed Pitman-Yor n-gram model.

In Chinese restaurant process terms, an n-gram is a dish in the restaurant of its context, and each
of its tables is a customer of its parent n-gram. Every n-gram below the highest order is also the
context of a restaurant and stores that restaurant's totals. A singleton n-gram always has one
customer at one table, so only repeated n-grams are resampled.

A sweep is one blocked Gibbs step. First, each n-gram's probability is sampled given the seating,
from unigrams upwards. Conditioned on those probabilities and one auxiliary gamma variable per
restaurant, the n-grams of a level are independent, and their table counts are resampled level by
level from the highest order down.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from milemarker.llm.ngram_shards import ROLES, NgramBlock, NgramSharder
from milemarker.llm.parcels import Inbox, encode_messages, counter_message
from milemarker.llm.relays import Route, factorize, sums
from milemarker.llm.seating import sample_table_counts

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"

# Sampled shares that are summed in transit are sent as fixed-point integers with this scale.
_SHARE_SCALE = 4096
# Other sampled weights are sent as float32 values with this many low-order bits dropped.
_DROPPED_BITS = 11


@dataclass(frozen=True)
class PitmanYorModel:
    """Model parameters, with the steps that sample the seating and score documents from it."""

    shards: NgramSharder
    train_tokens: int
    vocabulary: int
    discounts: Mapping[int, float]
    strength: float
    kept: Sequence[int]
    seed: int
    exact: bool

    def route(self, level: int, role: str) -> Route:
        """Return the route for a level's table counts; contexts also get customers and any shares."""
        width = 1 if role == "parent" else 2 if level == self.shards.order else 3
        return self.shards.to_shorter(level, f"{role} tables", width)

    def seat_words(
        self, sweep: int, root_tables: int, inbox: Inbox
    ) -> Iterator[pa.Table]:
        """Resample a unigram shard's root table counts and unnormalised word probabilities."""
        rng = np.random.default_rng([self.seed, sweep, 1, inbox.owner])
        unigrams = _ShardNgrams(self, 1, inbox)
        discount = self.discounts[1]
        backoff_mass = self._unseated_mass(root_tables)
        new_table_weight = np.full(len(unigrams.customers), backoff_mass)
        tables = sample_table_counts(
            unigrams.customers, new_table_weight, discount, rng, self.exact
        )
        mass = _quantize_shares(
            rng.gamma(unigrams.customers - discount * tables + backoff_mass)
        )
        yield unigrams.as_parents.reply(
            "chances", inbox.owner, _encode_weights(mass[unigrams.parents])
        )
        yield from unigrams.conclude(sweep, tables, rng)
        yield counter_message("customers", unigrams.customers.sum())
        yield counter_message("tables", tables.sum())
        yield counter_message("mass", mass[unigrams.customers > 0].sum())

    def pass_chances(
        self, level: int, root_mass: int, inbox: Inbox
    ) -> Iterator[pa.Table]:
        """Interpolate each n-gram's share with its parent's probability on a mid-level shard."""
        repeated = _RepeatedNgrams(self, level, inbox)
        _, backoff_mass, total = repeated.context_weights()
        probability = (
            inbox.read("shares")[0] + backoff_mass * repeated.parent_chances(root_mass)
        ) / total
        children, ngram_index = inbox.requests("asked", 1)
        yield encode_messages(
            "chances", inbox.owner, children, _encode_weights(probability)[ngram_index]
        )

    def seat_ngrams(
        self, level: int, sweep: int, root_mass: int, inbox: Inbox
    ) -> Iterator[pa.Table]:
        """Resample the table counts of a shard's repeated n-grams; sweep 0 sets them all to one."""
        rng = np.random.default_rng([self.seed, sweep, level, inbox.owner])
        repeated = _RepeatedNgrams(self, level, inbox)
        discount = self.discounts[level]
        shard_ngrams = (
            _ShardNgrams(self, level, inbox) if level < self.shards.order else None
        )
        customers = (
            shard_ngrams.customers[: len(repeated.counts)]
            if shard_ngrams
            else repeated.counts
        )
        tables = np.ones_like(customers)
        if sweep:
            new_table_weight = repeated.context_weights()[0] * repeated.parent_chances(
                root_mass
            )
            tables = sample_table_counts(
                customers, new_table_weight, discount, rng, self.exact
            )
        yield repeated.post("parent", tables)
        if shard_ngrams:
            shares = _quantize_shares(rng.gamma(customers - discount * tables))
            yield repeated.post("context", tables, customers, shares)
            yield encode_messages("shares", inbox.owner, inbox.owner, shares)
            yield shard_ngrams.as_parents.reply(
                "asked", inbox.owner, shard_ngrams.parents
            )
            all_tables = np.append(tables, shard_ngrams.customers[len(tables) :])
            yield from shard_ngrams.conclude(sweep, all_tables, rng)
        else:
            yield repeated.post("context", tables, customers)
            yield encode_messages(f"seating {sweep}", inbox.owner, inbox.owner, tables)

    def report(self, level: int, inbox: Inbox) -> Iterator[pa.Table]:
        """Send each requested n-gram's count and retained seating samples from a shard to the blocks.

        Customer counts of the highest-order n-grams are constant, so their table counts are summed
        over the samples and their contexts' customer totals are sent only once.
        """
        blocks, ids = inbox.requests(f"ids {level}", 1)
        if level == self.shards.order:
            tables = sum(inbox.read(f"seating {sweep}")[0] for sweep in self.kept)
            counts = np.append([0, 1], inbox.read("repeated", 3)[2])
            columns = [counts, np.append([0, len(self.kept)], tables)]
        else:
            ids = ids // self.shards.at(level)
            seatings = (inbox.read(f"seating {sweep}", 4) for sweep in self.kept)
            customers, tables, context_tables, context_customers = zip(*seatings)
            context_customers = context_customers[: self._guest_samples(level)]
            columns = [
                *inbox.read("counts"),
                *customers,
                *tables,
                *context_tables,
                *context_customers,
            ]
        yield encode_messages(
            f"report {level}", inbox.owner, blocks, *(column[ids] for column in columns)
        )

    def score_block(
        self, roots: Sequence[Mapping[str, int]], inbox: Inbox
    ) -> Iterator[pa.Table]:
        """Score a block's documents by summing the logs of sample-averaged n-gram probabilities."""
        order = self.shards.order
        num_samples = len(self.kept)
        block = NgramBlock(inbox, self.shards, order)

        def read_seating(level: int) -> list[np.ndarray]:
            width = 1 + 3 * num_samples + self._guest_samples(level)
            columns = inbox.answers(f"report {level}", block.stops[level], width)
            return np.split(columns, 1 + num_samples * np.arange(4))

        (counts,), customers, tables, context_tables, context_customers = read_seating(
            1
        )
        probability = customers - self.discounts[1] * tables
        probability += [[self._unseated_mass(root["tables"])] for root in roots]
        probability /= [[self.strength + root["customers"]] for root in roots]
        for level, (context, parent) in block.links.items():
            discount = self.discounts[level]
            probability = probability.take(parent, axis=1)
            probability *= (self.strength + discount * context_tables).take(
                context, axis=1
            )
            total = (self.strength + context_customers).take(context, axis=1)
            if level < order:
                _, customers, tables, context_tables, context_customers = read_seating(
                    level
                )
            else:
                customers, table_sums = inbox.answers(
                    f"report {level}", block.stops[level], 2
                )
                tables = table_sums / num_samples
            probability += customers - discount * tables
            probability /= total
        add_one_probability = (counts + 1) / (self.train_tokens + self.vocabulary + 1)

        scores = block.documents
        for name, token_values in (
            ("n_known", np.minimum(counts, 1)[block.word]),
            ("base_score", np.log10(add_one_probability)[block.word]),
            ("score", np.log10(probability.mean(axis=0))[block.ngram]),
        ):
            scores = scores.append_column(
                name, np.add.reduceat(token_values, block.firsts)
            )
        yield pa.table(scores)

    def _guest_samples(self, level: int) -> int:
        return 1 if level == self.shards.order - 1 else len(self.kept)

    def _unseated_mass(self, root_tables: int) -> float:
        """Return the root's backoff mass per word; all unknown words count as one extra word."""
        return (self.strength + self.discounts[1] * root_tables) / (self.vocabulary + 1)


class _RepeatedNgrams:
    """A shard's repeated n-grams and the messages they exchange with the next lower level."""

    def __init__(self, model: PitmanYorModel, level: int, inbox: Inbox) -> None:
        *lower_order_ids, self.counts = inbox.read("repeated", 3)
        self._level = level
        self._inbox = inbox
        self._ways = {}
        self._are_longest = level == model.shards.order
        for role, ids in zip(ROLES, lower_order_ids):
            route, (keys, index) = model.route(level, role), factorize(ids)
            self._ways[role] = route, route.stops(inbox.owner, keys), keys, index

    def post(self, role: str, *values: np.ndarray) -> pa.Table:
        """Return messages with the values summed by context or parent."""
        route, destinations, keys, index = self._ways[role]
        return route.post(
            self._inbox.owner,
            destinations,
            keys,
            *(sums(index, column) for column in values),
        )

    def context_weights(self) -> np.ndarray:
        """Return the weights that ``_ShardNgrams.conclude`` sampled for each n-gram's context."""
        return self._answers(
            "context", "context weights", 1 if self._are_longest else 3
        )

    def parent_chances(self, root_mass: int) -> np.ndarray:
        """Return the sampled probability of each n-gram's parent (its backoff n-gram)."""
        return self._answers("parent", "chances")[0] / (
            root_mass if self._level == 2 else 1
        )

    def _answers(self, role: str, kind: str, width: int = 1) -> np.ndarray:
        _, destinations, _, index = self._ways[role]
        return _decode_weights(self._inbox.answers(kind, destinations, width)).take(
            index, axis=1
        )


class _ShardNgrams:
    """All n-grams of a shard, as contexts and parents under the next higher level's current seating."""

    def __init__(self, model: PitmanYorModel, level: int, inbox: Inbox) -> None:
        self._model = model
        self._owner = inbox.owner
        self._discount = model.discounts[level + 1]
        self._singles, self.customers = inbox.read("singles", 2)
        self._as_contexts = model.route(level + 1, "context").receive(inbox)
        self.as_parents = model.route(level + 1, "parent").receive(inbox)
        self._contexts = self._as_contexts.keys // model.shards.at(level)
        self.parents = self.as_parents.keys // model.shards.at(level)
        self.customers[self.parents] += self.as_parents.sums[0]

    def conclude(
        self, sweep: int, own_tables: np.ndarray, rng: np.random.Generator
    ) -> Iterator[pa.Table]:
        """Sample context weights for the next sweep, and save the seating if this sweep is retained.

        Each context gets a new-table weight and, if it has children, its backoff and total mass.
        """
        strength = self._model.strength
        discount = self._discount
        tables, customers, *shares = self._as_contexts.sums
        singletons = self._singles[self._contexts]
        weights = [rng.gamma(strength / discount + singletons + tables, discount)]
        if shares:
            backoff_mass = _quantize_shares(
                rng.gamma(strength + discount * (singletons + tables))
            )
            singleton_mass = _quantize_shares(rng.gamma((1 - discount) * singletons))
            weights += [backoff_mass, backoff_mass + singleton_mass + shares[0]]
        yield self._as_contexts.reply(
            "context weights", self._owner, *map(_encode_weights, weights)
        )
        if sweep in self._model.kept:
            context_totals = np.tile(self._singles, (2, 1))
            context_totals[:, self._contexts] += np.stack([tables, customers])
            seating = self.customers, own_tables, *context_totals
            yield encode_messages(
                f"seating {sweep}", self._owner, self._owner, *seating
            )


def _quantize_shares(shares: np.ndarray) -> np.ndarray:
    return (shares * _SHARE_SCALE).astype(np.int64) + 1


def _encode_weights(weights: np.ndarray) -> np.ndarray:
    return weights.astype(np.float32).view(np.uint32) >> _DROPPED_BITS


def _decode_weights(codes: np.ndarray) -> np.ndarray:
    """Decode each code to the midpoint of its quantization interval, which is never zero."""
    bits = (2 * codes + 1) << (_DROPPED_BITS - 1)
    return bits.astype(np.uint32).view(np.float32).astype(np.float64)

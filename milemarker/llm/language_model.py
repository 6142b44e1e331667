"""Score documents with a hierarchical Pitman-Yor language model of any order (Teh, 2006).

Every sequence of words is the context of a Chinese restaurant whose customers are the words that
follow it. Contexts that differ only in their first word share a parent: each of their tables is a
customer there. The tables of the root, whose context is empty, draw from the uniform distribution.
The seating arrangement is sampled by Gibbs sweeps over the whole corpus, and predictive
probabilities are averaged over the last sweeps.

No part of the model is broadcast or collected. Counts and seating arrangements stay in shards,
whose number grows with the corpus, and documents look up what they need there. ``ngram_shards``
counts n-grams, ``pitman_yor`` samples and scores, and ``relays`` limits skew from frequent words.
"""

from collections import Counter
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.llm.batches import MEGABYTE, ROW_BYTES
from milemarker.llm.ngram_shards import ROLES, NgramSharder
from milemarker.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageHandler,
    dispatch_messages,
    filter_by_kind,
    return_to_senders,
    sum_counters,
)
from milemarker.llm.pitman_yor import SCORE_SCHEMA, PitmanYorModel
from milemarker.llm.relays import FAN_IN, RelayAggregation
from milemarker.llm.tables import ScratchStorage, text_or_empty
from milemarker.operators.frames import union_all

NGRAM_ORDER = 2
BURN_IN_SWEEPS = 4
NUM_SAMPLES = 3
STRENGTH = 1.0
BLOCK_BYTES = 6 * MEGABYTE

# A sweep only reads a shard's repeated n-grams, so its tasks handle this many times more shards.
_SWEEP_LOAD_FACTOR = 2


class _NgramLevel(NamedTuple):
    """The n-grams of one length: their count aggregation, stored shard output and assigned ids."""

    gathering: RelayAggregation
    shards: DataFrame
    ids: DataFrame


class _SweepState(NamedTuple):
    """Each level's seating, its per-role aggregations to the level below, and the root totals."""

    seatings: dict[int, DataFrame]
    gatherings: dict[tuple[int, str], RelayAggregation]
    root: Counter[str]
    scratch: ScratchStorage


def score_documents(
    docs: DataFrame,
    held_out: Column,
    burn_in: int = BURN_IN_SWEEPS,
    samples: int = NUM_SAMPLES,
    strength: float = STRENGTH,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
    exact: bool = False,
    order: int = NGRAM_ORDER,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, and score every row, including duplicates.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended; a null or
    empty text consists of that token alone. The result has ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (the training set size), ``base_score``
    (log10 probability under add-one unigrams), ``score`` (log10 probability under the model) and
    ``perplexity``. Without training rows every token is unknown and both scores are zero.

    A token is predicted from the previous ``order - 1`` tokens of its own text. Discounts are
    estimated from how many n-grams of each length occur once and twice. Results are deterministic,
    even after task retries, given the same seed and input partitioning. ``fan_in``, the approximate
    maximum number of senders per receiving group, does not affect the results.
    Table counts of frequent n-grams are sampled from a close approximation unless ``exact`` is set,
    which takes time quadratic in the largest count and so suits small corpora only.
    """
    if burn_in < 0 or samples < 1 or strength <= 0:
        raise ValueError("the model needs at least one sample and a positive strength")
    if order < 2 or fan_in < 2:
        raise ValueError("the order and the fan-in must be at least 2")
    scratch = ScratchStorage(docs.sparkSession, "language-model")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    corpus = docs.select(docs["doc_id"].cast("long"), is_held_out, text_or_empty(docs))
    sharder = NgramSharder(
        order, *_measure_corpus(corpus, block_bytes), block_bytes, fan_in
    )
    tokenized = scratch.store(corpus.mapInArrow(sharder.cut_blocks, MESSAGE_SCHEMA))
    blocks = filter_by_kind(tokenized, "documents", "tokens", "stops")
    levels = _count_ngrams(sharder, tokenized, blocks, scratch)

    totals = sum_counters(union_all(level.shards for level in levels.values()))
    model = PitmanYorModel(
        sharder,
        train_tokens=totals["tokens in all"],
        vocabulary=totals["words in all"],
        discounts={
            n: _discount(totals[f"seen once {n}"], totals[f"seen twice {n}"])
            for n in levels
        },
        strength=strength,
        kept=range(burn_in + 1, burn_in + samples + 1),
        seed=seed,
        exact=exact,
    )
    sweeps = _GibbsSampler(model, levels).run()
    sample_messages = [
        _send_samples_to_blocks(model, n, level, sweeps, scratch)
        for n, level in levels.items()
    ]
    scratch.discard(levels[order].shards)
    for sweep in sweeps:
        sweep.scratch.keep_only()

    ids = [levels[n].ids for n in range(1, order)]
    score_block = partial(model.score_block, [sweep.root for sweep in sweeps])
    return dispatch_messages(
        [blocks, *ids, *sample_messages], score_block, sharder.blocks, SCORE_SCHEMA
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _measure_corpus(corpus: DataFrame, block_bytes: int) -> tuple[int, int, int]:
    """Return the text size in bytes, partition count and estimated block count, each at least 1."""
    partition_stats = corpus.groupBy(F.spark_partition_id().alias("number")).agg(
        F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")
    )
    num_blocks = F.ceil((F.col("bytes") + ROW_BYTES * F.col("rows")) / block_bytes)
    totals = partition_stats.agg(
        F.sum("bytes"), F.max("number") + 1, F.sum(num_blocks)
    ).first()
    return tuple(value or 1 for value in totals)


def _count_ngrams(
    sharder: NgramSharder,
    tokenized: DataFrame,
    blocks: DataFrame,
    scratch: ScratchStorage,
) -> dict[int, _NgramLevel]:
    """Count the n-grams of each length and assign their ids, using the ids of the shorter ones."""
    levels = {}
    count_messages = tokenized
    assign_ids = sharder.number_words
    for n in range(1, sharder.order + 1):
        if levels:
            block_inputs = [blocks, *(level.ids for level in levels.values())]
            count_messages = dispatch_messages(
                block_inputs, partial(sharder.list_ngrams, n), sharder.blocks
            )
            assign_ids = partial(sharder.number_ngrams, n)
        aggregation = RelayAggregation(sharder.from_blocks(n), count_messages, scratch)
        shard_output = scratch.store(
            _map_shards(sharder, n, [aggregation.mail], assign_ids)
        )
        levels[n] = _NgramLevel(
            aggregation, shard_output, aggregation.answers(shard_output, f"ids {n}")
        )
    return levels


def _map_shards(
    sharder: NgramSharder,
    level: int,
    messages: list[DataFrame],
    handler: MessageHandler,
    load_factor: int = 1,
) -> DataFrame:
    """Apply ``handler`` to the messages of each shard of a level."""
    return dispatch_messages(
        messages,
        handler,
        sharder.at(level),
        per_task=load_factor * sharder.per_task(level),
    )


def _discount(seen_once: int, seen_twice: int) -> float:
    """Return Ney's discount estimate, smoothed so that it lies strictly between 0 and 1."""
    return (seen_once + 1) / (seen_once + 2 * seen_twice + 2)


def _send_samples_to_blocks(
    model: PitmanYorModel,
    n: int,
    level: _NgramLevel,
    sweeps: list[_SweepState],
    scratch: ScratchStorage,
) -> DataFrame:
    """Route a level's retained seating samples to the blocks that contain its n-grams."""
    messages = [
        return_to_senders(filter_by_kind(level.shards, f"ids {n}")),
        filter_by_kind(
            level.shards, "repeated" if n == model.shards.order else "counts"
        ),
        *(
            filter_by_kind(sweep.seatings[n], f"seating {k}")
            for k, sweep in zip(model.kept, sweeps)
        ),
    ]
    shard_output = scratch.store(
        _map_shards(model.shards, n, messages, partial(model.report, n))
    )
    return level.gathering.answers(shard_output, f"report {n}")


class _GibbsSampler:
    """Runs the Gibbs sweeps, materializing each step and deleting it once no longer needed."""

    def __init__(self, model: PitmanYorModel, levels: dict[int, _NgramLevel]) -> None:
        self._model = model
        self._spark = levels[1].shards.sparkSession
        sharder = model.shards
        self._scratch = scratch = ScratchStorage(self._spark, "language-model")
        self._repeated, self._singles = {}, {}
        for n in range(1, sharder.order):
            higher_order_shards = levels[n + 1].shards
            routes = (sharder.to_shorter(n + 1, f"{role} singles") for role in ROLES)
            messages = [
                RelayAggregation(route, higher_order_shards, scratch).mail
                for route in routes
            ]
            messages.append(filter_by_kind(levels[n].shards, "counts"))
            self._singles[n] = scratch.store(
                self._at(n, messages, partial(sharder.sum_singles, n))
            )
            self._repeated[n + 1] = scratch.store(
                filter_by_kind(higher_order_shards, "repeated")
            )

    def run(self) -> list[_SweepState]:
        """Run all sweeps and return the states retained after burn-in."""
        sweeps = [self._sweep(0, None)]
        for sweep_idx in range(1, self._model.kept[-1] + 1):
            prev_sweep = sweeps[-1]
            sweeps.append(self._sweep(sweep_idx, prev_sweep))
            retained = (
                prev_sweep.seatings.values()
                if sweep_idx - 1 in self._model.kept
                else ()
            )
            prev_sweep.scratch.keep_only(*retained)
        self._scratch.keep_only()
        return [sweeps[sweep_idx] for sweep_idx in self._model.kept]

    def _sweep(self, sweep_idx: int, prev_sweep: _SweepState | None) -> _SweepState:
        model = self._model
        scratch = ScratchStorage(self._spark, "language-model")
        weights = self._weights(prev_sweep, scratch) if prev_sweep else {}
        root = prev_sweep.root if prev_sweep else Counter(tables=model.vocabulary)
        seatings = {}
        aggregations = {}
        higher_order_messages = []
        for n in range(model.shards.order, 1, -1):
            messages = [self._repeated[n], *weights.get(n, ()), *higher_order_messages]
            handler = partial(model.seat_ngrams, n, sweep_idx, root["mass"])
            seatings[n] = scratch.store(self._at(n, messages, handler))
            for role in ROLES:
                aggregations[n, role] = RelayAggregation(
                    model.route(n, role), seatings[n], scratch
                )
            higher_order_messages = [
                self._singles[n - 1],
                *(aggregations[n, role].mail for role in ROLES),
            ]
        handler = partial(model.seat_words, sweep_idx, root["tables"])
        seatings[1] = scratch.store(self._at(1, higher_order_messages, handler))
        return _SweepState(seatings, aggregations, sum_counters(seatings[1]), scratch)

    def _weights(
        self, prev_sweep: _SweepState, scratch: ScratchStorage
    ) -> dict[int, list[DataFrame]]:
        """Return context weights and parent probabilities for levels 2+, given the last seating."""
        model = self._model
        weights = {}
        probabilities = prev_sweep.seatings[1]
        for n in range(2, model.shards.order + 1):
            weights[n] = [
                prev_sweep.gatherings[n, "context"].answers(
                    prev_sweep.seatings[n - 1], "context weights"
                ),
                prev_sweep.gatherings[n, "parent"].answers(probabilities, "chances"),
            ]
            if n < model.shards.order:
                shares, requests = (
                    filter_by_kind(prev_sweep.seatings[n], kind)
                    for kind in ("shares", "asked")
                )
                messages = [
                    self._repeated[n],
                    shares,
                    return_to_senders(requests),
                    *weights[n],
                ]
                handler = partial(model.pass_chances, n, prev_sweep.root["mass"])
                probabilities = scratch.store(self._at(n, messages, handler))
        return weights

    def _at(
        self, level: int, messages: list[DataFrame], handler: MessageHandler
    ) -> DataFrame:
        return _map_shards(
            self._model.shards, level, messages, handler, _SWEEP_LOAD_FACTOR
        )

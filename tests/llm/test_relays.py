"""Relay aggregation bounds each group's fan-in and fan-out without changing sums or replies."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from milemarker.llm.parcels import (
    GROUPS_PER_TASK,
    MESSAGE_SCHEMA,
    Inbox,
    dispatch_messages,
    encode_messages,
)
from milemarker.llm.relays import RelayAggregation, PairRoute, Route, WordRoute
from milemarker.llm.tables import ScratchStorage


def group_into_inboxes(messages: pa.Table) -> list[Inbox]:
    receivers = messages["receiver"]
    return [
        Inbox(messages.filter(pc.equal(receivers, receiver)))
        for receiver in receivers.unique()
    ]


def ids_of(sender: int) -> np.ndarray:
    """Return id 0, a hot key shared by all senders, plus 40 random ids seeded by the sender."""
    return np.append(
        0, 1 + np.random.default_rng(sender).choice(500, 40, replace=False)
    )


KEY_BUILDERS = {
    Route: lambda ids: ids,
    PairRoute: lambda ids: (ids % 3, ids),
    WordRoute: lambda ids: pa.array(
        [f"w{n} ".encode() for n in ids], pa.large_binary()
    ),
}


@pytest.mark.parametrize("keyed", KEY_BUILDERS)
@pytest.mark.parametrize(
    ("senders", "levels"), [(4, 0), (5, 1), (16, 1), (50, 2), (64, 2)]
)
def test_messages_per_group_do_not_exceed_fan_in(keyed, senders, levels):
    route = keyed("counted", senders, owners=senders, fan_in=4)
    assert route.relay_levels == levels
    sent = []
    for sender in range(senders):
        keys = KEY_BUILDERS[keyed](ids_of(sender))
        sent.append(
            route.post(sender, route.stops(sender, keys), keys, 1 + ids_of(sender))
        )
    hops = [pa.concat_tables(sent)]
    for level in range(1, levels + 1):
        hops.append(
            pa.concat_tables(
                next(route.relay(level, inbox))
                for inbox in group_into_inboxes(hops[-1])
            )
        )

    for hop in hops:
        records = hop.filter(pc.equal(hop["kind"], "counted"))
        for column in ("sender", "receiver"):
            assert max(Counter(records[column].to_pylist()).values()) <= 4
    occurrences = Counter(n for sender in range(senders) for n in ids_of(sender))
    actual = np.concatenate(
        [route.receive(inbox).sums[0] for inbox in group_into_inboxes(hops[-1])]
    )
    assert sorted(actual) == sorted((1 + n) * count for n, count in occurrences.items())


def test_replies_are_routed_back_to_every_sender(spark):
    route = Route("counted", senders=6, owners=5, fan_in=2)
    senders = range(6)
    stops = [route.stops(sender, ids_of(sender)) for sender in senders]
    sent = [route.post(n, stops[n], ids_of(n), np.ones(41, np.int64)) for n in senders]
    messages_df = spark.createDataFrame(pa.concat_tables(sent), MESSAGE_SCHEMA)
    aggregation = RelayAggregation(route, messages_df, ScratchStorage(spark, "relays"))

    replies = []
    for owner_inbox in group_into_inboxes(aggregation.mail.toArrow()):
        received = route.receive(owner_inbox)
        replies.append(
            received.reply("totals", owner_inbox.owner, received.keys, *received.sums)
        )
    answers_df = aggregation.answers(
        spark.createDataFrame(pa.concat_tables(replies), MESSAGE_SCHEMA), "totals"
    )

    occurrences = Counter(n for sender in senders for n in ids_of(sender))
    actual = {
        inbox.owner: inbox.answers("totals", stops[inbox.owner], 2).T.tolist()
        for inbox in group_into_inboxes(answers_df.toArrow())
    }
    assert actual == {
        sender: [[n, occurrences[n]] for n in ids_of(sender)] for sender in senders
    }


def test_groups_are_partitioned_evenly_in_one_shuffle(spark):
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    owners = np.arange(num_tasks * GROUPS_PER_TASK)
    messages_df = spark.createDataFrame(
        encode_messages("numbers", 0, owners, owners), MESSAGE_SCHEMA
    )
    result_df = dispatch_messages(
        [messages_df],
        lambda inbox: [pa.table({"n": [inbox.owner]})],
        len(owners),
        "n long",
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in result_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes == dict.fromkeys(range(num_tasks), GROUPS_PER_TASK)

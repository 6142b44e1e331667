"""Streaming job that maintains the suppression (do-not-contact) list."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milemarker.functions.predicates import is_high_pressure
from milemarker.operators.contact_policy import contact_signals, contact_status
from milemarker.operators.facts import attach
from milemarker.sources.keyed_table import KeyedTable
from milemarker.streaming.feeds import deduplicate_within_partitions
from milemarker.streaming.job import StreamJob


class SuppressionList(StreamJob):
    """Track users who opted out, unsubscribed or were over-contacted. Users are never removed.

    Uses the same rules as batch suppression. All users are re-evaluated at startup to backfill
    opt-outs, which appear in neither feed, and users whose signals arrived before their account.
    """

    feeds = ("app_events", "touchpoints")
    fixed = ("app_users",)

    def start(
        self, events: DataFrame, touchpoints: DataFrame, users: DataFrame
    ) -> list[StreamingQuery]:
        def process_batch(updated_signals: DataFrame, _: int) -> None:
            self._signals.merge(updated_signals)
            self._list.merge(_filter_suppressed(users.join(updated_signals, "user_id")))

        existing = self.read()
        suppressed = _filter_suppressed(attach(users, self._signals.read())).select(
            *existing.columns
        )
        self._list.merge(suppressed.subtract(existing))

        high_pressure_touches = touchpoints.filter(is_high_pressure())
        touches = deduplicate_within_partitions(
            high_pressure_touches,
            "touchpoint_id",
            "user_id",
            "channel",
            "touchpoint_rank",
        )
        return [
            self._for_each_batch(
                contact_signals(events, touches), process_batch, "suppression_list"
            )
        ]

    def read(self) -> DataFrame:
        return self._list.read()

    @property
    def _signals(self) -> KeyedTable:
        schema = "user_id string, unsubscribed_on date, high_pressure_contacts long"
        return self._keyed_table("contact_signals", schema, ["user_id"])

    @property
    def _list(self) -> KeyedTable:
        schema = (
            "user_id string, opted_out boolean, unsubscribed boolean, over_contacted boolean, "
            "unsubscribed_on date"
        )
        return self._keyed_table("suppression_list", schema, ["user_id"])


def _filter_suppressed(users_with_signals: DataFrame) -> DataFrame:
    return contact_status(users_with_signals).filter("suppressed")

"""Streaming activity metrics per user, per day and per cohort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milemarker.functions.arithmetic import safe_divide
from milemarker.functions.columns import make_struct, explode_structs
from milemarker.functions.dates import within_days
from milemarker.functions.predicates import arrival_delay_days, is_event
from milemarker.operators.activity import ACTIVATION_DAYS
from milemarker.operators.retention import cohort_month, cohort_sizes
from milemarker.sources.keyed_table import KeyedTable
from milemarker.sources.schemas import TABLES
from milemarker.sources.storage import materialize_as_parquet
from milemarker.streaming.feeds import deduplicate_within_partitions
from milemarker.streaming.job import StreamJob
from milemarker.vocabulary import FEATURE_USE, LOGIN, SERVICE_EVENTS, UNSUBSCRIBE

# Events received more than this many days after their event date go to the late events table.
ALLOWED_DELAY_DAYS = 7


class UserActivity(StreamJob):
    """Maintain one row per user with their first and last event and their event counts."""

    feeds = ("app_events",)

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        signed_in_df = events.filter(F.col("user_id").isNotNull())
        order_columns = ("event_timestamp", "event_id", "event_name")
        last_event = F.max(F.struct(*order_columns))
        activity_df = (
            self._first_copies(
                signed_in_df.select("user_id", *order_columns), "event_id"
            )
            .groupBy("user_id")
            .agg(
                F.min("event_timestamp").alias("first_event_date"),
                last_event["event_timestamp"].alias("last_event_date"),
                F.count("*").alias("events"),
                F.count_if(is_event(LOGIN)).alias("logins"),
                F.count_if(is_event(FEATURE_USE)).alias("feature_uses"),
                last_event["event_name"].alias("last_event_name"),
                F.bool_or(is_event(UNSUBSCRIBE)).alias("unsubscribed"),
            )
        )
        return [self._upsert(activity_df, self._users, "user_activity")]

    def read(self) -> DataFrame:
        return self._users.read()

    @property
    def _users(self) -> KeyedTable:
        schema = (
            "user_id string, first_event_date date, last_event_date date, events long, "
            "logins long, feature_uses long, last_event_name string, unsubscribed boolean"
        )
        return self._keyed_table("user_activity", schema, ["user_id"])


class DailyActivity(StreamJob):
    """Count events and exact distinct users per day and event name, separating out late events.

    Lateness is based on each event's own arrival delay. With a watermark, one device with clock
    skew could cause all other events to be treated as late.
    """

    feeds = ("app_events",)

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        is_late = arrival_delay_days() > ALLOWED_DELAY_DAYS
        # Explode each event into an event ID row and a user ID row to deduplicate both in one pass.
        counter_entries = explode_structs(
            [
                make_struct(
                    counter=F.when(is_late, "late_events").otherwise("events"),
                    member="event_id",
                ),
                make_struct(
                    counter=F.lit("users"), member=F.when(~is_late, F.col("user_id"))
                ),
            ]
        )
        exploded_df = events.select(
            F.col("event_timestamp").alias("event_date"), "event_name", counter_entries
        )
        counters = ("events", "users", "late_events")
        counts_df = (
            self._first_copies(exploded_df.filter(F.col("member").isNotNull()))
            .groupBy("event_date", "event_name")
            .agg(
                *(F.count_if(F.col("counter") == name).alias(name) for name in counters)
            )
        )
        late_events_df = self._first_copies(events.filter(is_late), "event_id")
        return [
            self._upsert(counts_df, self._days, "daily_activity"),
            self._append(late_events_df, "late_events"),
        ]

    def read(self) -> DataFrame:
        return self._days.read()

    def late_events(self) -> DataFrame:
        """Read the late-arriving events with all their columns."""
        return self.spark.read.schema(TABLES["app_events"]).parquet(
            self._path("late_events")
        )

    @property
    def _days(self) -> KeyedTable:
        schema = "event_date date, event_name string, events long, users long, late_events long"
        return self._keyed_table("daily_activity", schema, ["event_date", "event_name"])


class ServiceActiveRate(StreamJob):
    """Maintain the service active rate, the north-star metric, per registration cohort.

    Event IDs are not needed, because deduplicating by user also handles redelivered events. Cohort
    sizes are computed once at startup, and each micro-batch updates only cohorts that gained an
    active user. An event counts only if its user is already in the users table when it arrives.
    """

    feeds = ("app_events",)
    fixed = ("app_users",)

    def start(self, events: DataFrame, users: DataFrame) -> list[StreamingQuery]:
        cohort_sizes_df = materialize_as_parquet(cohort_sizes(users))
        existing_counts_df = self.read().select("cohort_month", "service_active_users")
        self._publish(
            cohort_sizes_df.join(existing_counts_df, "cohort_month", "left").fillna(0)
        )

        def upsert_batch(changed_cohorts_df: DataFrame, _: int) -> None:
            self._publish(cohort_sizes_df.join(changed_cohorts_df, "cohort_month"))

        active_counts_df = (
            deduplicate_within_partitions(
                events.filter(is_event(*SERVICE_EVENTS)), "user_id", "event_timestamp"
            )
            .join(users, "user_id")
            .filter(within_days("event_timestamp", "register_date", 0, ACTIVATION_DAYS))
            .dropDuplicates(["user_id"])
            .groupBy(cohort_month())
            .agg(F.count("*").alias("service_active_users"))
        )
        return [
            self._for_each_batch(active_counts_df, upsert_batch, "service_active_rate")
        ]

    def read(self) -> DataFrame:
        return self._cohorts.read()

    def _publish(self, cohorts_df: DataFrame) -> None:
        rate = safe_divide("service_active_users", "cohort_users")
        self._cohorts.merge(cohorts_df.withColumn("service_active_rate", rate))

    @property
    def _cohorts(self) -> KeyedTable:
        schema = (
            "cohort_month string, cohort_users long, service_active_users long, "
            "service_active_rate double"
        )
        return self._keyed_table("service_active_rate", schema, ["cohort_month"])

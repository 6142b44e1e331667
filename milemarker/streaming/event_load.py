"""Deduplicate overlapping event extracts and load them into the event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milemarker.functions.columns import case_when
from milemarker.functions.predicates import arrival_delay_days
from milemarker.operators.frames import union_all
from milemarker.sources.batch_table import BatchTable
from milemarker.sources.schemas import TABLES
from milemarker.streaming.job import StreamJob


class EventLoader(StreamJob):
    """Write each event exactly once to either the date-partitioned event table or quarantine."""

    feeds = ("app_events",)

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        rejection_reason = case_when(
            [
                (F.col("user_id").isNull(), "missing_user"),
                (arrival_delay_days() < 0, "dated_after_arrival"),
            ]
        )
        new_events_df = self._first_copies(events, "event_id").withColumn(
            "reason", rejection_reason
        )
        return [self._for_each_batch(new_events_df, self._store, "event_load")]

    def read(self) -> DataFrame:
        """Count stored, quarantined and late-arriving stored events per event date."""
        is_accepted = F.col("reason").isNull()
        return (
            union_all([self.stored.read(), self.quarantine.read()])
            .groupBy(F.col("event_timestamp").alias("event_date"))
            .agg(
                F.count_if(is_accepted).alias("stored_events"),
                F.count("reason").alias("quarantined_events"),
                F.count_if(is_accepted & (arrival_delay_days() > 0)).alias(
                    "late_events"
                ),
            )
        )

    @property
    def stored(self) -> BatchTable:
        """The table of accepted events, partitioned by event date."""
        schema = TABLES["app_events"]
        return BatchTable(self.spark, self._path("events"), schema, ["event_timestamp"])

    @property
    def quarantine(self) -> BatchTable:
        """The table of rejected events, each with its rejection ``reason``."""
        schema = StructType([*TABLES["app_events"]]).add("reason", "string")
        return BatchTable(self.spark, self._path("quarantined_events"), schema)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("reason").isNotNull()
        # Rebalancing splits skewed dates across tasks and still writes one file per small date.
        # Range partitioning would too, but it scans the batch again to sample partition bounds.
        accepted_df = batch_df.filter(~is_rejected).hint("rebalance", "event_timestamp")
        self.stored.write(accepted_df, batch_id)
        self.quarantine.write(batch_df.filter(is_rejected), batch_id)

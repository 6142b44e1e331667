"""Streaming join of click and intent events to the touchpoints that caused them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from milemarker.functions.dates import explode_range
from milemarker.functions.predicates import is_event
from milemarker.operators.facts import filter_attributable_touches
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join
from milemarker.sources.batch_table import BatchTable
from milemarker.sources.schemas import TABLES
from milemarker.streaming.job import StreamJob
from milemarker.vocabulary import CLICK, INTENT

RESPONSE_WINDOW_DAYS = 14

_TOUCH_COLUMNS = (
    "touchpoint_id",
    "user_id",
    "campaign_id",
    "channel",
    "touchpoint_time",
)
_RESPONSE_COLUMNS = ("event_id", "touchpoint_id", "event_name", "event_timestamp")
_MATCH_SCHEMA = (
    "event_id string, touchpoint_id string, event_name string, user_id string, "
    "campaign_id string, channel string, response_days int"
)


class TouchResponses(StreamJob):
    """Match delivered touches to clicks and intents within 14 days, regardless of arrival order.

    Without a watermark, a stream-stream join would keep both inputs in executor state forever and
    send all responses to a hot touchpoint to one task. Instead, rows are persisted to tables, and
    each match is emitted by the micro-batch in which its second row arrives. Only dates that can
    match are read.
    """

    feeds = ("touchpoints", "app_events")

    def start(self, touchpoints: DataFrame, events: DataFrame) -> list[StreamingQuery]:
        touches = filter_attributable_touches(touchpoints)
        responses = events.filter(
            is_event(CLICK, INTENT) & F.col("touchpoint_id").isNotNull()
        )
        combined = union_all(
            [touches.select(*_TOUCH_COLUMNS), responses.select(*_RESPONSE_COLUMNS)]
        )
        deduplicated = self._first_copies(combined, "touchpoint_id", "event_id")
        return [self._for_each_batch(deduplicated, self._absorb, "touch_responses")]

    def read(self) -> DataFrame:
        return self._matches.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        touches = batch_df.filter(F.col("event_id").isNull()).select(*_TOUCH_COLUMNS)
        responses = batch_df.filter(F.col("event_id").isNotNull()).select(
            *_RESPONSE_COLUMNS
        )
        touch_dates = _date_literals_in_window(
            responses, "event_timestamp", -RESPONSE_WINDOW_DAYS, 0
        )
        response_dates = _date_literals_in_window(
            touches, "touchpoint_time", 0, RESPONSE_WINDOW_DAYS
        )
        stored_touches = self._touches.read(before_batch=batch_id).filter(
            F.col("touchpoint_time").isin(touch_dates)
        )
        stored_responses = self._responses.read(before_batch=batch_id).filter(
            F.col("event_timestamp").isin(response_dates)
        )
        matches = union_all(
            [
                _match(responses, touches.union(stored_touches)),
                _match(stored_responses, touches),
            ]
        )
        self._matches.write(matches, batch_id)
        # Sort by date so that later batches benefit from data skipping on their date filters.
        self._touches.write(touches.sortWithinPartitions("touchpoint_time"), batch_id)
        self._responses.write(
            responses.sortWithinPartitions("event_timestamp"), batch_id
        )

    @property
    def _touches(self) -> BatchTable:
        schema = StructType([TABLES["touchpoints"][name] for name in _TOUCH_COLUMNS])
        return BatchTable(self.spark, self._path("seen_touches"), schema)

    @property
    def _responses(self) -> BatchTable:
        schema = StructType([TABLES["app_events"][name] for name in _RESPONSE_COLUMNS])
        return BatchTable(self.spark, self._path("seen_responses"), schema)

    @property
    def _matches(self) -> BatchTable:
        return BatchTable(
            self.spark, self._path("touch_responses"), StructType.fromDDL(_MATCH_SCHEMA)
        )


def _match(responses: DataFrame, touches: DataFrame) -> DataFrame:
    return (
        salted_join(
            responses, touches, ["touchpoint_id"], spread_by="event_id", how="inner"
        )
        .withColumn("response_days", F.datediff("event_timestamp", "touchpoint_time"))
        .filter(F.col("response_days").between(0, RESPONSE_WINDOW_DAYS))
    )


def _date_literals_in_window(
    df: DataFrame, date_column: str, start_offset: int, end_offset: int
) -> list[Column]:
    """Return literals for all dates ``start_offset`` to ``end_offset`` days from any row's date."""
    window_days = explode_range(
        F.unix_date(date_column) + start_offset, F.unix_date(date_column) + end_offset
    )
    epoch_days = (
        df.select(date_column).distinct().select(window_days).distinct().collect()
    )
    return [F.date_from_unix_date(F.lit(epoch_day)) for (epoch_day,) in epoch_days]

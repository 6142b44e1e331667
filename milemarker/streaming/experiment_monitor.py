"""Streaming conversion metrics for an experiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milemarker.functions.arithmetic import safe_divide, total
from milemarker.functions.columns import make_struct, explode_structs
from milemarker.functions.dates import explode_range
from milemarker.functions.predicates import is_paid
from milemarker.operators.experiments import CONVERSION_DAYS
from milemarker.sources.keyed_table import KeyedTable
from milemarker.sources.storage import materialize_as_parquet
from milemarker.streaming.feeds import deduplicate_within_partitions
from milemarker.streaming.job import StreamJob

_DAY_COLUMN = "days_since_assignment"


class ExperimentMonitor(StreamJob):
    """Track cumulative converted users and revenue per variant for days 0-30 after assignment.

    An order marks its user as converted on the order day and every later day. Conversions are
    deduplicated by user and day, so totals never decrease, and a late-arriving order with an
    earlier date adds only the days before the previously known conversion. Variant sizes are
    computed once at startup, and each micro-batch upserts only the totals that changed.
    """

    feeds = ("app_orders",)
    fixed = ("experiment_assignments",)

    def start(self, orders: DataFrame, assignments: DataFrame) -> list[StreamingQuery]:
        variant_sizes = materialize_as_parquet(
            assignments.groupBy("variant").agg(F.count("*").alias("assigned_users"))
        )
        variant_days = variant_sizes.withColumn(
            _DAY_COLUMN, explode_range(F.lit(0), F.lit(CONVERSION_DAYS))
        )
        stored_totals = self.read().select(
            "variant", _DAY_COLUMN, "converted_users", "revenue"
        )
        self._publish(
            variant_days.join(stored_totals, ["variant", _DAY_COLUMN], "left").fillna(0)
        )

        def process_batch(updated_totals: DataFrame, _: int) -> None:
            self._publish(variant_sizes.join(updated_totals, "variant"))

        return [
            self._for_each_batch(
                _cumulative_conversion_curves(orders, assignments),
                process_batch,
                "experiment_monitor",
            )
        ]

    def read(self) -> DataFrame:
        return self._monitor.read()

    def _publish(self, daily_totals: DataFrame) -> None:
        conversion_rate = safe_divide("converted_users", "assigned_users")
        self._monitor.merge(daily_totals.withColumn("conversion_rate", conversion_rate))

    @property
    def _monitor(self) -> KeyedTable:
        schema = (
            f"variant string, {_DAY_COLUMN} int, assigned_users long, converted_users long, "
            "conversion_rate double, revenue double"
        )
        return self._keyed_table("experiment_monitor", schema, ["variant", _DAY_COLUMN])


def _cumulative_conversion_curves(
    orders: DataFrame, assignments: DataFrame
) -> DataFrame:
    order_day = F.datediff("order_timestamp", "assigned_at")
    purchases = (
        deduplicate_within_partitions(
            orders.filter(is_paid()),
            "order_id",
            "user_id",
            "order_timestamp",
            "gross_revenue",
        )
        .join(assignments, "user_id")
        .filter(order_day.between(0, CONVERSION_DAYS))
    )
    is_buyer = F.col("is_buyer")
    last_day = F.lit(CONVERSION_DAYS)
    dedup_keys = explode_structs(
        [
            make_struct(is_buyer=F.lit(True), member="user_id"),
            make_struct(is_buyer=F.lit(False), member="order_id"),
        ]
    )
    # Buyers are deduplicated per day. Orders are deduplicated once, then expanded to later days.
    return (
        purchases.select(
            "variant", order_day.alias(_DAY_COLUMN), "gross_revenue", dedup_keys
        )
        .withColumn(
            _DAY_COLUMN,
            explode_range(
                _DAY_COLUMN, F.when(is_buyer, last_day).otherwise(F.col(_DAY_COLUMN))
            ),
        )
        .dropDuplicates(["is_buyer", "member", _DAY_COLUMN])
        .withColumn(
            _DAY_COLUMN,
            explode_range(
                _DAY_COLUMN, F.when(is_buyer, F.col(_DAY_COLUMN)).otherwise(last_day)
            ),
        )
        .groupBy("variant", _DAY_COLUMN)
        .agg(
            F.count_if(is_buyer).alias("converted_users"),
            total(F.when(~is_buyer, F.col("gross_revenue")))
            .cast("double")
            .alias("revenue"),
        )
    )

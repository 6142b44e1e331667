"""Conversion paths: the sequences of touchpoints that lead to orders.

Touchpoints get a global position, ordered by user, date and id. A path is then a range of
positions, so work on a high-volume user can be split into blocks of consecutive positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide
from milemarker.functions.columns import ColumnOrName
from milemarker.functions.dates import explode_range
from milemarker.functions.predicates import is_paid
from milemarker.operators.facts import (
    deduplicate_touches,
    filter_attributable_touches,
    daily_paid_orders,
    paid_orders,
)
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join
from milemarker.operators.ranking import add_row_position
from milemarker.sources.storage import materialize

TOUCHES_PER_BLOCK = 1024
# Delimiter between the channels in a path string, with a space on each side.
PATH_SEPARATOR = ">"

_ORDERS_PER_SHARD = 1024
_PATHS_PER_SHARD = 256


def path_touches(
    orders: DataFrame, touchpoints: DataFrame, label_col: str = "channel"
) -> DataFrame:
    """Return the distinct touches on at least one conversion path, including ``label_col``.

    Most owners never buy, so this greatly reduces the input to later steps.
    """
    last_purchase = (
        orders.filter(is_paid())
        .groupBy("user_id")
        .agg(F.max("order_timestamp").alias("last_paid"))
    )
    buyer_touches = salted_join(
        filter_attributable_touches(touchpoints),
        last_purchase,
        ["user_id"],
        spread_by="touchpoint_id",
        how="inner",
    )
    eligible_touches = buyer_touches.filter(
        F.col("touchpoint_time") <= F.col("last_paid")
    )
    return eligible_touches.select(
        "touchpoint_id", "user_id", "touchpoint_time", label_col
    ).distinct()


def add_journey_position(touches: DataFrame) -> DataFrame:
    """Add a global ``position`` that is consecutive and chronological within each user."""
    return add_row_position(
        touches, ["user_id", "touchpoint_time", "touchpoint_id"]
    ).drop("population")


def with_previous_channel(
    touches: DataFrame, block_size: int = TOUCHES_PER_BLOCK
) -> DataFrame:
    """Add ``previous_channel`` to ``add_journey_position`` output; null for a user's first touch.

    The last touch of each block is replicated into the next so ``lag`` works across the boundary.
    """
    current_block = integer_divide("position", block_size)
    blocks = F.sequence(
        current_block, integer_divide(F.col("position") + 1, block_size)
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("position")
    return (
        touches.withColumn("block", F.explode(blocks))
        .withColumn("previous_channel", F.lag("channel").over(block_window))
        .filter(F.col("block") == current_block)
        .drop("block")
    )


def touch_paths(
    orders: DataFrame, touchpoints: DataFrame, block_size: int = TOUCHES_PER_BLOCK
) -> DataFrame:
    """Pair each paid order with its prior delivered touches, ranked from both ends of the path.

    This is the audit table for attribution, with one row per touch on each path. Rows fan out
    only in the final join, in tiles of one touch block by one order shard, and are never shuffled
    or sorted. Materialized intermediates hold only one row per touch and one per order.
    """
    touches = add_journey_position(path_touches(orders, touchpoints))
    paths = _with_path_ends(orders, touches, "position").filter(
        F.col("first").isNotNull()
    )
    blocks = F.sequence(
        integer_divide("first", block_size), integer_divide("last", block_size)
    )
    exploded_block = F.explode(blocks).alias("block")
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path_bounds = paths.select("order_id", "user_id", "gross_revenue", "first", "last")
    path_bounds = materialize(path_bounds.repartition(num_partitions, "order_id"))
    order_touch_pairs = salted_join(
        path_bounds.select("*", exploded_block),
        touches.withColumn("block", integer_divide("position", block_size)),
        ["user_id", "block"],
        spread_by="order_id",
        how="inner",
        census=paths_per_block(path_bounds, block_size),
        weight="paths",
        rows_per_shard=_ORDERS_PER_SHARD,
        expands=True,
    )
    return order_touch_pairs.filter(F.col("position") <= F.col("last")).select(
        "order_id",
        "touchpoint_id",
        "user_id",
        "channel",
        "touchpoint_time",
        "gross_revenue",
        *path_positions(F.col("position"), F.col("first"), F.col("last")),
    )


def paths_per_block(path_bounds: DataFrame, block_size: int) -> DataFrame:
    """Count the ``paths`` overlapping each user's ``block``, using only ``first`` and ``last``.

    A user's paths all start at the same touch, so a block overlaps those ending in or after it.
    """
    first_block, last_block = (
        integer_divide(bound, block_size).alias(bound) for bound in ("first", "last")
    )
    descending_window = Window.partitionBy("user_id").orderBy(F.desc("last"))
    range_start = F.coalesce(F.lead("last").over(descending_window) + 1, "first")
    return (
        path_bounds.groupBy("user_id", first_block, last_block)
        .count()
        .withColumns(
            {"paths": F.sum("count").over(descending_window), "since": range_start}
        )
        .select(
            "user_id", explode_range("since", F.col("last")).alias("block"), "paths"
        )
    )


def path_positions(position: Column, first: Column, last: Column) -> list[Column]:
    """Return columns for a touch's rank from each end of its path and for the path length."""
    return [
        (position - first + 1).alias("rn_first"),
        (last - position + 1).alias("rn_last"),
        (last - first + 1).alias("touch_count"),
    ]


def conversion_paths(
    orders: DataFrame, touchpoints: DataFrame, block_size: int = TOUCHES_PER_BLOCK
) -> DataFrame:
    """Aggregate orders, buyers, revenue and duration per channel sequence.

    Consecutive repeats of a channel are collapsed. High-volume users have very long path strings,
    so paths are stored in blocks and keyed by a hash of the preceding full blocks plus the text of
    the last block. The full string is built only once per output row.
    """
    touches = add_journey_position(path_touches(orders, touchpoints))
    steps = materialize(_build_path_steps(touches, block_size))
    blocks = _build_path_blocks(steps, block_size)
    purchases = _purchase_days(orders, touches, steps)
    purchases_with_last_block = salted_join(
        materialize(purchases.withColumn("block", integer_divide("step", block_size))),
        blocks,
        ["user_id", "block"],
        spread_by="day",
        rows_per_shard=_PATHS_PER_SHARD,
    )
    path_suffix = F.array_join(
        F.slice("labels", 1, F.col("step") % block_size + 1), PATH_SEPARATOR
    )

    def order_weighted_mean(name: str) -> Column:
        return F.sum(F.col(name).cast("double") * F.col("orders")) / F.sum("orders")

    paths = purchases_with_last_block.groupBy(
        "block", "before", path_suffix.alias("text")
    ).agg(
        F.min("user_id").alias("user_id"),
        F.struct(
            F.sum("orders").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("gross_revenue").alias("gross_revenue"),
            *(
                order_weighted_mean(name).alias(f"avg_{name}")
                for name in ("touches", "days_to_order")
            ),
        ).alias("figures"),
    )
    paths_with_id = materialize(paths.withColumn("id", F.monotonically_increasing_id()))
    return _reconstruct_path_text(paths_with_id, blocks)


def attribution_reconciliation(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Aggregate paid orders by the shop's recorded channel and the last-touch channel."""
    touch_struct = F.struct("touchpoint_time", "touchpoint_id", "channel")
    recorded_channels = deduplicate_touches(touchpoints, "channel").select(
        F.col("touchpoint_id").alias("attributed_touchpoint_id"),
        F.col("channel").alias("recorded_channel"),
    )
    orders_with_channels = salted_join(
        _with_path_ends(orders, filter_attributable_touches(touchpoints), touch_struct),
        recorded_channels,
        ["attributed_touchpoint_id"],
        spread_by="order_id",
        census=orders,
    )
    is_same_touch = F.col("last.touchpoint_id") == F.col("attributed_touchpoint_id")
    return orders_with_channels.groupBy(
        "recorded_channel", F.col("last.channel").alias("last_touch_channel")
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(is_same_touch).alias("same_touch_orders"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )


def _build_path_steps(touches: DataFrame, block_size: int) -> DataFrame:
    """Return one row per step of a user's path: its ``label``, ``day`` and zero-based ``step``.

    Channel names containing the separator are split, so identical path strings have identical steps.
    """
    channel_changes = with_previous_channel(touches, block_size).filter(
        ~F.col("channel").eqNullSafe(F.col("previous_channel"))
    )
    labels = channel_changes.select(
        "user_id",
        F.col("touchpoint_time").alias("day"),
        F.col("position").alias("touch"),
        F.posexplode(F.split(F.format_string(" %s ", "channel"), PATH_SEPARATOR)).alias(
            "n", "label"
        ),
    )
    ranked_labels = add_row_position(labels, ["touch", "n"])
    start_positions = ranked_labels.groupBy("user_id").agg(
        F.min("position").alias("start")
    )
    return salted_join(
        ranked_labels, start_positions, ["user_id"], spread_by="position"
    ).select(
        "user_id", "day", "label", (F.col("position") - F.col("start")).alias("step")
    )


def _build_path_blocks(steps: DataFrame, block_size: int) -> DataFrame:
    """Collect ``labels`` per user and ``block``; ``before`` is a 128-bit hash of prior blocks."""
    labels = F.sort_array(F.collect_list(F.struct("step", "label")))["label"].alias(
        "labels"
    )
    blocks = materialize(
        steps.groupBy("user_id", integer_divide("step", block_size).alias("block")).agg(
            labels
        )
    )
    # Shuffle only two hashes per block, since a single task processes each user's window.
    block_hashes = {
        f"half{seed}": F.xxhash64(F.lit(seed), "block", "labels") for seed in (0, 1)
    }
    preceding_window = Window.partitionBy("user_id").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hash = F.array(
        *(F.bit_xor(name).over(preceding_window) for name in block_hashes)
    ).alias("before")
    prefix_hashes = blocks.withColumns(block_hashes).select(
        "user_id", "block", prefix_hash
    )
    return blocks.join(prefix_hashes, ["user_id", "block"], "left")


def _purchase_days(
    orders: DataFrame, touches: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return the ``daily_paid_orders`` rows that have a path.

    Adds the path's last ``step``, its number of ``touches`` and ``days_to_order``.
    """
    daily_touches = touches.groupBy(
        "user_id", F.col("touchpoint_time").alias("day")
    ).count()
    daily_steps = steps.groupBy("user_id", "day").agg(F.max("step").alias("step"))
    cumulative_window = Window.partitionBy("user_id").orderBy("day")
    first_touch_day = F.min(F.when(F.col("count") > 0, F.col("day"))).over(
        cumulative_window
    )
    cumulative_cols = {
        "step": F.max("step").over(cumulative_window),
        "touches": F.sum("count").over(cumulative_window),
        "days_to_order": F.datediff("day", first_touch_day),
    }
    timeline = union_all(
        [daily_paid_orders(orders), daily_touches, daily_steps]
    ).withColumns(cumulative_cols)
    return timeline.filter(F.col("orders").isNotNull() & F.col("step").isNotNull())


def _reconstruct_path_text(paths: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build each path string from a representative buyer's full blocks and the final ``text``."""
    prefix_block = explode_range(F.lit(0), F.col("block") - 1).alias("block")
    prefix_keys = paths.select("id", "user_id", prefix_block)
    prefix_blocks = salted_join(
        prefix_keys,
        blocks,
        ["user_id", "block"],
        spread_by="id",
        how="inner",
        expands=True,
    )
    fragments = union_all(
        [
            paths,
            prefix_blocks.withColumn("text", F.array_join("labels", PATH_SEPARATOR)),
        ]
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    full_paths = fragments.groupBy("id").agg(
        F.array_join(sorted_texts, PATH_SEPARATOR).alias("padded"),
        F.max("figures").alias("figures"),
    )
    path = F.substring("padded", 2, F.length("padded") - 2)
    return full_paths.select(path.alias("path"), "figures.*")


def _with_path_ends(
    orders: DataFrame, touches: DataFrame, sort_key: ColumnOrName
) -> DataFrame:
    """Return each paid order with the ``sort_key`` of its path's ``first`` and ``last`` touch.

    Both are null if the order has no path. The key must sort a user's touches in journey order.
    """
    join_keys = ["user_id", "order_timestamp"]
    daily_bounds = touches.groupBy(
        "user_id", F.col("touchpoint_time").alias("order_timestamp")
    ).agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    order_days = (
        orders.filter(is_paid())
        .select(*join_keys, F.lit(True).alias("ordered"))
        .distinct()
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("order_timestamp")
    path_bounds = (
        union_all([daily_bounds, order_days])
        .withColumns(
            {
                "first": F.min("first").over(cumulative_window),
                "last": F.max("last").over(cumulative_window),
            }
        )
        .filter("ordered")
        .drop("ordered")
    )
    paid_df = paid_orders(orders, "attributed_touchpoint_id")
    return salted_join(
        paid_df, path_bounds, join_keys, spread_by="order_id", census=orders
    )

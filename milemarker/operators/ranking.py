"""Exact row numbers, running totals and quantiles for tables of any size.

A window over a whole table, or over one very large group, runs in a single task. To avoid that,
rows are range-partitioned and sorted, and each partition is offset by the total preceding it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide
from milemarker.functions.columns import ColumnOrName
from milemarker.sources.storage import materialize


def add_row_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a consecutive 1-based row number as ``position`` and the group size as ``population``.

    ``order_by`` should end in a unique key, which makes positions deterministic and lets ties span
    partitions. ``within`` restarts the numbering per group and suits a few groups of any size.
    The result is range-partitioned in sort order; by default Spark chooses the partition count.
    """
    segments = _sort_into_segments(df, order_by, within, num_partitions)
    with_offsets = _add_segment_offsets(segments, F.count("*"), within)
    position = F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    return with_offsets.select(*df.columns, position.alias("position"), "population")


def add_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive ``running_total`` of ``value_col`` and its group total as ``population``."""
    segments = _sort_into_segments(df, order_by, within)
    with_offsets = _add_segment_offsets(segments, F.sum(value_col), within)
    running_total = F.col("_before") + F.sum(value_col).over(
        Window.partitionBy("_piece").orderBy("_row")
    )
    return with_offsets.select(
        *df.columns, running_total.alias("running_total"), "population"
    )


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions_fn: Callable[[Column], list[Column]],
) -> dict[str, list[float]]:
    """Return the values at the given positions among each numeric column's sorted non-null values.

    ``positions_fn`` maps the non-null count to the desired 1-based positions. All-null columns are
    omitted. This avoids Spark's exact percentile, which collects all distinct values in one task.
    """
    values = df.select(*(F.col(name).cast("double") for name in columns))
    histogram = (
        values.unpivot([], None, "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    cumulative = add_running_total(histogram, "count", ["value"], within=["name"])
    statistic_exprs = [
        F.min(F.when(F.col("running_total") >= position, F.col("value")))
        for position in positions_fn(F.col("population"))
    ]
    return dict(cumulative.groupBy("name").agg(F.array(*statistic_exprs)).collect())


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each numeric column, omitting all-null columns."""
    middle_values = order_statistics(
        df, columns, lambda n: [integer_divide(n + 1, 2), integer_divide(n + 2, 2)]
    )
    return {name: low / 2 + high / 2 for name, (low, high) in middle_values.items()}


def score_deciles(scores: DataFrame) -> DataFrame:
    """Return users with a non-null ``score``, adding ``score_decile`` from 1 (highest) to 10."""
    ranked = add_row_position(
        scores.filter(F.col("score").isNotNull()), [F.desc("score"), "user_id"]
    )
    decile = integer_divide(10 * (F.col("position") - 1), F.col("population")) + 1
    return ranked.select(*scores.columns, decile.cast("int").alias("score_decile"))


def sort_and_number(report: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort a small final result and prepend its row number as ``position``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return report.select(position.alias("position"), "*").orderBy("position")


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``; each task emits only its local top ``n``."""
    return sort_and_number(df.orderBy(*order_by).limit(n), order_by)


def _sort_into_segments(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort rows and tag each with its segment (``_piece``): one group's rows in one partition.

    Range boundaries come from a random sample, so the result is materialized. Otherwise a second
    pass, or a retry after executor loss, could see different partitions from the ones counted.
    """
    segment_key = F.struct(F.spark_partition_id().alias("_slice"), *within)
    helper_cols = {"_piece": segment_key, "_row": F.monotonically_increasing_id()}
    sort_keys = [*within, *order_by]
    if num_partitions:
        sorted_df = df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = df.orderBy(*sort_keys)
    return materialize(sorted_df.withColumns(helper_cols))


def _add_segment_offsets(
    segments: DataFrame, size_expr: Column, within: Sequence[str]
) -> DataFrame:
    """Add each segment's offset within its group (``_before``) and the group total (``population``).

    Groups are contiguous, so there are fewer segments than partitions plus groups, which keeps
    the offsets small enough to broadcast.
    """
    segment_sizes = segments.groupBy("_piece").agg(
        size_expr.alias("_size"), F.min("_row").alias("_first_row")
    )
    group_window = Window.partitionBy(*(F.col("_piece")[name] for name in within))
    offsets = segment_sizes.select(
        "_piece",
        "_first_row",
        (
            F.sum("_size").over(group_window.orderBy("_piece._slice")) - F.col("_size")
        ).alias("_before"),
        F.sum("_size").over(group_window).alias("population"),
    )
    return segments.join(F.broadcast(materialize(offsets)), "_piece")

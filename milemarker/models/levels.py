"""Categorical levels of a model, stored as lookup tables that are joined and never collected.

Each category is sized separately. Small categories are broadcast to avoid shuffling on a
low-cardinality column. Only categories too large to broadcast use a shuffle join, with their
skewed levels salted across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import safe_divide
from milemarker.functions.columns import ColumnOrName, make_struct, explode_structs
from milemarker.operators import joins
from milemarker.operators.ranking import add_row_position
from milemarker.sources.storage import materialize

UNKNOWN = "unknown"


class CategorySize(NamedTuple):
    """A category's cardinality and the estimated size of its level table in bytes."""

    levels: int = 0
    bytes: int = 0

    @property
    def is_large(self) -> bool:
        """Whether the table is too large to broadcast or to sort in a single task."""
        return self.bytes > joins.BROADCAST_BYTES


@dataclass(frozen=True)
class Levels:
    """A lookup ``table`` with one row per ``source_column`` and ``level``, plus category sizes.

    Each level has a zero-based ``place`` within its category, in code point order; the
    ``feature_index`` of its one-hot indicator; and that indicator's ``mean`` and population
    standard ``deviation``.
    """

    table: DataFrame
    sizes: Mapping[str, CategorySize]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categories: Sequence[str],
        first_index: int = 0,
        training: Column | bool = True,
    ) -> "Levels":
        """Index every observed level, treating null as ``unknown``.

        Scaling statistics are computed from the ``training`` rows only.
        """
        exploded_levels = explode_structs(
            make_struct(source_column=F.lit(name), level=category_level(name))
            for name in categories
        )
        level_counts = materialize(
            df.select(F.lit(training).alias("training"), exploded_levels)
            .groupBy("source_column", "level")
            .agg(F.count_if("training").alias("rows"))
        )
        category_stats = level_counts.groupBy("source_column").agg(
            F.sum("rows").alias("rows"),
            F.count("*"),
            joins.estimate_table_bytes("level"),
        )
        sizes = dict.fromkeys(categories, CategorySize())
        training_rows = 0
        for row in category_stats.collect():
            sizes[row.source_column], training_rows = CategorySize(*row[2:]), row.rows

        offsets = accumulate(
            (size.levels for size in sizes.values()), initial=first_index
        )
        level_index = F.col("position").cast("int") - 1
        mean = F.coalesce(safe_divide("rows", F.lit(training_rows)), F.lit(0.0))
        table = _add_level_positions(level_counts, sizes).select(
            "source_column",
            "level",
            level_index.alias("place"),
            (value_for_category(dict(zip(sizes, offsets))) + level_index).alias(
                "feature_index"
            ),
            mean.alias("mean"),
            F.sqrt(mean * (1 - mean)).alias("deviation"),
        )
        return cls(table, sizes)

    @property
    def size(self) -> CategorySize:
        """The combined size of all categories."""
        return CategorySize(*map(sum, zip(*self.sizes.values())))

    def stored(self) -> "Levels":
        """Return a copy with the table materialized, so it is not recomputed per category."""
        return replace(self, table=materialize(self.table))

    def attach(self, df: DataFrame, value: ColumnOrName, output_col: str) -> DataFrame:
        """Add an array column with the table's ``value`` for the row's level in each category.

        Unseen levels yield null. The first column of ``df`` should be its key, because it is used
        to salt skewed levels.
        """
        large_categories = [name for name, size in self.sizes.items() if size.is_large]
        category = F.col("source_column")
        lookup_df = self.table.select(
            category, F.concat_ws("\0", category, "level"), value
        )
        # All small categories join to the same table, so Spark broadcasts it only once.
        broadcast_df = F.broadcast(
            lookup_df.filter(~category.isin(large_categories)).drop(category)
        )
        joined = df
        for name in self.sizes:
            join_key = F.concat(F.lit(f"{name}\0"), category_level(name))
            lookup_cols = (f"_{name}", f"_{name}_is")
            if name in large_categories:
                joined = joins.salted_join(
                    joined.withColumn(lookup_cols[0], join_key),
                    lookup_df.filter(category == name)
                    .drop(category)
                    .toDF(*lookup_cols),
                    lookup_cols[:1],
                    spread_by=df.columns[0],
                    census=df.withColumn(lookup_cols[0], join_key),
                )
            else:
                joined = joined.join(
                    broadcast_df.toDF(*lookup_cols),
                    join_key == F.col(lookup_cols[0]),
                    "left",
                )
        value_cols_sql = ", ".join(f"_{name}_is" for name in self.sizes)
        return joined.selectExpr(
            *df.columns, f"array({value_cols_sql}) AS {output_col}"
        )


def category_level(category: str) -> Column:
    """Cast the category column to a string level, replacing null with ``unknown``."""
    return F.coalesce(F.col(category).cast("string"), F.lit(UNKNOWN))


def indicator_name() -> Column:
    """Build the ``feature_name`` column for the level table."""
    return F.concat_ws("_", "source_column", "level").alias("feature_name")


def value_for_category(values: Mapping[str, int]) -> Column:
    """Look up each level table row's ``source_column`` in ``values``."""
    map_literals = (F.lit(item) for pair in values.items() for item in pair)
    return F.create_map(*map_literals)[F.col("source_column")]


def _add_level_positions(
    level_counts: DataFrame, sizes: Mapping[str, CategorySize]
) -> DataFrame:
    """Add each level's ``position`` within its category."""
    if any(size.is_large for size in sizes.values()):
        return add_row_position(level_counts, ["level"], within=["source_column"])
    category_window = Window.partitionBy("source_column").orderBy("level")
    return level_counts.withColumn("position", F.row_number().over(category_window))

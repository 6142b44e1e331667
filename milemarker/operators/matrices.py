"""Distributed inversion of a sparse matrix stored as a DataFrame in coordinate (COO) format."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide
from milemarker.sources.storage import materialize_as_parquet

TILE_SIZE = 512


def invert_matrix(
    entries: DataFrame, size: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Invert a diagonally dominant matrix, returning non-zero ``row``, ``column``, ``value`` entries.

    Uses block Gauss-Jordan elimination on square tiles, with one pass per diagonal tile. Each task
    holds four tiles at a time, and missing entries are treated as zero.
    """
    num_tiles = -(-size // tile_size)
    for pivot in range(num_tiles):
        entries = materialize_as_parquet(
            _eliminate_pivot(entries, pivot, num_tiles, tile_size)
        )
    return entries.filter(F.col("row") < size)


def _eliminate_pivot(
    entries: DataFrame, pivot: int, num_tiles: int, tile_size: int
) -> DataFrame:
    def explode_target_tiles(axis: str) -> Column:
        tile_index = integer_divide(axis, tile_size)
        all_tiles = F.sequence(F.lit(0), F.lit(num_tiles - 1))
        return F.explode(
            F.when(tile_index == pivot, all_tiles).otherwise(F.array(tile_index))
        )

    def update_tile(group: pa.Table) -> pa.Table:
        row, column, value = (
            group[name].to_numpy() for name in ("row", "column", "value")
        )
        target_row = group["down"][0].as_py()
        target_col = group["across"][0].as_py()

        def build_tile(
            row_tile: int, column_tile: int, initial: np.ndarray | None = None
        ) -> np.ndarray:
            dense = np.zeros((tile_size, tile_size)) if initial is None else initial
            mask = (row // tile_size == row_tile) & (column // tile_size == column_tile)
            dense[row[mask] % tile_size, column[mask] % tile_size] = value[mask]
            return dense

        # Pad the last tile with the identity where it extends past the matrix bounds.
        result = np.linalg.inv(build_tile(pivot, pivot, np.eye(tile_size)))
        if target_col != pivot:
            result = result @ build_tile(pivot, target_col)
        if target_row != pivot:
            result = (
                0 if target_col == pivot else build_tile(target_row, target_col)
            ) - build_tile(target_row, pivot) @ result
        rows, columns = np.nonzero(result)
        coordinates = {
            "row": rows + target_row * tile_size,
            "column": columns + target_col * tile_size,
        }
        return pa.table(coordinates | {"value": result[rows, columns]})

    replicated = entries.withColumn("down", explode_target_tiles("row")).withColumn(
        "across", explode_target_tiles("column")
    )
    return replicated.groupBy("down", "across").applyInArrow(
        update_tile, "row long, column long, value double"
    )

"""Column expression helpers shared by several operators."""

from pyspark.sql import Column
from pyspark.sql.functions import explode, lit, pmod, sequence, struct, when, xxhash64


def digest(*cols: Column | str) -> Column:
    """Return a non-null 128-bit hash to use as a compact shuffle or join key for long values."""
    return struct(
        *[xxhash64(lit(field), *cols).alias(field) for field in ("high", "low")]
    )


def assign_tiles(
    is_row: Column, item_hash: Column, num_rows: Column, num_columns: Column
) -> Column:
    """Explode an item into its tile IDs for a blocked all-pairs comparison of two sides.

    The sides are partitioned by ``item_hash`` into ``num_rows`` and ``num_columns`` blocks. Every
    pair of items from opposite sides shares exactly one tile.
    """
    row_start = pmod(item_hash, num_rows) * num_columns
    column = pmod(item_hash, num_columns)
    row_tiles = sequence(row_start, row_start + num_columns - 1)
    column_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    return explode(when(is_row, row_tiles).otherwise(column_tiles))

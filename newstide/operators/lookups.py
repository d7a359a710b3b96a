"""Skew-aware joins between a DataFrame with hot keys and a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from newstide.storage.workspace import materialize_and_check_size

ROWS_PER_SLICE_SETTING = "spark.newstide.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
# Any key outside the n most frequent accounts for less than 1/n of the rows.
_MAX_SALTED_KEYS = 4096


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting those that Spark cannot hash (maps and variants) to string."""
    columns = [
        (col("`{}`".format(name.replace("`", "``"))), dtype)
        for name, dtype in df.dtypes
    ]
    return [
        column.cast("string") if "map<" in dtype or "variant" in dtype else column
        for column, dtype in columns
    ]


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured limit on rows of a single key per task."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


class HotKeys:
    """The skewed join keys of a DataFrame, computed lazily and cached."""

    def __init__(self, df: DataFrame, *keys: str):
        self._rows, self._keys = df, keys

    @cached_property
    def slices(self) -> DataFrame | None:
        """The salt count ``_slices`` for each hot ``_key`` hash, or None if no key is hot."""
        spark = self._rows.sparkSession
        rows_per_slice = get_rows_per_slice(spark)
        counts = self._rows.groupBy(xxhash64(*self._keys)).count()
        hot_counts = counts.where(col("count") > rows_per_slice).orderBy(desc("count"))
        hot_keys = hot_counts.limit(_MAX_SALTED_KEYS).collect()
        values = ", ".join(
            f"({key}L, {-(-num_rows // rows_per_slice)})" for key, num_rows in hot_keys
        )
        return spark.sql(f"VALUES {values} AS hot(_key, _slices)") if hot_keys else None


def _add_slice_counts(
    df: DataFrame, keys: list[str], slice_counts: DataFrame
) -> DataFrame:
    joined = df.join(broadcast(slice_counts), xxhash64(*keys) == col("_key"), "left")
    return joined.withColumn("_slices", coalesce("_slices", lit(1))).drop("_key")


@dataclass(frozen=True)
class LookupTable:
    """A materialized table that picks a skew-safe join strategy based on its measured size.

    A small table is broadcast. For a larger one, the other side's keys are counted first and each
    hot key is salted to spread it across tasks. Neither strategy relies on a session setting.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, scratch_dir: str | None = None) -> Self:
        """Materialize ``df`` in the shared folder, or in ``scratch_dir``, and check its size."""
        return cls(*materialize_and_check_size(df, scratch_dir))

    def select(self, *expressions: str) -> Self:
        """Return a copy of the lookup table projected with the given SQL expressions."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def where(self, condition: Column | str) -> Self:
        """Return a copy of the lookup table filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def join(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Return ``df.join(table, on, how)`` for an inner, left, semi or anti join.

        When joining the same DataFrame repeatedly, pass its ``hot`` keys to avoid recounting them.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return df.join(broadcast(self.table), keys, how)
        slice_counts = (hot or HotKeys(df, *keys)).slices
        if slice_counts is None:
            return df.join(self.table.hint("merge"), keys, how)
        salt = pmod(F.hash(*hashable_columns(df)), col("_slices"))
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        salted = _add_slice_counts(df, keys, slice_counts).withColumn("_slices", salt)
        replicated = _add_slice_counts(self.table, keys, slice_counts).withColumn(
            "_slices", all_salts
        )
        return salted.join(replicated.hint("merge"), [*keys, "_slices"], how).drop(
            "_slices"
        )

    def translate(self, df: DataFrame, array_col: str) -> DataFrame:
        """Map each element of an array column through the table, which must be small.

        The table's last two columns are the lookup key and its replacement; any preceding columns
        must match those of the row. Unmatched elements become null. Spark map lookups are linear
        scans, so the table is sent to the tasks as an array of hash buckets.
        """
        if not self.is_small:
            raise ValueError(
                "only a table within the broadcast limit can be searched in the row"
            )
        *scope_cols, key_col, value_col = self.table.columns
        num_buckets = self.table.count() + 1
        entry = struct(
            *scope_cols, col(key_col).alias("key"), col(value_col).alias("value")
        )
        bucket_id = pmod(xxhash64(*scope_cols, key_col), num_buckets)
        entries = self.table.select(bucket_id.alias("id"), entry.alias("entry"))
        buckets = (
            entries.unionByName(
                df.sparkSession.range(0, num_buckets, 1, 1), allowMissingColumns=True
            )
            .groupBy("id")
            .agg(collect_list("entry").alias("entries"))
            .agg(sort_array(collect_list(struct("id", "entries")))["entries"])
        )

        def lookup_value(element: Column) -> Column:
            bucket = col("_buckets")[pmod(xxhash64(*scope_cols, element), num_buckets)]
            lookup_key = struct(*scope_cols, element.alias("key"))
            matches = F.filter(
                bucket, lambda entry: entry.dropFields("value") == lookup_key
            )
            return get(matches, 0)["value"]

        with_buckets = df.withColumn("_buckets", buckets.scalar())
        return with_buckets.withColumn(
            array_col, transform(array_col, lookup_value)
        ).drop("_buckets")

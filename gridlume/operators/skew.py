"""Joins, aggregations and window functions that stay parallel when keys are heavily skewed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gridlume.runtime import materialized, get_shuffle_partitions

_NUM_SALTS = 64


def with_salt(df: DataFrame, salt_by: str | Column) -> DataFrame:
    """Add a ``salt`` column that distributes a group's rows by the hash of ``salt_by``."""
    # Avoid modulo: Spark treats its result as nullable, and the inferred filter would prevent shuffle reuse.
    return df.withColumn("salt", F.hash(salt_by).bitwiseAND(_NUM_SALTS - 1))


def salt_bitmask_agg() -> Column:
    """Return the ``salts`` aggregate, a bitmask of the salt values present in the group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def with_all_salts(groups: DataFrame) -> DataFrame:
    """Add a ``salts`` bitmask with every bit set, for groups known to be large enough to contain most salts."""
    return groups.withColumn("salts", lit(-1).cast("long"))


def join_salted(
    salted: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to ``groups`` (one row per key), replicating each group row only for its ``salts``.

    Small groups therefore incur no salting overhead. Adaptive execution splits partitions that are still too large.
    ``groups`` should not be a plain table scan, which Spark would broadcast based on its size before replication.
    """
    replicated = groups.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    salted_groups = replicated.where(bit_get("salts", col("salt")) == 1)
    return salted.join(salted_groups, [*keys, "salt"], how).drop("salt", "salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    salt_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window aggregate, without shuffling a whole group to one task.

    Groups that have a null key or fail ``having`` are dropped.
    """
    salted = with_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(
        salt_bitmask_agg(), *(agg.alias(name) for name, agg in aggs.items())
    )
    return join_salted(salted, groups if having is None else groups.where(having), keys)


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over groups of unbounded size, such as all messages for one hour.

    Rows are range-partitioned into evenly sized slices by the key and sort columns. Each function is evaluated per
    slice, then combined with a carry value from the group's other slices. Only a group that starts a slice can span
    slices, so carries are computed from ``border_rows`` alone, with at most one per slice. Keys must not be null.
    """

    rows: DataFrame
    border_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Deduplicate and range-partition ``df``. Rows in a group that tie on ``order`` must be exact duplicates."""
        partitioned = df.distinct().repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order
        )
        # Range boundaries are sampled, so materialise the slices to keep them consistent across later steps.
        sliced = materialized(partitioned.withColumn("slice", spark_partition_id()))
        first_keys = (
            sliced.groupBy("slice")
            .agg(F.min(struct(*keys)).alias("group"))
            .select("group.*")
        )
        return cls(
            sliced,
            materialized(sliced.join(broadcast(first_keys), list(keys), "left_semi")),
            keys,
            order,
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``. Subsequent operations apply only to the remaining rows."""
        return replace(
            self,
            rows=self.rows.where(condition),
            border_rows=self.border_rows.where(condition),
        )

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's ``value``, or null for a group's first row. ``value`` must be non-null."""
        last_value = max_by(value, struct(*self.order))
        return self._with(
            name, lag(value), last_value, lag("summary").over(self._slices()), coalesce
        )

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's ``value``, or null for a group's last row. ``value`` must be non-null."""
        first_value = min_by(value, struct(*self.order))
        return self._with(
            name,
            lead(value),
            first_value,
            lead("summary").over(self._slices()),
            coalesce,
        )

    def with_position(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        offset = F.sum("summary").over(self._earlier_slices()).cast("int")
        return self._with(
            name,
            row_number(),
            count("*"),
            offset,
            lambda local, carry: local + zeroifnull(carry),
        )

    def with_running_min(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running minimum of ``value``, including the current row."""
        return self._with(
            name,
            F.min(value),
            F.min(value),
            F.min("summary").over(self._earlier_slices()),
            least,
        )

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("slice")

    def _earlier_slices(self) -> WindowSpec:
        return self._slices().rowsBetween(Window.unboundedPreceding, -1)

    def _with(
        self,
        name: str,
        window_func: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Apply ``window_func`` per slice and ``combine`` it with the ``carry`` from other slices' ``summary``."""
        slice_keys = [*self.keys, "slice"]
        carries = (
            self.border_rows.groupBy(*slice_keys)
            .agg(summary.alias("summary"))
            .select(*slice_keys, carry.alias("carry"))
        )
        broadcast_carries = broadcast(
            materialized(carries.where(col("carry").isNotNull()))
        )

        def add_column(df: DataFrame) -> DataFrame:
            windowed = df.withColumn(
                name,
                window_func.over(Window.partitionBy(*slice_keys).orderBy(*self.order)),
            )
            joined = windowed.join(broadcast_carries, slice_keys, "left")
            return joined.withColumn(name, combine(col(name), col("carry"))).drop(
                "carry"
            )

        return replace(
            self, rows=add_column(self.rows), border_rows=add_column(self.border_rows)
        )

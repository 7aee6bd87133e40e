"""Global running aggregates and row numbers that avoid a single-partition sort."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.sources.workspace import Store, checkpointed

# A slice has at most 2^18 rows.
_SLICE_BITS = 18


class ScanAggregate(NamedTuple):
    """An aggregate that can be reapplied to partial results, with its binary merge function."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


MAX = ScanAggregate(F.max, F.greatest)
MIN = ScanAggregate(F.min, F.least)
SUM = ScanAggregate(F.sum, lambda left, right: left + right)


def with_running_aggregate(
    df: DataFrame,
    scan_agg: ScanAggregate,
    columns: Mapping[str, str],
    order: Sequence[Column | str],
    block: Column,
    include_own_row: bool = True,
) -> DataFrame:
    """Add a running aggregate, ordered by ``order``, for each ``{output name: source column}``.

    ``block`` must be numeric and non-decreasing along ``order``. Blocks are scanned in parallel,
    and only one partial aggregate per block goes through a single partition.
    """
    # A non-nullable key keeps both plans over ``df`` identical, so Spark reuses their shuffle.
    blocks = df.withColumn("block_no", F.coalesce(block, F.lit(0)))
    cross_block_window = Window.orderBy("block_no")
    block_prefixes = (
        blocks.groupBy("block_no")
        .agg(
            *(
                scan_agg.aggregate(source).alias(name)
                for name, source in columns.items()
            )
        )
        .withColumns(
            {
                name: scan_agg.aggregate(name).over(cross_block_window)
                for name in columns
            }
        )
        .withColumns(
            {f"carry_{name}": F.lag(name).over(cross_block_window) for name in columns}
        )
        .drop(*columns)
    )
    block_window = (
        Window.partitionBy("block_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own_row else -1)
    )

    def compute_running_value(name: str, source: str) -> Column:
        prefix = F.col(f"carry_{name}")
        partial = scan_agg.aggregate(source).over(block_window)
        return F.coalesce(scan_agg.merge(prefix, partial), partial, prefix)

    return (
        blocks.join(block_prefixes, "block_no")
        .withColumns(
            {
                name: compute_running_value(name, source)
                for name, source in columns.items()
            }
        )
        .drop(*block_prefixes.columns)
    )


def with_sort_position(
    df: DataFrame, order: Sequence[Column | str], materialize: Store
) -> DataFrame:
    """Sort ``df`` globally and add a sort position (``place``) and block number (``slice_no``).

    Positions are increasing but not consecutive. Range partition boundaries are sampled, so the
    result is materialized before use. Ties are broken by input partition ID, so that large runs of
    duplicates are also split across partitions.
    """
    position = F.col("place")
    return materialize(
        df.withColumn("place", F.spark_partition_id())
        .orderBy(*order, position)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("slice_no", F.shiftright(position, _SLICE_BITS))
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``sort_no``, the 1-based row number in the global sort order."""
    ordered = with_sort_position(df, order, checkpointed).withColumn("one", F.lit(1))
    numbered = with_running_aggregate(
        ordered, SUM, {"sort_no": "one"}, ["place"], F.col("slice_no")
    )
    return numbered.select(*df.columns, F.col("sort_no").cast("int"))

"""Exact quantiles computed from value counts.

Rows are first aggregated into a histogram: one row per group and distinct value, with the row count
in ``n``. This uses map-side partial aggregation and spreads a hot key across its values. Only the
histogram is sorted, so a task's work scales with a group's distinct values, not its row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Add the cumulative sum, ordered by ``value``, and the group total of each count column."""
    value_window = Window.partitionBy(*keys).orderBy("value")
    frames = {
        "so_far": value_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        "in_group": value_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return histogram.withColumns(
        {
            f"{count_col}_{suffix}": F.sum(count_col).over(frame)
            for count_col in count_cols
            for suffix, frame in frames.items()
        }
    )


def quantile(fraction: float, count_col: str = "n") -> Column:
    """Return an aggregate expression for the interpolated value at rank ``fraction * (n - 1)``.

    Requires the columns added by :func:`with_cumulative_counts`.
    """
    rank = (F.col(f"{count_col}_in_group") - 1) * fraction
    cumulative_count = F.col(f"{count_col}_so_far")
    value = F.col("value").cast("double")
    lower = F.min(F.when(cumulative_count > F.floor(rank), value))
    upper = F.min(F.when(cumulative_count > F.ceil(rank), value))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count`` and exact quantiles of ``column`` per group.

    ``fractions`` maps output column names to quantile fractions.
    """
    histogram = df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("n")
    )
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("row_count"),
            *(quantile(fraction).alias(name) for name, fraction in fractions.items()),
        )
    )

"""Find agent types with correlated latencies.

The cost scales with the number of registered type pairs and the time range, not with request volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.components import connected_components
from fleetgauge.sources.workspace import get_shuffle_partitions


def pairwise_correlations(medians: DataFrame, min_hours: int = 6) -> DataFrame:
    """Compute the Pearson correlation of hourly medians for each pair of types over their shared hours.

    The correlation is null if either series is constant over those hours. The self-join is
    partition-local, so only partial aggregates of the pairs are shuffled.
    """
    # Pin the partition count: AQE would size partitions by their input, which the self-join multiplies.
    by_hour = medians.repartition(
        get_shuffle_partitions(medians.sparkSession), "hour_start"
    )
    series = by_hour.select("hour_start", "type_id", "median_ms")
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    clamped = F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    return (
        series.toDF("hour_start", "type_a", "a")
        .join(series.toDF("hour_start", "type_b", "b"), "hour_start")
        .filter("type_a < type_b")
        .groupBy("type_a", "type_b")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(both_have_variance, clamped).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )


def slowdown_groups(
    medians: DataFrame, min_hours: int = 24, min_correlation: float = 0.7
) -> DataFrame:
    """Group strongly correlated types into connected components. Materialize ``medians`` first."""
    correlated_pairs = pairwise_correlations(medians, min_hours).filter(
        F.col("correlation") >= min_correlation
    )
    edges = correlated_pairs.select("type_a", "type_b")
    components = connected_components(edges).withColumnRenamed("node", "type_id")
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    return (
        medians.select("type_id")
        .distinct()
        .join(components, "type_id", "left")
        .withColumn("group_id", F.coalesce("root", "type_id"))
        .join(non_root_counts, "group_id", "left")
        .select("type_id", "group_id", (F.zeroifnull("others") + 1).alias("group_size"))
    )

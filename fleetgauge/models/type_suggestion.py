"""Suggest the registered agent type that best matches a type id's request behaviour.

Each id's requests are aggregated into histograms of latency, tool calls, output size, cost and cost
per token. Multinomial naive Bayes on these counts is equivalent to naive Bayes on individual requests
with a uniform class prior, but trains on only one row per type.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.workspace import checkpointed

_BINS = 160
_SMOOTHING = 0.05


def suggest_types(
    training: DataFrame, observed: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Return the most similar training type id for each id with at least ``min_rows`` observed requests."""
    training_histograms = checkpointed(_histograms(training))
    counts = observed.groupBy("type_id").agg(F.count("*").alias("row_count"))
    candidates = counts.filter(F.col("row_count") >= min_rows)
    if training_histograms.isEmpty():
        return candidates.withColumn("suggested_type_id", F.lit(None).cast("bigint"))

    indexer = StringIndexer(
        inputCol="type_id", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(training_histograms)
    model = NaiveBayes(smoothing=_SMOOTHING).fit(
        indexer.transform(_with_features(training_histograms))
    )
    predictions = model.transform(
        _with_features(candidates.join(_histograms(observed), "type_id"))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="suggestion", labels=indexer.labels
    )
    return label_converter.transform(predictions).select(
        "type_id",
        "row_count",
        F.col("suggestion").cast("bigint").alias("suggested_type_id"),
    )


def _scaled_measures() -> list[Column]:
    """Return each measure scaled so that one unit is one bin; null where the value is unknown."""
    return [
        F.log("latency_ms") * 3,
        F.log(F.col("tool_calls_count") + 2.0) * 5,
        F.log("output_tokens") * 4,
        F.log("cost_milli") * 4,
        (F.log("cost_milli") - F.log("output_tokens")) * 10 + _BINS // 2,
    ]


def _histograms(requests: DataFrame) -> DataFrame:
    """Build a map of bin index to request count per type id. Measures occupy consecutive bin ranges."""
    bins = [
        F.width_bucket(measure, F.lit(0), F.lit(_BINS - 2), _BINS - 2)
        + measure_index * _BINS
        for measure_index, measure in enumerate(_scaled_measures())
    ]
    return (
        requests.select("type_id", F.explode(F.array(*bins)).alias("bin"))
        .dropna(subset="bin")
        .groupBy("type_id", "bin")
        .count()
        .groupBy("type_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "histogram"
            )
        )
    )


def _with_features(histograms: DataFrame) -> DataFrame:
    all_bins = F.sequence(
        F.lit(0), F.lit(len(_scaled_measures()) * _BINS - 1).cast("bigint")
    )
    dense_counts = F.transform(
        all_bins, lambda bin_index: F.zeroifnull(F.col("histogram")[bin_index])
    )
    return histograms.withColumn("features", array_to_vector(dense_counts))

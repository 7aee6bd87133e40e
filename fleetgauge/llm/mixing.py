"""Mix sources into shuffled shards according to target weights.

Each source is read as a stream of its documents in random order, which repeats if the target is
larger than the source. The stream is split into blocks of words, and the target determines the
source's block quota. A splitting tree divides these quotas among the shards, each shard samples its
own permuted blocks, and their documents are shuffled within the shard. Only ids and sizes go through
Spark shuffles until the texts are requested.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm import arrays
from fleetgauge.llm.learning import uniform
from fleetgauge.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from fleetgauge.llm.texts import WORD_PATTERN, deduplicate_by_key
from fleetgauge.operators.scans import SUM, with_running_aggregate
from fleetgauge.sources.workspace import get_shuffle_partitions, staged

MAX_SOURCES = 100_000
_SLICE_DOCS = 1 << 18

# Weights keyed by source name, or a function that takes all names in code point order, nulls last.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mix:
    """The sampling plan and shard assignments for a data mix.

    ``documents`` has ``id``, ``source``, ``size``, ``source_size`` and ``target`` for every document.
    ``placements`` has ``id``, ``repeat_no``, ``words``, ``shard`` and ``position`` for every copy.
    ``cut_column`` names the text column to truncate to ``words`` words, if truncation is enabled.
    """

    rows_by_id: DataFrame
    documents: DataFrame
    placements: DataFrame
    cut_column: str | None = None

    def usage(self) -> DataFrame:
        """Return ``documents`` with the sampled word count ``taken`` and the number of ``copies``."""
        aggregates = F.sum("words").alias("taken"), F.count("*").alias("copies")
        usage_df = self.placements.groupBy("id").agg(*aggregates)
        return self.documents.join(usage_df, "id", "left").fillna(
            0, ["taken", "copies"]
        )

    def rows(self) -> DataFrame:
        """Return the input row for every copy, with its text truncated to the planned word count.

        Each shard is contained in a single partition, in its shuffled order.
        """
        copies_df = self.rows_by_id.join(self.placements, "id")
        if self.cut_column:
            truncated_text = _truncate_to_words(
                F.col(f"row.{self.cut_column}"), F.col("words")
            )
            copies_df = copies_df.withColumn(
                "row", F.col("row").withField(self.cut_column, truncated_text)
            )
        partitioned_df = copies_df.repartitionById(
            get_shuffle_partitions(copies_df.sparkSession), F.expr("int(shard)")
        )
        return partitioned_df.sortWithinPartitions("shard", "position").select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    share: float = 1.0,
    max_repeats: int = 3,
    cut_last: bool = False,
    block_words: int = 4096,
    shard_words: int = 1 << 20,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, with up to ``max_repeats`` copies per document.

    Each source stops at the document boundary nearest to its target. With ``cut_last`` it meets the
    target exactly instead, by truncating its last copy to ``words`` words. The result depends only
    on the rows and the seed, not on row order or partitioning.

    Null is a valid source, and sources without a weight are not sampled. A null or empty text has
    size 0 and is never sampled. Rows with a null key are dropped, and the rest are deduplicated by
    key. Other columns pass through unchanged, and an empty input gives an empty mix. Raises
    ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    sizes_df = staged(_sizes(docs, key, source, text))
    source_plan = _plan_sources(sizes_df, weights, share, max_repeats)
    target_words = source_plan["goal"].to_numpy()
    block_words = max(
        block_words, math.ceil(target_words.sum() / (MAX_BLOCKS - MAX_SOURCES))
    )
    num_shards = math.ceil(target_words.sum() / shard_words)
    block_assignments_df = assign_blocks_to_shards(
        spark, -(-target_words // block_words), num_shards, seed
    )

    sources_df = spark.createDataFrame(source_plan)
    documents_df = sizes_df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    )
    copies_df = _plan_copies(documents_df, cut_last, seed).withColumn(
        "block", F.expr(f"at DIV {block_words}")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        uniform("id", "repeat_no", seed=seed), "id", "at"
    )
    placements_df = copies_df.join(block_assignments_df, ["source_no", "block"]).select(
        "id",
        "repeat_no",
        "words",
        "shard",
        F.row_number().over(shard_window).alias("position"),
    )
    columns = "id", "source", "size", "source_size", "target"
    rows_by_id = deduplicate_by_key(docs, key, text, F.col(source).cast("string"))
    return Mix(
        rows_by_id,
        documents_df.select(*columns),
        placements_df,
        text if cut_last else None,
    )


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the others."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    active_weights = {
        idx: Fraction(weight) for idx, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for idx in sorted(active_weights, key=lambda idx: sizes[idx] / active_weights[idx]):
        targets[idx] = min(
            budget * active_weights[idx] / remaining_weight,
            Fraction(max_repeats * sizes[idx]),
        )
        budget -= targets[idx]
        remaining_weight -= active_weights[idx]
    return targets


def _sizes(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """Return the source and word count of each document, deduplicated by key."""
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    row = F.struct(
        F.xxhash64(text),
        F.col(source).cast("string").alias("source"),
        word_count.alias("size"),
    )
    keyed_df = docs.select(F.col(key).alias("id"), row.alias("row")).filter(
        F.col("id").isNotNull()
    )
    return (
        keyed_df.groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.source", "row.size")
    )


def _truncate_to_words(text: Column, words: Column) -> Column:
    """Truncate ``text`` after ``words`` words. Texts within the limit are returned unchanged."""
    # Possessive quantifiers avoid backtracking, which would overflow the stack on a long text.
    prefix_pattern = F.concat(
        F.lit(rf"^(?:\s*+{WORD_PATTERN}){{"), words.cast("string"), F.lit("}+")
    )
    exceeds_limit = F.regexp_count(text, F.lit(WORD_PATTERN)) > words
    return F.when(exceeds_limit, F.regexp_substr(text, prefix_pattern)).otherwise(text)


def _plan_sources(
    sizes_df: DataFrame, weights: Weights, share: float, max_repeats: int
) -> pa.Table:
    """Return one row per source with its target and the slices used to parallelise its running sum."""
    totals = (
        sizes_df.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, doc_counts = (
        [row[col_idx] for row in totals] for col_idx in range(3)
    )
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_source_targets(
        sizes, source_weights, Fraction(share) * sum(sizes), max_repeats
    )

    docs_per_slice = min(
        _SLICE_DOCS,
        sum(doc_counts) / (4 * get_shuffle_partitions(sizes_df.sparkSession)),
    )
    slice_counts = [math.ceil(count / docs_per_slice) for count in doc_counts]
    int_columns = {
        "source_no": range(len(names)),
        "source_size": sizes,
        "goal": [round(target) for target in targets],
        "words_before": arrays.lengths_to_offsets(sizes)[:-1],
        "slices": slice_counts,
        "slices_before": arrays.lengths_to_offsets(slice_counts)[:-1],
    }
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "target": pa.array(map(float, targets), pa.float64()),
        }
        | {name: pa.array(values, pa.int64()) for name, values in int_columns.items()}
    )


def _plan_copies(documents_df: DataFrame, cut_last: bool, seed: int) -> DataFrame:
    """Return the copies within each source's target, with ``at`` as their word offset in its stream."""
    size = F.col("size")
    target_words = F.col("goal")
    offset = F.col("at")
    candidates_df = documents_df.filter(size > 0).withColumn(
        "draw", uniform("id", seed=seed)
    )
    slice_id = F.col("slices_before") + F.floor(F.col("draw") * F.col("slices"))
    cumulative_df = with_running_aggregate(
        candidates_df, SUM, {"end": "size"}, ["draw", "id"], slice_id
    )
    start = F.col("end") - size - F.col("words_before")
    copy_offsets = F.posexplode(
        F.when(start < target_words, F.sequence(start, target_words - 1, "source_size"))
    )
    copies_df = cumulative_df.select(
        "id", "source_no", size, target_words, copy_offsets.alias("repeat_no", "at")
    )
    if cut_last:
        return copies_df.withColumn("words", F.least(size, target_words - offset))
    return copies_df.filter(2 * (target_words - offset) >= size).withColumn(
        "words", size
    )

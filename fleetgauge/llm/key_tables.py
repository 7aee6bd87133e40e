"""Count keys in a corpus, such as words or n-grams, and sum lookup table values per document.

Neither the counts nor the lookup tables need to fit on one machine, and individual occurrences are
never shuffled. Each block of documents sends its deduplicated keys, packed in arrays, to the shards
that own them. This avoids skew: a hot key costs no more than any other key in the block.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts, iter_text_batches, to_utf8
from fleetgauge.sources.workspace import get_shuffle_partitions

BLOCK_BYTES = 16 << 20
_ROW_BYTES = 64
# Per-task thresholds: distinct keys before flushing counts, and buffered keys before merging them.
_COUNTED_KEYS, _MERGED_KEYS = 1 << 20, 1 << 19

# Returns the 64-bit keys in a batch of texts and each document's offset into them.
KeyExtractor = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


class Layout(NamedTuple):
    """Number of document blocks and key shards.

    Both scale with the corpus, so the text per block and the requests per shard stay bounded.
    """

    blocks: int
    shards: int

    @classmethod
    def of(cls, docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> "Layout":
        total_bytes = (
            docs.agg(F.sum(F.length(to_utf8(text)) + _ROW_BYTES)).first()[0] or 0
        )
        spark = docs.sparkSession
        num_blocks = max(
            math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
        )
        return cls(num_blocks, max(num_blocks, get_shuffle_partitions(spark)))


class Lookup(NamedTuple):
    """A key extractor, a lookup ``table`` of ``key`` and ``value``, and the terms to sum.

    ``terms`` maps each output column to a function of the values. Missing keys have the value 0.
    """

    find_keys: KeyExtractor
    table: DataFrame
    terms: Mapping[str, Callable[[np.ndarray], np.ndarray]]


def count_keys(
    docs: DataFrame,
    text: str,
    condition: Column,
    extract_keys: KeyExtractor,
    layout: Layout,
) -> DataFrame:
    """Return every ``key`` in the corpus with its ``count`` in documents matching ``condition``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _KeyCounter()
        for batch, texts in iter_text_batches(batches):
            keys, offsets = extract_keys(texts)
            is_counted = np.repeat(
                batch["counted"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counter.add(*_unique_counts(keys[is_counted]))
            uncounted_keys, counts = _unique_counts(keys[~is_counted])
            counter.add(uncounted_keys, np.zeros_like(counts))
            if counter.distinct_keys > _COUNTED_KEYS:
                yield pack_by_shard(*counter.totals())
                counter = _KeyCounter()
        yield pack_by_shard(*counter.totals())

    def pack_by_shard(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        order, shard_ids, offsets = _group_by_shard(keys, layout.shards)
        lists = (arrays.to_lists(values[order], offsets) for values in (keys, counts))
        return pa.record_batch([shard_ids, *lists], ["shard", "keys", "counts"])

    def merge_shard_counts(partials: pa.Table) -> pa.Table:
        totals = _sum_counts_by_key(
            *(arrays.from_lists(partials[name])[0] for name in ("keys", "counts"))
        )
        return pa.table(list(totals), ["key", "count"])

    return (
        docs.select(F.coalesce(condition, F.lit(False)).alias("counted"), to_utf8(text))
        .mapInArrow(
            count_partition, "shard bigint, keys array<bigint>, counts array<bigint>"
        )
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, "key bigint, count bigint")
    )


def sum_by_document(
    docs: DataFrame,
    keep: Sequence[Column | str],
    text: str,
    lookups: Sequence[Lookup],
    layout: Layout,
) -> DataFrame:
    """For each row of ``docs``, return the ``keep`` columns and each term summed over its keys."""
    input_df = docs.select(F.struct(*keep).alias("kept"), to_utf8(text))
    block_id = F.coalesce(
        F.pmod(F.xxhash64("kept", "utf8"), F.lit(layout.blocks)), F.lit(0)
    )
    term_names = [name for lookup in lookups for name in lookup.terms]
    lookup_fns = [(lookup.find_keys, list(lookup.terms.values())) for lookup in lookups]

    def build_requests(block: pa.Table) -> pa.Table:
        requests = []
        for table_no, (extract_keys, _) in enumerate(lookup_fns):
            keys = _distinct_block_keys(block, extract_keys)
            order, shard_ids, offsets = _group_by_shard(keys, layout.shards)
            routing_cols = (
                np.full(len(shard_ids), value)
                for value in (block["block"][0].as_py(), table_no)
            )
            columns = [*routing_cols, shard_ids, arrays.to_lists(keys[order], offsets)]
            requests.append(pa.table(columns, ["block", "table_no", "shard", "keys"]))
        return pa.concat_tables(requests)

    def sum_terms(block: pa.Table, responses: pa.Table) -> pa.Table:
        columns = [block["kept"]]
        for table_no, (extract_keys, terms) in enumerate(lookup_fns):
            table_responses = responses.filter(
                pc.field("table_no") == table_no
            ).sort_by("shard")
            values, _ = arrays.from_lists(table_responses["values"])
            columns.extend(
                _sum_block_terms(block, extract_keys, terms, values, layout.shards)
            )
        return pa.table(columns, ["kept", *term_names])

    # Both groupings have the same plan, so Spark reuses the exchange and shuffles the texts once.
    request_blocks, sum_blocks = (
        input_df.select(block_id.alias("block"), "*").groupBy("block") for _ in range(2)
    )
    routing_schema = "block bigint, table_no bigint, shard bigint"
    requests_df = request_blocks.applyInArrow(
        build_requests, f"{routing_schema}, keys array<bigint>"
    )
    tables = (
        _shard_table(lookup.table, i, layout.shards) for i, lookup in enumerate(lookups)
    )
    responses_df = (
        requests_df.groupBy("table_no", "shard")
        .cogroup(reduce(DataFrame.union, tables).groupBy("table_no", "shard"))
        .applyInArrow(_lookup_shard_values, f"{routing_schema}, values array<double>")
    )
    schema = StructType(
        [
            input_df.schema["kept"],
            *(StructField(name, DoubleType()) for name in term_names),
        ]
    )
    sums_df = sum_blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        sum_terms, schema
    )
    return sums_df.select("kept.*", *term_names)


class _KeyCounter:
    """Accumulates counts by key from sorted chunks, merging them periodically to limit memory use."""

    def __init__(self):
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    @property
    def distinct_keys(self) -> int:
        return len(self._parts[0][0])

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append((keys, counts))
        if sum(len(keys) for keys, _ in self._parts[1:]) > _MERGED_KEYS:
            self._parts = [self.totals()]

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        return _sum_counts_by_key(*map(np.concatenate, zip(*self._parts)))


class _KeyIndex:
    """Hash index over distinct keys. ``order`` is the permutation that sorts them by hash slot."""

    def __init__(self, keys: np.ndarray):
        self._bits = len(keys).bit_length() + 1
        slots = self._slots(keys)
        self.order = np.argsort(slots)
        self._keys = keys[self.order]
        self._firsts = np.zeros(1 << self._bits, np.int32)
        run_starts = np.flatnonzero(arrays.run_start_mask(slots[self.order]))
        self._firsts[slots[self.order[run_starts]]] = run_starts

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's position in the index by linear probing. All keys must be present."""
        positions = self._firsts.take(self._slots(keys)).astype(np.intp)
        collisions = np.flatnonzero(self._keys.take(positions) != keys)
        while len(collisions):
            positions[collisions] += 1
            collisions = collisions[
                self._keys.take(positions[collisions]) != keys[collisions]
            ]
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> (64 - self._bits)).view(
            np.int64
        )


def _unique_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    # The stable sort takes advantage of runs that are already sorted.
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _group_by_shard(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort keys by shard, the non-empty shard ids and their offsets."""
    shard_ids = (arrays.mix64(keys.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    run_starts = np.flatnonzero(arrays.run_start_mask(shard_ids[order]))
    return (
        order,
        shard_ids[order[run_starts]].astype(np.int64),
        np.append(run_starts, len(keys)),
    )


def _shard_table(table: DataFrame, table_no: int, num_shards: int) -> DataFrame:
    def pack_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order, shard_ids, offsets = _group_by_shard(
                batch["key"].to_numpy(), num_shards
            )
            lists = (
                arrays.to_lists(column.to_numpy()[order], offsets)
                for column in batch.columns
            )
            yield pa.record_batch([shard_ids, *lists], ["shard", "keys", "values"])

    entries_df = table.select("key", F.col("value").cast("double"))
    packed_df = entries_df.mapInArrow(
        pack_by_shard, "shard bigint, keys array<bigint>, values array<double>"
    )
    return packed_df.withColumn("table_no", F.lit(table_no).cast("bigint"))


def _lookup_shard_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Replace the keys in one shard's requests with their values, preserving order."""
    requested_keys, offsets = arrays.from_lists(requests["keys"])
    keys, values = (arrays.from_lists(entries[name])[0] for name in ("keys", "values"))
    resolved_values = (
        pa.array(values)
        .take(pc.index_in(requested_keys, pa.array(keys)))
        .fill_null(0.0)
    )
    responses = arrays.to_lists(resolved_values.to_numpy(), offsets)
    return requests.drop_columns("keys").append_column("values", responses)


def _distinct_block_keys(block: pa.Table, extract_keys: KeyExtractor) -> np.ndarray:
    """Return a block's distinct keys, sorted so that the request does not depend on row order."""
    chunks = [np.zeros(0, np.int64)]
    for _, texts in iter_text_batches(block.to_batches()):
        chunks.append(extract_keys(texts)[0])
        if sum(map(len, chunks[1:])) > max(2 * len(chunks[0]), _MERGED_KEYS):
            chunks = [_union_keys(chunks)]
    return _union_keys(chunks)


def _union_keys(chunks: list[np.ndarray]) -> np.ndarray:
    keys = np.concatenate(chunks)
    keys.sort()
    return keys[arrays.run_start_mask(keys)]


def _sum_block_terms(
    block: pa.Table,
    extract_keys: KeyExtractor,
    terms: list[Callable],
    responses: np.ndarray,
    num_shards: int,
) -> Iterator[np.ndarray]:
    """Sum each term per document. ``responses`` must be in the order of the block's requested keys."""
    requested_keys = _distinct_block_keys(block, extract_keys)
    index = _KeyIndex(requested_keys[_group_by_shard(requested_keys, num_shards)[0]])
    term_values = [term(responses[index.order]) for term in terms]
    sums = []
    for _, texts in iter_text_batches(block.to_batches()):
        keys, offsets = extract_keys(texts)
        positions = index.places(keys)
        sums.append(
            [arrays.row_sums(values.take(positions), offsets) for values in term_values]
        )
    return map(np.concatenate, zip(*sums))

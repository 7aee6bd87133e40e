"""Executor-side text processing: small document batches as flat byte arrays, and word hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.llm import arrays

# A word is a run of anything but ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = 1 << 19
# Fixed per-row overhead added to the text size. This caps a batch at 4,096 rows.
_ROW_BYTES = 128


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of documents, with their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Texts":
        offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        return cls(np.frombuffer(b"".join(texts), np.uint8), offsets)

    def as_bytes(self) -> list[bytes]:
        return [self.data[start:end].tobytes() for start, end in pairwise(self.offsets)]

    def as_strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self.as_bytes()]

    def lower_ascii(self) -> "Texts":
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def word_hashes(
        self, byte_classes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word, and each document's offset into the hashes.

        If ``byte_classes`` maps byte values to character classes, a word is a run of one non-zero class.
        """
        data = self.data
        classes = (
            (data != 0x20) & (data - np.uint8(9) > 4)
            if byte_classes is None
            else byte_classes[data]
        )
        is_boundary = np.append(arrays.run_start_mask(classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return _span_hashes(data, starts, boundaries[word_runs + 1]), np.searchsorted(
            starts, self.offsets
        )


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 binary for :func:`iter_text_batches`. Null becomes empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary").alias("utf8")


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches whose last column comes from :func:`to_utf8` into sub-batches of about 512 KB.

    Yields the other columns and the texts. Documents are never split, so memory use scales with the
    longest document rather than the input batch size.
    """
    for batch in batches:
        text_index = batch.num_columns - 1
        sizes = pc.binary_length(batch.column(text_index)).to_numpy() + _ROW_BYTES
        for row_slice in arrays.batch_slices(sizes, _BATCH_BYTES):
            sub_batch = batch[row_slice]
            yield sub_batch.remove_column(text_index), Texts.of(
                sub_batch.column(text_index).to_pylist()
            )


def map_texts(
    docs: DataFrame,
    keep: Sequence[Column | str],
    text: Column | str,
    compute: Callable[[Texts], Sequence],
    schema: str,
) -> DataFrame:
    """Return the ``keep`` columns followed by the output of ``compute`` for each row of ``docs``."""
    rows = docs.select(*keep, to_utf8(text))
    computed_schema = StructType.fromDDL(schema)
    # Use placeholder column names in the Python worker, as the caller's might clash or need quoting.
    renamed = rows.toDF(*(f"kept_{i}" for i in range(len(keep))), "utf8")
    output_schema = StructType(renamed.schema.fields[:-1] + computed_schema.fields)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough, texts in iter_text_batches(batches):
            yield pa.record_batch(
                [*passthrough.columns, *compute(texts)], output_schema.names
            )

    return renamed.mapInArrow(append_columns, output_schema).toDF(
        *rows.columns[:-1], *computed_schema.names
    )


def deduplicate_by_key(
    docs: DataFrame, key: str, text: str, *tiebreakers: Column
) -> DataFrame:
    """Return one record per non-null key, with the key as ``id`` and all columns in a ``row`` struct.

    Keeps the row with the smallest text hash, then the smallest ``tiebreakers``. A hash of the whole
    row breaks any remaining ties, so the result is deterministic across reruns and task retries.
    """
    sort_key = F.struct(
        F.xxhash64(text), *tiebreakers, F.xxhash64(F.struct("*").cast("string"))
    )
    rows = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), sort_key.alias("choice"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("choice"))
    return rows.withColumn("place", row_number).filter("place = 1").select("id", "row")


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks, salting each block with the number of bytes left in its span."""
    block_counts = (ends - starts + 7) >> 3
    offsets = arrays.lengths_to_offsets(block_counts)
    block_starts = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], block_counts
    )
    remaining = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    values = arrays.eight_byte_windows(data)[block_starts] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    block_hashes = arrays.mix64(arrays.mix64(values) + remaining * arrays.GOLDEN_GAMMA)
    return arrays.row_sums(block_hashes, offsets, np.uint64)

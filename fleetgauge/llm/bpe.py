"""Distributed byte-pair encoding (BPE) and decoding of documents using the ``tokenizers`` library.

Short texts are encoded without a shuffle. Long texts are recursively split into leaves, encoded in
separate tasks and merged by tree concatenation, so a very large document does not cause a straggler.
"""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts, map_texts, iter_text_batches, to_utf8
from fleetgauge.llm.tree_concatenation import (
    EncodedSegment,
    concatenate,
    split_into_leaves,
)
from fleetgauge.sources.workspace import get_shuffle_partitions

LEAF_SIZE = 1 << 15

_TOKENS_PER_BATCH = 1 << 18
# Size limit of each worker's encoded-word cache, and the overhead per cache entry.
_MEMO_BYTES, _ENTRY_BYTES = 96 << 20, 128


class BpeCodec:
    """BPE encoder and decoder for DataFrames. Does not add special tokens, truncate or pad.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` and is only read on
    the driver. Texts over ``leaf_size`` bytes are recursively halved down to ``leaf_size`` characters.

    Each input row produces one output row, including duplicates. Only the ``keep`` columns are passed
    through. Null texts and lists are treated as empty, invalid UTF-8 is replaced with U+FFFD, and
    null or unknown token ids are skipped.
    """

    def __init__(self, tokenizer_file: str | None = None, leaf_size: int = LEAF_SIZE):
        path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        self._definition = Path(path).read_text(encoding="utf-8")
        self._leaf_size = leaf_size

    def encode(
        self,
        docs: DataFrame,
        keep: Sequence[Column | str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Tokenize each document and return the ``keep`` columns with ``token_ids``."""
        return self._encode(docs, keep, text, and_decode=False)

    def round_trip(
        self,
        docs: DataFrame,
        keep: Sequence[Column | str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Encode and decode in one pass, returning ``keep``, ``token_ids`` and ``decoded``."""
        return self._encode(docs, keep, text, and_decode=True)

    def decode(
        self,
        encoded: DataFrame,
        keep: Sequence[Column | str] = ("doc_id",),
        ids: str = "token_ids",
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``decoded`` text, including special tokens."""
        get_vocab = self._per_worker(encoded.sparkSession)
        input_df = encoded.select(
            F.struct(*keep).alias("kept"), F.array_compact(ids).alias("ids")
        )

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
                for row_slice in arrays.batch_slices(lengths, _TOKENS_PER_BATCH):
                    decoded = get_vocab().decode(batch["ids"][row_slice])
                    yield pa.record_batch(
                        {"kept": batch["kept"][row_slice], "decoded": decoded}
                    )

        decoded_df = input_df.mapInArrow(
            decode_batches, f"{input_df.schema[:1].toDDL()}, decoded string"
        )
        return decoded_df.select("kept.*", "decoded")

    def _encode(
        self, docs: DataFrame, keep: Sequence[Column | str], text: str, and_decode: bool
    ) -> DataFrame:
        get_vocab = self._per_worker(docs.sparkSession)
        columns = {"token_ids": "array<int>"} | (
            {"decoded": "string"} if and_decode else {}
        )
        schema = ", ".join(map(" ".join, columns.items()))
        input_df = docs.select(F.struct(*keep).alias("kept"), to_utf8(text))
        is_long = F.length("utf8") > self._leaf_size

        def build_outputs(ids: pa.ListArray) -> list[pa.Array]:
            return [ids, get_vocab().decode(ids)] if and_decode else [ids]

        def merge_leaves(leaves: pa.Table) -> pa.Table:
            leaves = leaves.sort_by("leaf_no")
            ids, offsets = arrays.from_lists(leaves["ids"])
            segments = list(
                map(
                    EncodedSegment,
                    leaves["leaf"].to_pylist(),
                    np.split(ids, offsets[1:-1]),
                )
            )
            merged_ids = concatenate(segments, get_vocab().encode_one).ids
            outputs = build_outputs(arrays.matrix_to_lists(merged_ids[None]))
            first_row = leaves.select(["kept", "copies"])[:1]
            return pa.table(
                [*first_row.columns, *outputs], ["kept", "copies", *columns]
            )

        def encode_short(texts: Texts) -> list[pa.Array]:
            return build_outputs(get_vocab().encode(texts))

        short_df = map_texts(
            input_df.filter(~is_long), ["kept"], "utf8", encode_short, schema
        )
        long_df = (
            self._encoded_leaves(input_df.filter(is_long), get_vocab)
            .groupBy("kept", "digest")
            .applyInArrow(
                merge_leaves, f"{input_df.schema[:1].toDDL()}, copies bigint, {schema}"
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        )
        return short_df.union(long_df.select(short_df.columns)).select(
            "kept.*", *columns
        )

    def _encoded_leaves(
        self, df: DataFrame, get_vocab: Callable[[], "_Vocabulary"]
    ) -> DataFrame:
        """Deduplicate rows, split them into leaves, then repartition and encode each leaf."""
        leaf_size = self._leaf_size

        def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in iter_text_batches(batches):
                leaves = [
                    split_into_leaves(text, leaf_size) for text in texts.as_strings()
                ]
                yield batch.append_column("leaves", pa.array(leaves))

        distinct_df = df.groupBy("kept", "utf8").agg(F.count("*").alias("copies"))
        distinct_df = distinct_df.select(
            "kept", "copies", F.sha2("utf8", 256).alias("digest"), "utf8"
        )
        leaves_df = (
            distinct_df.mapInArrow(
                split_texts, f"{distinct_df.schema[:3].toDDL()}, leaves array<string>"
            )
            .select(
                "kept",
                "copies",
                "digest",
                F.posexplode("leaves").alias("leaf_no", "leaf"),
            )
            .repartition(
                get_shuffle_partitions(df.sparkSession), "kept", "digest", "leaf_no"
            )
        )
        return map_texts(
            leaves_df,
            leaves_df.columns,
            "leaf",
            lambda texts: [get_vocab().encode(texts)],
            "ids array<int>",
        )

    def _per_worker(self, spark: SparkSession) -> Callable[[], "_Vocabulary"]:
        """Return a function that lazily loads and caches the vocabulary on each worker.

        Workers reuse broadcast values across tasks, so each worker loads the tokenizer only once.
        Loading it per task would also leak memory: the library never frees a tokenizer's word cache.
        """
        broadcast = spark.sparkContext.broadcast({"definition": self._definition})

        def get_vocab() -> _Vocabulary:
            if "loaded" not in broadcast.value:
                broadcast.value["loaded"] = _Vocabulary(broadcast.value["definition"])
            return broadcast.value["loaded"]

        return get_vocab


class _Vocabulary:
    """Worker-local tokenizer wrapper.

    If the tokenizer drops whitespace and uses an end-of-word suffix, words can be encoded
    independently and their tokens concatenated. Caching each distinct word then saves most of the work.
    """

    def __init__(self, definition: str):
        # A task has one core; the library would otherwise start a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._word_by_word = bool(word_suffix) and not len(
            self.encode_one(" \t\n\v\f\r")
        )
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode_one(self, text: str) -> np.ndarray:
        return np.frombuffer(self._encode_all([text])[0], np.int32)

    def encode(self, texts: Texts) -> pa.ListArray:
        if self._word_by_word:
            packed = self._encode_by_word([text.split() for text in texts.as_bytes()])
        else:
            packed = self._encode_all(texts.as_strings())
        offsets = arrays.lengths_to_offsets([len(ids) // 4 for ids in packed])
        return arrays.to_lists(np.frombuffer(b"".join(packed), np.int32), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = arrays.from_lists(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = arrays.lengths_to_offsets(in_vocab)[offsets]
        if self._tokenizer.decoder is None:
            # Without a decoder the library joins tokens with spaces, which Arrow does faster.
            return pc.binary_join(arrays.to_lists(self._tokens.take(ids), offsets), " ")
        rows = arrays.to_lists(ids, offsets).to_pylist()
        return pa.array(
            self._tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        """Return each text's token ids, packed as 32-bit integers."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _encode_by_word(self, texts: list[list[bytes]]) -> list[bytes]:
        cache = self._memo
        if self._memo_bytes > _MEMO_BYTES:
            cache.clear()
            self._memo_bytes = 0
        cache_misses = list(
            set(filterfalse(cache.__contains__, chain.from_iterable(texts)))
        )
        packed = self._encode_all(
            [word.decode(errors="replace") for word in cache_misses]
        )
        cache.update(zip(cache_misses, packed))
        self._memo_bytes += _ENTRY_BYTES * len(cache_misses) + sum(
            map(len, cache_misses + packed)
        )
        return [b"".join(map(cache.__getitem__, words)) for words in texts]

"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately gives wrong counts, because tokens can span section boundaries. Instead,
token character spans are joined to section spans, and an allocation rule assigns each overlapping
token to exactly one section. Section counts therefore sum to the document total.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts, iter_text_batches, to_utf8

# A token that crosses a boundary is assigned to the section containing most of its characters (ties
# go to the earlier section), its first character, or its last character.
ALLOCATION_RULES = ("majority", "first", "last")
# Pre-tokenization pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_WHITESPACE_CHARS = 100_000
_LONG_WHITESPACE_PATTERN = regex.compile(
    rf"(?<!\p{{White_Space}})\p{{White_Space}}{{{_LONG_WHITESPACE_CHARS},}}+(?!\Z)"
)


def line_sections(text: str = "text") -> Column:
    """Split a text column into one section per line, keeping line breaks. Null yields one empty line."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"(?<=\n)(?!\z)")
    return F.transform(
        lines, lambda line: F.struct(F.lit("line").alias("name"), line.alias("text"))
    )


def fields(*columns: str, separator: str = "\n") -> Column:
    """Build one document section per column. Each separator is part of the preceding field."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    texts = (
        F.concat_ws("", F.col(name).cast("string"), F.lit(suffix))
        for name, suffix in zip(columns, suffixes)
    )
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), text.alias("text"))
            for name, text in zip(columns, texts)
        )
    )


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    keep: Sequence[Column | str] = ("doc_id",),
    rule: str = "majority",
    ranks_file: str | None = None,
) -> DataFrame:
    """Return token counts with one row per section of each row of ``docs``, without a shuffle.

    ``sections`` is an array of ``name`` and ``text`` structs, as built by :func:`line_sections` or
    :func:`fields`; the document is the concatenation of these texts. The output has the ``keep``
    columns, then ``section_no`` (0-based), ``section``, ``start_char``, ``end_char`` (exclusive),
    ``n_tokens``, ``n_crossing`` (how many of those tokens overlap another section) and ``doc_tokens``.
    ``ranks_file`` is a byte-level vocabulary in tiktoken format and defaults to
    ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Null text is treated as empty and has no tokens. A row without sections yields one empty, unnamed
    section. Rows are not deduplicated, and other columns are ignored.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    path = ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(F.array(F.lit(None)))
    texts = F.transform(
        parts, lambda part: F.make_valid_utf8(F.coalesce(part["text"], F.lit("")))
    )
    prepared_docs = (
        docs.select(F.struct(*keep).alias("kept"), sections.alias("parts"))
        .select("kept", parts["name"].alias("section"), texts.alias("texts"))
        .select(
            "kept",
            "section",
            F.transform("texts", F.length).alias("lengths"),
            to_utf8(F.array_join("texts", "")),
        )
    )
    result_cols = ["start_char", "end_char", "n_tokens", "n_crossing", "doc_tokens"]

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch, texts in iter_text_batches(batches):
            encoder = encoder or _SpanEncoder(ranks)
            lengths, offsets = arrays.from_lists(batch["lengths"])
            section_stats = _allocate_tokens(
                *encoder.spans(texts), lengths, offsets, rule
            )
            list_arrays = (arrays.to_lists(values, offsets) for values in section_stats)
            yield pa.record_batch(
                [*batch.columns[:2], *list_arrays], ["kept", "section", *result_cols]
            )

    schema = ", ".join(
        [
            prepared_docs.schema[:2].toDDL(),
            *(f"{name} array<bigint>" for name in result_cols),
        ]
    )
    exploded_sections = F.posexplode(F.arrays_zip("section", *result_cols)).alias(
        "section_no", "counts"
    )
    section_counts = prepared_docs.mapInArrow(count_batch_tokens, schema).select(
        "kept", exploded_sections
    )
    return section_counts.select("kept.*", "section_no", "counts.*")


class _SpanEncoder:
    """Derives token spans from token lengths, since byte-level tokens cover the text contiguously."""

    def __init__(self, ranks: dict[bytes, int]):
        # The extra alternative gives the same match on trailing whitespace, without a backtracking stack.
        pattern = rf"\s++\z|{SPLIT_PATTERN}"
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character offsets within the concatenated texts."""
        token_ids = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for text in texts.as_strings()
            for chunk in _split_long_whitespace(text)
        ]
        byte_offsets = arrays.lengths_to_offsets(
            self._lengths[np.concatenate(token_ids)]
        )
        byte_to_char = np.cumsum(texts.data & 0xC0 != 0x80) - 1
        return byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]


def _split_long_whitespace(text: str) -> list[str]:
    """Split at the end of any whitespace pre-token long enough to overflow the regex engine's stack."""
    if len(text) < _LONG_WHITESPACE_CHARS:
        return [text]
    split_points = [
        match.end() - 1 for match in _LONG_WHITESPACE_PATTERN.finditer(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


def _allocate_tokens(
    first_chars: np.ndarray,
    last_chars: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
    rule: str,
) -> list[np.ndarray]:
    """Assign token spans to sections of the given ``lengths`` and return the per-section columns."""
    bounds = arrays.lengths_to_offsets(lengths)
    first_section, last_section = (
        np.searchsorted(bounds[1:], pos, "right") for pos in (first_chars, last_chars)
    )
    crossing = np.flatnonzero(first_section != last_section)
    assignments = last_section if rule == "last" else first_section
    if rule == "majority":
        n_spanned = last_section[crossing] - first_section[crossing] + 1
        tokens = np.repeat(crossing, n_spanned)
        sections = arrays.concat_ranges(assignments[crossing], n_spanned)
        overlap_ends = np.minimum(last_chars[tokens] + 1, bounds[sections + 1])
        overlaps = overlap_ends - np.maximum(first_chars[tokens], bounds[sections])
        assignments[crossing] = sections[
            np.lexsort((-overlaps, tokens))[arrays.run_start_mask(tokens)]
        ]

    counts = np.bincount(assignments, minlength=len(lengths))
    doc_indices = arrays.offsets_to_row_indices(offsets)
    starts = bounds[:-1] - bounds[offsets[doc_indices]]
    crossing_counts = np.bincount(assignments[crossing], minlength=len(lengths))
    return [
        starts,
        starts + lengths,
        counts,
        crossing_counts,
        arrays.row_sums(counts, offsets, int)[doc_indices],
    ]

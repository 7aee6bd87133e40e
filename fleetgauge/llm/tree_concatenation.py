"""Recursively split a long text in half, and merge the halves' tokens into the full tokenization.

A split may fall inside a word, so the tokens near it can be wrong. A window around the boundary is
re-encoded, and doubled in size until its tokens align with those of both halves. The remaining tokens
are unaffected: under byte-pair encoding, a token sequence is correct if every adjacent pair is.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Encode = Callable[[str], np.ndarray]

_INITIAL_CONTEXT_CHARS = 64
# One matching token is enough for the BPE merges. Requiring more also stabilises how words and marks
# are pre-tokenized.
_MIN_MATCHING_TOKENS = 8


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split text at its midpoint until each leaf has at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def concatenate(leaves: Sequence[EncodedSegment], encode: Encode) -> EncodedSegment:
    """Merge consecutive segments pairwise in a balanced binary tree."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_segments(
        concatenate(leaves[:middle], encode),
        concatenate(leaves[middle:], encode),
        encode,
    )


def _merge_segments(
    left: EncodedSegment, right: EncodedSegment, encode: Encode
) -> EncodedSegment:
    context_chars = _INITIAL_CONTEXT_CHARS
    while True:
        tail = left.text[-context_chars:]
        head = right.text[:context_chars]
        tail_ids = encode(tail)
        head_ids = encode(head)
        window_ids = encode(tail + head)
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        n_stale_left = len(tail_ids) - prefix_len
        n_stale_right = len(head_ids) - suffix_len
        left_matches = (
            _common_prefix_length(left.ids[::-1], tail_ids[::-1]) - n_stale_left
        )
        right_matches = _common_prefix_length(right.ids, head_ids) - n_stale_right
        if _is_boundary_stable(left, tail, left_matches) and _is_boundary_stable(
            right, head, right_matches
        ):
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            ids = (
                left.ids[: len(left.ids) - n_stale_left],
                boundary_ids,
                right.ids[n_stale_right:],
            )
            return EncodedSegment(left.text + right.text, np.concatenate(ids))
        context_chars *= 2


def _is_boundary_stable(segment: EncodedSegment, context: str, n_matching: int) -> bool:
    """Return whether merging is guaranteed to leave ``segment``'s tokens outside ``context`` unchanged."""
    if len(context) == len(segment.text):
        return True
    # Unicode normalisation can reorder a combining mark past any number of other combining marks.
    return n_matching >= _MIN_MATCHING_TOKENS and not all(
        map(unicodedata.combining, context)
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())

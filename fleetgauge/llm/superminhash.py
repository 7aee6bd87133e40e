"""Shingle sets, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fleetgauge.llm import arrays
from fleetgauge.llm.texts import Texts

_MAX_SLOTS = 256
_EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENTS_PER_BATCH = 1 << 16


class Banding(NamedTuple):
    """LSH parameters: two sets are candidates if their signatures match in all ``rows`` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Return the most selective banding that meets ``false_negative_rate`` at ``similarity``."""
        for rows in range(16, 0, -1):
            bands = math.ceil(
                math.log(false_negative_rate)
                / math.log1p(-min(similarity**rows, 1 - false_negative_rate))
            )
            if bands * rows <= _MAX_SLOTS:
                return cls(bands, rows)
        raise ValueError(
            "no signature is long enough for this threshold and chance of a miss"
        )

    def buckets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a bucket per set and band, hashed from the band's index and signature slice."""
        signatures = compute_signatures(elements, offsets, self.bands * self.rows)
        hashes = arrays.mix64(
            signatures
            + np.arange(signatures.shape[1], dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        return hashes.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of ``words`` words as sorted 64-bit hashes, with offsets.

    A-Z are lower-cased. A shorter text yields a single shingle; an empty one yields none.
    """
    hashes, word_offsets = texts.lower_ascii().word_hashes()
    lengths = np.diff(word_offsets)
    counts = np.maximum(lengths - words + 1, np.minimum(lengths, 1))
    starts = arrays.concat_ranges(word_offsets[:-1], counts)
    doc_lengths = np.repeat(lengths, counts)
    shingles = hashes[starts]
    for step in range(1, words):
        extended = arrays.mix64(shingles) + hashes.take(starts + step, mode="clip")
        shingles = np.where(step < doc_lengths, extended, shingles)

    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``num_slots`` minima for each set.

    Each element generates its own permutation of the slots and draws a random value between j and
    j + 1 for the slot of rank j. As an element uses each rank only once, the minima come from more
    distinct elements than in plain MinHash, which lowers the variance. Each Fisher-Yates step is
    vectorised across elements. A set stops early once all its slots are filled, because later ranks
    cannot lower a minimum.
    """
    minima = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT)
    set_ids = arrays.offsets_to_row_indices(offsets)
    swaps, values = _draw_swaps_and_values(elements, 0, num_slots)
    np.minimum.at(minima.ravel(), set_ids * num_slots + swaps, values)

    # Large sets are complete after rank 0. Only the rest need memory for their permutations.
    unfinished = np.flatnonzero(minima.max(axis=1) == _EMPTY_SLOT)
    sizes = np.diff(offsets)[unfinished]
    for batch in arrays.batch_slices(sizes, _ELEMENTS_PER_BATCH):
        indices = arrays.concat_ranges(offsets[unfinished[batch]], sizes[batch])
        _update_minima_for_later_ranks(
            minima, elements[indices], set_ids[indices], swaps[indices]
        )
    return minima


def _update_minima_for_later_ranks(
    minima: np.ndarray,
    elements: np.ndarray,
    set_ids: np.ndarray,
    first_swaps: np.ndarray,
) -> None:
    num_slots, width = minima.shape[1], len(elements)
    columns = np.arange(width)
    permutations = np.repeat(np.arange(num_slots).astype(np.uint8), width)
    permutations[first_swaps * width + columns] = 0
    active_sets, sizes = np.unique(set_ids, return_counts=True)
    for rank in range(1, num_slots):
        if not len(active_sets):
            break
        swaps, values = _draw_swaps_and_values(elements, rank, num_slots)
        swap_indices = swaps * width + columns
        np.minimum.at(
            minima.ravel(), set_ids * num_slots + permutations[swap_indices], values
        )
        permutations[swap_indices] = permutations[rank * width + columns]
        has_empty_slot = minima[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, sizes)
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            columns = columns[is_active]
            active_sets = active_sets[has_empty_slot]
            sizes = sizes[has_empty_slot]


def _draw_swaps_and_values(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index for ``rank``, and its value with 32 fractional bits."""
    random_bits = arrays.mix64(
        elements + np.full(1, rank + 1, np.uint64) * arrays.GOLDEN_GAMMA
    )
    swaps = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
    return swaps.view(np.int64), random_bits & 0xFFFFFFFF | rank << 32

"""Word shingle multisets and their BagMinHash signatures (Ertl, 2018).

Each unit of an element's weight has its own rate-1 Poisson process, and each arrival is assigned to a random
signature slot. A slot keeps its earliest arrival, so the probability that two multisets match in a slot equals
their weighted Jaccard similarity. The processes are nested by weight range: a range samples one arrival for all its
units, and is split in half only if that arrival is early enough to affect the signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm import arrays
from tillmark.llm.arrays import GOLDEN_RATIO, mix64


@dataclass(frozen=True)
class Multisets:
    """A batch of multisets: distinct ``elements`` and integer ``weights``, sorted by multiset index (``owners``)."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    def units(self) -> pa.Array:
        """Expand each multiset into a set with one member per unit of weight, preserving intersection sizes."""
        unit_indices = arrays.concat_ranges(0, self.weights).astype(np.uint64)
        members = np.repeat(self.elements, self.weights) + unit_indices * GOLDEN_RATIO
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(self.totals), members.view(np.int64)
        )


def build_shingle_multisets(texts: pa.Array, shingle_size: int) -> Multisets:
    """Hash and count each text's lowercase shingles of ``shingle_size`` words. A shorter text yields one shingle."""
    # Trim first, because Arrow can leave trailing whitespace on the last word of a batch's last text.
    tokens = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
    data, offsets = arrays.utf8_buffer(tokens.flatten())
    lengths = np.diff(offsets)
    word_counts = np.diff(
        arrays.lengths_to_offsets(lengths > 0)[tokens.offsets.to_numpy()]
    )
    padded_counts = np.maximum(word_counts, shingle_size)
    starts = arrays.lengths_to_offsets(padded_counts)
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[arrays.concat_ranges(starts[:-1], word_counts)] = _hash_words(
        data, offsets[:-1][lengths > 0], lengths[lengths > 0]
    )
    rolling_hashes = word_hashes
    for position in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO + word_hashes[position:]

    totals = padded_counts - shingle_size + 1
    shingles = mix64(rolling_hashes[arrays.concat_ranges(starts[:-1], totals)])
    bounds = arrays.lengths_to_offsets(totals)
    for start, stop in zip(bounds, bounds[1:]):
        shingles[start:stop].sort()
    is_run_start = arrays.run_start_mask(shingles)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    bag_ids = np.repeat(np.arange(len(texts)), totals)[run_starts]
    return Multisets(
        bag_ids, shingles[run_starts], np.diff(run_starts, append=len(shingles)), totals
    )


def compute_signatures(
    bags: Multisets, num_slots: int, points_per_slot: float | None = None
) -> np.ndarray:
    """Compute each multiset's signature: the earliest arrival time in each slot.

    Arrivals are sampled up to a time horizon at which ``points_per_slot`` are expected in each slot. Multisets that
    still have an empty slot are resampled with a later horizon, so the horizon affects only the run time.
    """
    signatures = np.full((len(bags.totals), num_slots), np.inf)
    horizons = num_slots * (points_per_slot or math.log(num_slots) + 2) / bags.totals
    while (has_empty_slot := np.isinf(signatures).any(axis=1)).any():
        pending = np.flatnonzero(has_empty_slot[bags.owners])
        bag_ids = bags.owners[pending]
        rows, times, states = _sample_first_arrivals(
            bags.elements[pending], bags.weights[pending], horizons[bag_ids]
        )
        _record_arrivals(signatures, bag_ids[rows], times, states, horizons)
        horizons *= 1.5
    return signatures


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band."""
    salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO
    return (
        mix64(signatures.view(np.uint64) + salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * arrays.concat_ranges(0, chunk_counts)
    surplus_bits = 8 * np.maximum(
        chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
    )
    chunks = uint64_view[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] << surplus_bits.astype(np.uint64)
    return np.add.reduceat(
        mix64(chunks + (chunk_offsets + 1).astype(np.uint64) * GOLDEN_RATIO),
        arrays.lengths_to_offsets(chunk_counts)[:-1],
    )


def _sample_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _sample_first_arrivals(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, first arrival time and RNG state of each weight unit arriving before the horizon.

    The top-level ranges cover units 0, 1, 2-3, 4-7 and so on, so the common weight of 1 needs only one sample.
    Samples depend only on the element and the range, never on the multiset.
    """
    arrivals = []
    eligible_rows = np.arange(len(elements))
    for exponent in range(int(weights.max() - 1).bit_length() + 1):
        low = 2**exponent // 2
        size = max(2**exponent // 2, 1)
        rows = eligible_rows = eligible_rows[weights[eligible_rows] > low]
        states = mix64(elements[rows] + np.uint64(exponent + 1))
        times = _sample_exponential(states) / size
        lows = np.full(len(rows), low)
        while True:
            active = np.flatnonzero((times < horizons[rows]) & (lows < weights[rows]))
            rows = rows[active]
            times = times[active]
            states = states[active]
            lows = lows[active]
            if size == 1:
                break
            # One half inherits the arrival. The other has none yet, so its process restarts from that time.
            size //= 2
            inherited = mix64(states + np.uint64(1))
            restarted = mix64(states + np.uint64(2))
            shift = size * (inherited & 1).astype(np.int64)
            rows = np.tile(rows, 2)
            states = np.r_[inherited, restarted]
            lows = np.r_[lows + shift, lows + size - shift]
            times = np.r_[times, times + _sample_exponential(restarted) / size]
        arrivals.append((rows, times, states))
    return [np.concatenate(values) for values in zip(*arrivals)]


def _record_arrivals(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    times: np.ndarray,
    states: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Run each unit's process to its horizon in batches of increasing size, updating ``signatures`` in place."""
    num_slots, num_drawn = signatures.shape[1], 0
    while len(bag_ids):
        steps = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 4, dtype=np.uint64
        )
        random_bits = mix64(states + steps[:, None] * GOLDEN_RATIO)
        arrivals = np.vstack([times, _sample_exponential(random_bits)]).cumsum(axis=0)
        slot_indices = (((random_bits & 2**24 - 1) * num_slots) >> 24).view(np.int64)
        valid_arrivals = np.where(
            arrivals[:-1] < horizons[bag_ids], arrivals[:-1], np.inf
        )
        np.minimum.at(
            signatures.ravel(),
            (bag_ids * num_slots + slot_indices).ravel(),
            valid_arrivals.ravel(),
        )
        active = np.flatnonzero(arrivals[-1] < horizons[bag_ids])
        bag_ids = bag_ids[active]
        times = arrivals[-1, active]
        states = states[active]
        num_drawn = num_drawn + len(steps)

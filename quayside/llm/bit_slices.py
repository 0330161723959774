"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

from __future__ import annotations

import numpy as np

LANES = 64
ALL_LANES = ~np.uint64(0)
PLANES_BETWEEN_CHECKS = 8


def _bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, LANES
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: plane ``b`` holds bit ``b`` of each, packed 64 per word."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        ALL_LANES << first_lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _broadcast_bit(words: np.ndarray, bit: int) -> np.ndarray:
    """Broadcast the given bit of each word to all 64 lanes."""
    return ((words >> np.uint64(bit)) & np.uint64(1)) * ALL_LANES


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < ends[i]`` whose unsigned fingerprints differ in at most ``radius`` bits.

    Each fingerprint is compared with a block of 64 others, plane by plane. Distances accumulate in
    vertical counters (one word per counter bit), and a carry-save adder adds two planes per step.
    The counters are initialized to overflow once the distance exceeds the radius, which deactivates
    that lane. Blocks with no active lanes are pruned early.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // LANES
    n_blocks = np.where(indices + 1 < ends, (ends - 1) // LANES - first_block + 1, 0)
    probe_idx = np.repeat(indices, n_blocks)
    block_idx = (
        np.arange(len(probe_idx))
        - (np.cumsum(n_blocks) - n_blocks - first_block)[probe_idx]
    )
    active_mask = _lane_mask_from(probe_idx + 1 - block_idx * LANES) & ~_lane_mask_from(
        ends[probe_idx] - block_idx * LANES
    )

    counter_width = max(1, radius.bit_length())
    initial_count = (1 << counter_width) - 1 - radius
    counters = [
        np.full(len(probe_idx), ALL_LANES if initial_count >> i & 1 else 0, np.uint64)
        for i in range(counter_width)
    ]
    for bit in range(0, 64, 2):
        if bit % PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(active_mask)
            probe_idx, block_idx, active_mask, counters = (
                probe_idx[keep],
                block_idx[keep],
                active_mask[keep],
                [word[keep] for word in counters],
            )
            probes = fingerprints[probe_idx]
        even_diff = planes[bit][block_idx] ^ _broadcast_bit(probes, bit)
        odd_diff = planes[bit + 1][block_idx] ^ _broadcast_bit(probes, bit + 1)
        partial_sum = counters[0] ^ even_diff
        counters[0], carry = partial_sum ^ odd_diff, (counters[0] & even_diff) | (
            partial_sum & odd_diff
        )
        for i in range(1, counter_width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        active_mask &= ~carry
    match_idx, lane = np.nonzero(_bits(active_mask))
    return probe_idx[match_idx], block_idx[match_idx] * LANES + lane

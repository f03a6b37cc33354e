"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

Fingerprints are transposed into bit planes: plane ``b`` stores bit ``b`` of each fingerprint in one lane of a machine
word. A probe is compared with a block of 64 fingerprints using one XOR per plane, and differing bits are accumulated
in bit-sliced carry-save counters. A block is pruned as soon as all of its lanes exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from martwright.llm.batches import lengths_to_offsets, concat_ranges, runs

BITS = LANES = 64
PLANES_PER_CHECK = 8
COMPARISON_BATCH_SIZE = 1 << 14

_ALL_LANES = ~np.uint64(0)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where lane ``i % 64`` of ``planes[b, i // 64]`` is bit ``b`` of fingerprint ``i``."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs ``(i, j)`` with ``starts[i] <= j < stops[i]`` and Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(starts < stops)
    first_block = starts[probes] // LANES
    block_counts = (stops[probes] - 1) // LANES - first_block + 1
    for begin, end in runs(
        lengths_to_offsets(block_counts)[:-1] // COMPARISON_BATCH_SIZE
    ):
        probe_idx = np.repeat(probes[begin:end], block_counts[begin:end])
        block_idx = concat_ranges(first_block[begin:end], block_counts[begin:end])
        skip_low = np.maximum(starts[probe_idx] - block_idx * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum((block_idx + 1) * LANES - stops[probe_idx], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matches, match_masks = _find_lanes_within_radius(
            planes, fingerprints[probe_idx], block_idx, lane_masks, radius
        )
        hit, lane = np.nonzero(
            np.unpackbits(
                match_masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
            )
        )
        yield probe_idx[matches[hit]], block_idx[matches[hit]] * LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons that have a match within ``radius``.

    Counters are initialized to overflow at ``radius + 1`` differing bits. An overflow clears the lane from its mask.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES * np.uint64(initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[bit].take(blocks) ^ _broadcast_bit(probes, bit)
            for bit in (plane, plane + 1)
        )
        parity = low_diff ^ high_diff
        carry = low_diff & high_diff | parity & counter[0]
        counter[0] ^= parity
        for counter_plane in counter[1:]:
            counter_plane ^= carry
            carry &= ~counter_plane
        lane_masks &= ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0 and not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter = [counter_plane[active] for counter_plane in counter]
            if not len(active):
                break
    return indices, lane_masks


def _broadcast_bit(fingerprints: np.ndarray, bit: int) -> np.ndarray:
    return (fingerprints >> bit & 1) * _ALL_LANES

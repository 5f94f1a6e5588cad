"""Bit-sliced Hamming distances between one fingerprint and a block of 64 others.

Blocks are transposed into bit planes: plane ``b`` is a word holding bit ``b`` of each fingerprint,
one per lane. Distance counters are also bit-sliced, with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from dispatchlens.llm.arrays import parent_indices, concat_ranges, slice_by_budget

BITS = LANES = 64
LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(LANES + 1)], np.uint64)

PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 1 << 14


def find_hamming_pairs(
    fingerprints: np.ndarray,
    stops: np.ndarray,
    radius: int,
    bit_order: Sequence[int] = range(BITS),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < stops[i]`` within Hamming distance ``radius``.

    ``bit_order`` must list all 64 bits. Put those most likely to differ first to prune blocks early.
    """
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for batch in slice_by_budget(block_counts, BLOCKS_PER_BATCH):
        probes = batch.start + parent_indices(block_counts[batch])
        blocks = concat_ranges(starts[batch] // LANES, block_counts[batch])
        low, high = (
            np.clip(bound[probes] - blocks * LANES, 0, LANES)
            for bound in (starts, stops)
        )
        masks = LOWER_LANE_MASKS[high] & ~LOWER_LANE_MASKS[low]
        matches, masks = _find_lanes_within_radius(
            fingerprints[probes], planes, blocks, masks, radius, bit_order
        )
        match_idx, lane = np.nonzero(unpack_bits(masks))
        yield probes[matches[match_idx]], blocks[matches[match_idx]] * LANES + lane


def _find_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
    bit_order: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probe-block pairs with a match within ``radius``."""
    # Bias the counters so they overflow as soon as the distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    digits = [
        np.full(len(probes), LOWER_LANE_MASKS[LANES * (bias >> d & 1)])
        for d in range(width)
    ]
    indices = np.arange(len(probes))
    for bits_read in range(2, BITS + 1, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> np.uint64(bit) & np.uint64(1))
            for bit in bit_order[bits_read - 2 : bits_read]
        )
        # A carry-save adder consumes two difference planes and produces a single carry.
        partial_sum = diff_a ^ diff_b
        digits[0], carry = digits[0] ^ partial_sum, (diff_a & diff_b) | (
            digits[0] & partial_sum
        )
        for position in range(1, width):
            digits[position], carry = digits[position] ^ carry, digits[position] & carry
        masks = masks & ~carry
        if bits_read % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(masks)
            indices, probes, blocks, masks = (
                indices[active],
                probes[active],
                blocks[active],
                masks[active],
            )
            digits = [digit[active] for digit in digits]
            if not len(active):
                break
    return indices, masks


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    raw_bytes = words.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed as ``planes[bit, block]``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(BITS, -1)

"""Hamming distance search over bit-sliced fingerprints, comparing 64 fingerprints per machine word."""

from collections.abc import Iterator

import numpy as np

from earshot.llm.arrays import concat_ranges, slice_by_size

BITS = 64
PLANES_BETWEEN_CHECKS = 8
PROBE_BATCH_SIZE = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``i`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 * k + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.stack(
        [
            np.packbits(padded >> bit & 1, bitorder="little").view("<i8")
            for bit in range(BITS)
        ]
    )


def find_close_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i, j`` within Hamming distance ``radius`` and ``starts[i] <= j < ends[i]``."""
    planes = to_bit_planes(candidates)
    n_blocks = (ends - 1) // BITS - starts // BITS + 1
    for batch in slice_by_size(n_blocks, PROBE_BATCH_SIZE):
        query_idx = np.repeat(np.arange(batch.start, batch.stop), n_blocks[batch])
        block = concat_ranges(starts[batch] // BITS, n_blocks[batch])
        lane_mask = _low_lane_mask(ends[query_idx] - block * BITS) & ~_low_lane_mask(
            starts[query_idx] - block * BITS
        )
        probe, lane = _probe(planes, queries[query_idx], block, lane_mask, radius)
        yield query_idx[probe], block[probe] * BITS + lane


def _low_lane_mask(n_lanes: np.ndarray) -> np.ndarray:
    return np.where(n_lanes >= BITS, -1, ~(-1 << np.clip(n_lanes, 0, BITS - 1)))


def _probe(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's lanes in ``lane_mask``; return the probe and lane indices within ``radius``.

    The 64 distance counters of a probe are also bit-sliced: ``counters[d]`` holds bit ``d`` of each. They
    are initialised so that they overflow exactly when a distance exceeds the radius.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = np.stack(
        [
            np.full(len(queries), -(initial_count >> digit & 1))
            for digit in range(counter_bits)
        ]
    )
    probes = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        a, b = (
            planes[plane, blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes at once and propagates a single carry.
        partial_sum = a ^ b
        carry = a & b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_mask = lane_mask & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_mask)
            probes, queries, blocks, lane_mask = (
                probes[active],
                queries[active],
                blocks[active],
                lane_mask[active],
            )
            counters = counters[:, active]
    probe, lane = np.divmod(
        np.flatnonzero(np.unpackbits(lane_mask.view(np.uint8), bitorder="little")), BITS
    )
    return probes[probe], lane
